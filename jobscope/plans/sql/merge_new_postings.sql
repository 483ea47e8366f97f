-- The de-duplicated postings table after merging every day of insertions.
SELECT p.* FROM job_postings p
JOIN (
  SELECT min(id) AS id FROM job_postings
  GROUP BY job_query, title, company, location, description
) k USING (id)
