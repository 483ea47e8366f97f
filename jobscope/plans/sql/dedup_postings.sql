-- One row per distinct posting content, the row with the smallest id.
SELECT p.* FROM job_postings p
JOIN (
  SELECT min(id) AS id FROM job_postings
  GROUP BY job_query, title, company, location, description
) k USING (id)
