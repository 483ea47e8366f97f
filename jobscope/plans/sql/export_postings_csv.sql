-- The de-duplicated postings as read back from CSV: empty text reads as NULL.
SELECT p.id, nullif(p.job_query, '') AS job, nullif(p.title, '') AS title, nullif(p.company, '') AS company,
       nullif(p.location, '') AS location, nullif(p.description, '') AS description
FROM job_postings p
JOIN (SELECT min(id) AS id FROM job_postings GROUP BY job_query, title, company, location, description) k USING (id)
