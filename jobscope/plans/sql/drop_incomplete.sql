-- Postings whose query, title, company and location are all present.
SELECT id, job_query, title, company, location FROM job_postings
WHERE coalesce(job_query <> '', false) AND coalesce(title <> '', false)
  AND coalesce(company <> '', false) AND coalesce(location <> '', false)
