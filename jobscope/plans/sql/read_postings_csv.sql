-- Every posting as read back from the crawler's CSV: empty text reads as NULL.
SELECT id, nullif(job_query, '') AS job, nullif(title, '') AS title, nullif(company, '') AS company,
       nullif(location, '') AS location, nullif(description, '') AS description
FROM job_postings
