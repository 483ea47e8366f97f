-- Every posting in the five-column layout as read back: empty text reads as NULL.
SELECT nullif(job_query, '') AS query, nullif(title, '') AS title, nullif(company, '') AS company,
       nullif(location, '') AS location, nullif(description, '') AS description
FROM job_postings
