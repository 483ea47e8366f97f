-- Every description lower-cased.
SELECT id, lower(description) AS text FROM job_postings
