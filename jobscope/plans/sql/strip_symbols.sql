-- Every raw description keeping only a-z, 0-9, space, '#', '+' and '_'.
SELECT id, regexp_replace(description, '[^a-z0-9 #+_]', '', 'g') AS text FROM job_postings
