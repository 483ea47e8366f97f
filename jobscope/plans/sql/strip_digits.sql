-- Every description without decimal digits.
SELECT id, regexp_replace(description, '\p{Nd}', '', 'g') AS text FROM job_postings
