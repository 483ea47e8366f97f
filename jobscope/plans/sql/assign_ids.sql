-- Gap-free sequence numbers in order of insertion time, then id.
SELECT id, CAST(row_number() OVER (ORDER BY inserted_at, id) AS BIGINT) AS seq FROM job_postings
