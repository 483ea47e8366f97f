-- Postings per (query, location) of the de-duplicated table and each pair's share of its query.
WITH d AS (
  SELECT p.* FROM job_postings p
  JOIN (SELECT min(id) AS id FROM job_postings GROUP BY job_query, title, company, location, description) k USING (id)
  WHERE p.job_query IS NOT NULL
),
pairs AS (SELECT job_query AS job, location, CAST(count(*) AS BIGINT) AS postings FROM d GROUP BY job_query, location)
SELECT job, location, postings, postings / sum(postings) OVER (PARTITION BY job) AS share FROM pairs
