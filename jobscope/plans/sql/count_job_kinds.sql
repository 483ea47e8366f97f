-- Number of distinct search queries of the clean corpus.
WITH cleaned AS (
  SELECT id, job_query, title, company, location, description,
         array_to_string(list_filter(string_split(
           regexp_replace(translate(lower(description), '#+_/(){}!^?<>"*[]|@,;', '                     '),
                          '[^a-z ]', '', 'g'), ' '),
           lambda w: w <> '' AND w NOT IN ('the', 'and', 'of', 'in', 'it')), ' ') AS desc_clean
  FROM job_postings
),
corpus AS (
  SELECT min(id) AS id, job_query AS job, title, company, location, min(desc_clean) AS desc_clean
  FROM cleaned
  WHERE coalesce(job_query <> '', false) AND coalesce(title <> '', false)
    AND coalesce(company <> '', false) AND coalesce(location <> '', false)
    AND length(desc_clean) >= 100
  GROUP BY job_query, title, company, location, description
)
SELECT CAST(count(DISTINCT job) AS BIGINT) AS kinds FROM corpus
