-- Posting links of stored listing pages whose body is a JSON array, ads skipped.
WITH arrays AS (
  SELECT listing_id, job_query, page, body FROM listing_pages
  WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
  SELECT listing_id, job_query, page, i AS position, json_extract(body, '$[' || CAST(i - 1 AS VARCHAR) || ']') AS e
  FROM arrays, LATERAL (SELECT unnest(generate_series(1, CAST(json_array_length(body) AS BIGINT))) AS i)
),
links AS (
  SELECT listing_id, job_query, page, CAST(position AS INTEGER) AS position, json_extract_string(e, '$.TitleLink') AS url
  FROM elements
  WHERE json_type(e) = 'OBJECT' AND NOT json_exists(e, '$.InlineApasAd')
    AND coalesce(json_type(e, '$.TitleLink') = 'VARCHAR', false)
)
SELECT listing_id, job_query, page, position, url FROM links
