-- Pages requested and stored, links listed and fetched, and postings gained, per search term.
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
),
terms AS (SELECT term_id, query, CAST(greatest(coalesce(max_pages, 20), 0) AS BIGINT) AS pages FROM search_terms),
fetched AS (SELECT DISTINCT url FROM posting_pages WHERE status = 200 AND html IS NOT NULL)
SELECT term_id, query, pages,
       (SELECT count(DISTINCT l.page) FROM listing_pages l WHERE l.job_query = query AND l.page BETWEEN 1 AND pages
          AND l.status = 200 AND l.body IS NOT NULL) AS pages_stored,
       (SELECT count(*) FROM links WHERE job_query = query) AS links,
       (SELECT count(DISTINCT url) FROM links WHERE job_query = query) AS urls,
       (SELECT count(DISTINCT url) FROM links WHERE job_query = query AND url IN (SELECT url FROM fetched)) AS urls_fetched,
       (SELECT count(*) FROM links WHERE job_query = query AND url IN (SELECT url FROM fetched)) AS postings
FROM terms
