-- Requests without a successful stored listing page.
WITH requests AS (
  SELECT term_id, query, CAST(p.page AS INTEGER) AS page,
         'https://www.jobboard.test/jobs/search?q=' || query || '&page=' || CAST(p.page AS VARCHAR) AS url
  FROM search_terms, LATERAL (SELECT unnest(generate_series(1, coalesce(max_pages, 20))) AS page) p
  WHERE coalesce(max_pages, 20) >= 1
)
SELECT r.* FROM requests r
WHERE NOT EXISTS (
  SELECT 1 FROM listing_pages l
  WHERE l.job_query = r.query AND l.page = r.page AND l.status = 200 AND l.body IS NOT NULL
)
