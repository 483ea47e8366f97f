-- One request per crawl query and result page.
SELECT term_id, query, CAST(p.page AS INTEGER) AS page,
       'https://www.jobboard.test/jobs/search?q=' || query || '&page=' || CAST(p.page AS VARCHAR) AS url
FROM search_terms, LATERAL (SELECT unnest(generate_series(1, coalesce(max_pages, 20))) AS page) p
WHERE coalesce(max_pages, 20) >= 1
