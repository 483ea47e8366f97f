-- Postings with near-identical descriptions under different companies, by comparing all pairs that share a run of three words.
WITH RECURSIVE cleaned AS (
  SELECT id, job_query, title, company, location, description,
         array_to_string(list_filter(string_split(
           regexp_replace(translate(lower(description), '#+_/(){}!^?<>"*[]|@,;', '                     '),
                          '[^a-z ]', '', 'g'), ' '),
           lambda w: w <> '' AND w NOT IN ('the', 'and', 'of', 'in', 'it')), ' ') AS desc_clean
  FROM board_postings
),
corpus AS (
  SELECT min(id) AS id, job_query AS job, title, company, location, min(desc_clean) AS desc_clean
  FROM cleaned
  WHERE coalesce(job_query <> '', false) AND coalesce(title <> '', false)
    AND coalesce(company <> '', false) AND coalesce(location <> '', false)
    AND length(desc_clean) >= 100
  GROUP BY job_query, title, company, location, description
),
words AS (SELECT min(id) AS id, desc_clean, string_split(desc_clean, ' ') AS w FROM corpus GROUP BY desc_clean),
runs AS (
  SELECT DISTINCT id, w[i] || ' ' || w[i + 1] || ' ' || w[i + 2] AS run
  FROM (SELECT id, w, unnest(range(1, len(w) - 1)) AS i FROM words)
),
sizes AS (SELECT id, count(*) AS n FROM runs GROUP BY id),
links AS (
  SELECT a, b FROM (SELECT x.id AS a, y.id AS b, count(*) AS shared FROM runs x JOIN runs y USING (run) WHERE x.id <> y.id GROUP BY ALL)
  JOIN sizes p ON p.id = a JOIN sizes q ON q.id = b
  WHERE 10 * shared >= 7 * (p.n + q.n - shared)
),
reached AS (
  SELECT id, id AS other FROM sizes
  UNION
  SELECT reached.id, links.b FROM reached JOIN links ON links.a = reached.other
),
members AS (
  SELECT corpus.*, min(other) OVER (PARTITION BY corpus.id) AS group_id
  FROM reached JOIN words USING (id) JOIN corpus USING (desc_clean)
  QUALIFY row_number() OVER (PARTITION BY corpus.id ORDER BY other) = 1
),
several AS (SELECT group_id FROM members GROUP BY group_id HAVING count(DISTINCT company) > 1)
SELECT group_id, id_1 AS id, job, title, company, location
FROM (SELECT group_id, id AS id_1, job, title, company, location FROM members) JOIN several USING (group_id)
