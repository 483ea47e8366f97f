-- Unrounded cosine of the first resume with each posting sharing a term.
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
),
resume AS (
  SELECT resume_id,
         array_to_string(list_filter(string_split(
           regexp_replace(translate(lower(text), '#+_/(){}!^?<>"*[]|@,;', '                     '),
                          '[^a-z ]', '', 'g'), ' '),
           lambda w: w <> '' AND w NOT IN ('the', 'and', 'of', 'in', 'it')), ' ') AS desc_clean
  FROM resume_texts ORDER BY resume_id LIMIT 1
),
docs AS (
  SELECT id, FALSE AS is_resume, desc_clean FROM corpus
  UNION ALL SELECT NULL, TRUE, desc_clean FROM resume
),
words AS (SELECT id, is_resume, unnest(string_split(desc_clean, ' ')) AS term FROM docs),
tf AS (SELECT id, is_resume, term, CAST(count(*) AS BIGINT) AS tf FROM words WHERE term <> '' GROUP BY id, is_resume, term),
n AS (SELECT count(*) AS n FROM corpus),
idf AS (SELECT term, CAST(count(*) AS BIGINT) AS df, ln((max(n.n) + 2) / (count(*) + 1e0)) AS idf FROM tf, n GROUP BY term),
w AS (SELECT tf.id, tf.is_resume, tf.term, tf.tf * idf.idf AS weight FROM tf JOIN idf USING (term)),
norms AS (SELECT id, is_resume, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY id, is_resume),
unit AS (
  SELECT w.id, w.is_resume, w.term, CASE WHEN n.norm > 0 THEN w.weight / n.norm ELSE 0e0 END AS weight
  FROM w JOIN norms n ON n.id IS NOT DISTINCT FROM w.id AND n.is_resume = w.is_resume
)
SELECT p.id, sum(p.weight * r.weight) AS similarity FROM unit p JOIN unit r ON r.term = p.term AND r.is_resume
WHERE NOT p.is_resume GROUP BY p.id
