-- Scores with posting attributes for the resume with the smallest id.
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
words AS (
  SELECT id, is_resume, unnest(string_split(desc_clean, ' ')) AS term FROM docs
),
tf AS (
  SELECT id, is_resume, term, count(*) AS tf FROM words WHERE term <> '' GROUP BY id, is_resume, term
),
n AS (SELECT count(*) AS n FROM corpus),
idf AS (
  SELECT term, ln((n.n + 2) / (count(*) + 1e0)) AS idf FROM tf, n GROUP BY term, n.n
),
w AS (
  SELECT tf.id, tf.is_resume, tf.term, tf.tf * idf.idf AS w FROM tf JOIN idf USING (term)
),
norms AS (
  SELECT id, is_resume, sqrt(sum(w * w)) AS norm FROM w GROUP BY id, is_resume
),
rw AS (SELECT term, w FROM w WHERE is_resume),
rn AS (SELECT norm FROM norms WHERE is_resume),
dots AS (
  SELECT w.id, sum(w.w * rw.w) AS dot FROM w JOIN rw USING (term) WHERE NOT w.is_resume GROUP BY w.id
),
scores AS (
  SELECT c.id,
         CASE WHEN coalesce(rn.norm, 0) = 0 OR coalesce(pn.norm, 0) = 0 THEN 0e0
              ELSE round(coalesce(d.dot, 0) / (rn.norm * pn.norm), 6) END AS similarity
  FROM corpus c
  LEFT JOIN dots d ON d.id = c.id
  LEFT JOIN norms pn ON pn.id = c.id AND NOT pn.is_resume
  LEFT JOIN rn ON TRUE
),
ranked AS (
  SELECT id, similarity, row_number() OVER (ORDER BY similarity DESC, id ASC) AS rank FROM scores
)
SELECT (SELECT resume_id FROM resume) AS resume_id, s.id, c.job, c.title, c.company, c.location, s.similarity FROM scores s JOIN corpus c USING (id)
