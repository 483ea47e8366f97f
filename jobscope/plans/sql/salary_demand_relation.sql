-- Correlation between demand level and median salary over each job's distinct facts.
WITH facts AS (
  SELECT DISTINCT job, loc, salary_med, demand,
         CASE demand WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3 WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS level
  FROM salary_info
)
SELECT job, count(*) AS facts,
       CASE WHEN min(level) < max(level) AND min(salary_med) < max(salary_med) THEN round(corr(level, salary_med), 6) END AS correlation
FROM facts WHERE job IS NOT NULL AND salary_med IS NOT NULL AND level IS NOT NULL GROUP BY job
