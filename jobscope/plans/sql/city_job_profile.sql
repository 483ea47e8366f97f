-- Per city and job over distinct facts: summed salary and the top demand level.
SELECT loc AS location, job, CAST(sum(salary_med) AS BIGINT) AS salary,
       CAST(max(CASE demand WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3
                            WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END) AS INTEGER) AS demand_level
FROM (SELECT DISTINCT job, loc, salary_med, demand FROM salary_info)
WHERE job IS NOT NULL AND loc IS NOT NULL
GROUP BY loc, job
