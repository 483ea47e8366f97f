-- Every salary fact with its demand level 1..5 (NULL for other labels).
SELECT job, loc, salary_med, demand,
       CAST(CASE demand WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3
                        WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS INTEGER) AS demand_code
FROM salary_info
