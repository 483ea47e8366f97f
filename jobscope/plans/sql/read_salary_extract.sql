-- The extract of the city slug Port_Calloway: facts of locations whose city part is Port Calloway.
SELECT loc AS location, job, salary_med,
       CAST(CASE demand WHEN 'Very Low' THEN 1 WHEN 'Low' THEN 2 WHEN 'Medium' THEN 3
                        WHEN 'High' THEN 4 WHEN 'Very High' THEN 5 END AS INTEGER) AS demand
FROM salary_info
WHERE loc = 'Port Calloway, CA'
