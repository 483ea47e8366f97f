-- The salary facts of the city 'Port Calloway, CA'.
SELECT loc AS location, job, salary_med, demand FROM salary_info WHERE loc = 'Port Calloway, CA'
