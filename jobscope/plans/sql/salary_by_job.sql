-- The salary facts of the job 'Data Engineer'.
SELECT job, loc AS location, salary_med, demand FROM salary_info WHERE job = 'Data Engineer'
