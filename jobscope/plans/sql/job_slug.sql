-- File key of each job title: spaces and slashes removed.
SELECT DISTINCT job, replace(replace(job, ' ', ''), '/', '') AS job_slug FROM salary_info WHERE job IS NOT NULL
