-- File key of each location: the city before the first comma, spaces to underscores.
SELECT DISTINCT loc, replace(split_part(loc, ',', 1), ' ', '_') AS city_slug FROM salary_info WHERE loc IS NOT NULL
