-- Every description split on runs of Unicode white space, stop words dropped, single-spaced.
SELECT id,
       array_to_string(list_filter(
         regexp_split_to_array(description, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
         lambda w: w <> '' AND w NOT IN ('the', 'and', 'of', 'in', 'it')), ' ') AS text
FROM job_postings
