-- Every description cleaned for matching.
SELECT id,
       array_to_string(list_filter(string_split(
         regexp_replace(translate(lower(description), '#+_/(){}!^?<>"*[]|@,;', '                     '),
                        '[^a-z ]', '', 'g'), ' '),
         lambda w: w <> '' AND w NOT IN ('the', 'and', 'of', 'in', 'it')), ' ') AS desc_clean
FROM job_postings
