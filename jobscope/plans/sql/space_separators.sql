-- Every description with the 21 separator characters turned into spaces.
SELECT id, translate(description, '#+_/(){}!^?<>"*[]|@,;', '                     ') AS text FROM job_postings
