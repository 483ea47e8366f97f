-- Postings found by the search query 'data engineer', compared exactly.
SELECT * FROM job_postings WHERE job_query = 'data engineer'
