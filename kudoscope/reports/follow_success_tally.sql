-- The follow requests of each run, and those answered with 200.
SELECT as_of, count(*) AS requests, count(*) FILTER (status = 200) AS followed
FROM action_results
WHERE action = 'follow'
GROUP BY as_of
