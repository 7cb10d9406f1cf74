-- The follow requests of this run that never had status 200.
SELECT instance, userid, num, count(as_of) AS attempts, max(as_of) AS last_as_of
FROM (${outbox}) LEFT JOIN action_results USING (action, instance, userid)
WHERE action = 'follow'
GROUP BY instance, userid, num
HAVING count(*) FILTER (status = 200) = 0
