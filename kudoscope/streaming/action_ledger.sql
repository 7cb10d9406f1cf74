-- The attempts and successes of each request.
WITH judged AS (
    SELECT *, status = 200 OR (action <> 'follow' AND status BETWEEN 200 AND 299) AS success
    FROM action_results
)
SELECT action, instance, userid, list_id, count(*) AS attempts,
       count(*) FILTER (success) AS successes, min(as_of) FILTER (success) AS first_success,
       max(as_of) AS last_as_of
FROM judged
GROUP BY action, instance, userid, list_id
