-- The requests never accepted, with their unsettled runs since the last settled one.
WITH marked AS (
    SELECT *,
           max(as_of) FILTER (status <> 429 AND status < 500) OVER request AS last_settled,
           count(*) FILTER (status BETWEEN 200 AND 299) OVER request AS accepted
    FROM action_results
    WINDOW request AS (PARTITION BY action, instance, userid, list_id)
)
SELECT action, instance, userid, list_id, max(as_of) AS last_as_of,
       count(DISTINCT as_of) AS failed_runs, min(as_of) AS failing_since
FROM marked
WHERE accepted = 0 AND (last_settled IS NULL OR as_of > last_settled)
GROUP BY action, instance, userid, list_id
