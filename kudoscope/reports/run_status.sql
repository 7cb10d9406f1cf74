-- The run's requests by what the ledger knows of them, and the quarantined responses by status.
SELECT 'outbox' AS area, o.action AS subject,
       CASE WHEN l.action IS NULL THEN 'new' WHEN successes > 0 THEN 'done' ELSE 'tried' END AS state,
       count(*) AS num
FROM (${outbox}) AS o
LEFT JOIN (${action_ledger}) AS l
    ON l.action = o.action AND l.instance = o.instance AND l.userid = o.userid
    AND l.list_id IS NOT DISTINCT FROM o.list_id
GROUP BY 1, 2, 3
UNION ALL
SELECT 'quarantine', source, coalesce(CAST(status AS VARCHAR), 'none'), count(*)
FROM (${pages})
WHERE items IS NULL
GROUP BY 1, 2, 3
