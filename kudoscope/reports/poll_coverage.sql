-- Each polled account's polls, failures, full pages and gaps.
WITH polls AS (
    SELECT request_key AS accountid, fetched_at, [note ->> 'id' FOR note IN items] AS ids
    FROM (${pages})
    WHERE source = 'notes'
), linked AS (
    SELECT *, lag(ids) OVER (PARTITION BY accountid, ids IS NULL ORDER BY fetched_at) AS previous
    FROM polls
)
SELECT accountid, count(fetched_at) AS polls, count(fetched_at) - count(ids) AS failed,
       max(fetched_at) FILTER (ids IS NOT NULL) AS last_usable_at,
       count(*) FILTER (len(ids) >= 100) AS full_pages,
       count(*) FILTER (len(ids) >= 100 AND NOT list_has_any(ids, previous)) AS gaps
FROM polled_accounts LEFT JOIN linked USING (accountid)
GROUP BY accountid
