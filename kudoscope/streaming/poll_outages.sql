-- The runs of consecutive minutes in which more than half of the reaction polls failed.
WITH polls AS (
    SELECT request_key, date_trunc('minute', timezone('UTC', fetched_at)) AS minute,
           items IS NULL AS failed
    FROM (${pages})
    WHERE source = 'reactions'
), bad AS (
    SELECT minute, minute - to_minutes(row_number() OVER (ORDER BY minute)) AS outage
    FROM polls
    GROUP BY minute
    HAVING 2 * count(*) FILTER (failed) > count(*)
)
SELECT timezone('UTC', min(minute)) AS started_at,
       CAST(count(DISTINCT minute) AS INTEGER) AS minutes, count(*) AS responses,
       count(*) FILTER (failed) AS failures, count(DISTINCT request_key) FILTER (failed) AS notes
FROM polls JOIN bad USING (minute)
GROUP BY outage
