-- The users that each lookback and threshold picks, and their share of the pairs.
WITH lookbacks AS (SELECT unnest([1, 3, 7, 14, 28]) AS days),
grid AS (SELECT days, CAST(unnest(range(21)) AS INTEGER) AS threshold FROM lookbacks),
counts AS (
    SELECT days, userid, count(*) AS num
    FROM reactionlist
    JOIN notelist USING (noteid)
    JOIN lookbacks ON timezone('Asia/Tokyo', timestamp) >= DATE '2024-01-30' - days
    WHERE userid IS NOT NULL
    GROUP BY days, userid
)
SELECT days, threshold, count(*) FILTER (num > threshold) AS candidates,
       CAST(coalesce(sum(num) FILTER (num > threshold), 0) AS BIGINT) AS reactions,
       reactions / sum(num) AS share
FROM grid LEFT JOIN counts USING (days)
GROUP BY days, threshold
