-- The rows of each store that fail each check.
WITH notes AS (
    SELECT *, count(DISTINCT (text, timestamp, accountid)) OVER (PARTITION BY noteid) AS variants
    FROM notelist
), reactions AS (
    SELECT *, noteid IS NOT NULL AND userid IS NOT NULL AS complete,
           count(DISTINCT (username, host)) OVER (PARTITION BY noteid, userid) AS variants,
           EXISTS (SELECT 1 FROM notelist AS n WHERE n.noteid = r.noteid) AS known
    FROM reactionlist AS r
)
SELECT 'notelist' AS table_name,
       unnest(['null_key', 'repeated_key', 'conflicting_key', 'null_timestamp']) AS check_name,
       unnest([count(*) - count(noteid),
               count(noteid) - count(DISTINCT noteid),
               count(noteid) FILTER (variants > 1),
               count(*) - count(timestamp)]) AS failing_rows,
       count(*) AS total_rows
FROM notes
UNION ALL
SELECT 'reactionlist',
       unnest(['null_key', 'repeated_key', 'conflicting_key', 'unknown_note']),
       unnest([count(*) FILTER (NOT complete),
               count(*) FILTER (complete) - count(DISTINCT (noteid, userid)) FILTER (complete),
               count(*) FILTER (complete AND variants > 1),
               count(noteid) FILTER (NOT known)]),
       count(*)
FROM reactions
