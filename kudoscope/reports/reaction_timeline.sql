-- Each polled reaction with its emoji and the two times between which it was made.
WITH polls AS (
    SELECT request_key AS noteid, fetched_at, items
    FROM (${pages}) WHERE source = 'reactions' AND items IS NOT NULL
), firsts AS (
    SELECT noteid, item ->> '$.user.id' AS userid, item ->> 'type' AS emoji,
           fetched_at AS first_seen_at
    FROM (SELECT noteid, fetched_at, unnest(items) AS item FROM polls)
    WHERE userid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY noteid, userid ORDER BY fetched_at, emoji NULLS LAST) = 1
), marks AS (
    SELECT noteid, fetched_at AS mark FROM polls WHERE len(items) < 100
    UNION ALL
    SELECT noteid, timestamp FROM (${note_times})
)
SELECT f.noteid, userid, emoji, max(mark) AS made_after, first_seen_at
FROM firsts AS f LEFT JOIN marks AS m ON m.noteid = f.noteid AND mark < first_seen_at
GROUP BY f.noteid, userid, emoji, first_seen_at
