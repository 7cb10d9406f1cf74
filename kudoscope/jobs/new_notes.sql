-- The notes that loading all responses adds to the store.
WITH loadable AS (
    SELECT * FROM (${note_sightings})
    QUALIFY NOT bool_or(created_at IS NOT NULL AND timestamp IS NULL)
        OVER (PARTITION BY accountid, fetched_at)
)
SELECT text, noteid, timestamp, accountid
FROM loadable AS l
WHERE NOT EXISTS (SELECT 1 FROM notelist AS n WHERE n.noteid IS NOT DISTINCT FROM l.noteid)
QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY noteid)
