-- The stored notes with the latest polled texts merged in.
WITH stored AS (
    SELECT noteid, max(text) AS text FROM notelist WHERE noteid IS NOT NULL GROUP BY noteid
), polled AS (
    SELECT * FROM (${note_sightings})
    WHERE noteid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY noteid ORDER BY fetched_at DESC, text DESC) = 1
)
SELECT noteid, coalesce(p.text, s.text) AS text, p.fetched_at AS seen_at,
       CASE WHEN s.text IS NULL THEN 'inserted'
            WHEN p.text <> s.text THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM stored AS s FULL JOIN polled AS p USING (noteid)
