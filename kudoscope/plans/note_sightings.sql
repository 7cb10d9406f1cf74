-- Every element with a text in the usable note responses.
WITH elements AS (
    SELECT request_key, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS note
    FROM (${pages})
    WHERE source = 'notes'
)
SELECT request_key AS accountid, fetched_at, CAST(place AS INTEGER) AS position,
       note ->> 'id' AS noteid, note ->> 'text' AS text, note ->> 'createdAt' AS created_at,
       CASE WHEN regexp_matches(created_at, 'T.*[Z+-]') THEN TRY_CAST(created_at AS TIMESTAMPTZ)
            ELSE timezone('UTC', TRY_CAST(created_at AS TIMESTAMP)) END AS timestamp
FROM elements
WHERE (note ->> 'text') IS NOT NULL
