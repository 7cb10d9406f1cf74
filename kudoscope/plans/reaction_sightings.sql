-- Every element of the usable reaction responses.
WITH elements AS (
    SELECT request_key, fetched_at, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (${pages})
    WHERE source = 'reactions'
)
SELECT request_key AS noteid, fetched_at, CAST(place AS INTEGER) AS position,
       item ->> '$.user.id' AS userid, item ->> '$.user.username' AS username,
       coalesce(item ->> '$.user.host', 'home.example') AS host
FROM elements
