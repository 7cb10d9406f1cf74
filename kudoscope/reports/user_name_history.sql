-- The periods of each user's consecutive equal sightings.
WITH sightings AS (
    SELECT * FROM (${reaction_sightings})
    WHERE userid IS NOT NULL AND username IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY userid, fetched_at ORDER BY username, host) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY [username, host] IS DISTINCT FROM
        lag([username, host]) OVER (PARTITION BY userid ORDER BY fetched_at)
)
SELECT userid, CAST(row_number() OVER periods AS INTEGER) AS version, username, host,
       fetched_at AS valid_from, lead(fetched_at) OVER periods AS valid_to
FROM changes
WINDOW periods AS (PARTITION BY userid ORDER BY fetched_at)
