-- The stored notes that their account's latest page should show, but does not.
WITH latest AS (
    SELECT request_key AS accountid, fetched_at, items, [note ->> 'id' FOR note IN items] AS ids
    FROM (${pages})
    WHERE source = 'notes' AND items IS NOT NULL
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY request_key)
), elements AS (
    SELECT accountid, fetched_at, generate_subscripts(items, 1) AS place,
           unnest(items) ->> 'id' AS id, unnest(items) ->> 'createdAt' AS created_at
    FROM latest
), dated AS (
    SELECT accountid, id, place, epoch_us(fetched_at) - epoch_us(
               CASE WHEN regexp_matches(created_at, 'T.*[Z+-]')
                    THEN TRY_CAST(created_at AS TIMESTAMPTZ)
                    ELSE timezone('UTC', TRY_CAST(created_at AS TIMESTAMP)) END) AS age
    FROM elements
), distinct_notes AS (
    SELECT accountid, age, min(place) AS place
    FROM dated WHERE age IS NOT NULL GROUP BY accountid, id, age
), older_half AS (
    FROM distinct_notes QUALIFY age >= quantile_disc(age, 0.5) OVER (PARTITION BY accountid)
), in_order AS (
    FROM older_half QUALIFY age = min(age) OVER (PARTITION BY accountid ORDER BY place DESC)
), ends AS (
    SELECT accountid, CASE WHEN ages[-1] > 2 * ages[-2] THEN ages[-2] ELSE ages[-1] END AS reach
    FROM (SELECT accountid, list(age ORDER BY place) AS ages FROM in_order GROUP BY accountid)
), stored AS (
    SELECT accountid, noteid, max(timestamp) AS timestamp
    FROM notelist WHERE noteid IS NOT NULL GROUP BY accountid, noteid
)
SELECT accountid, noteid, timestamp, fetched_at AS checked_at
FROM stored JOIN latest USING (accountid) LEFT JOIN ends USING (accountid)
WHERE timestamp < fetched_at AND NOT list_contains(ids, noteid)
  AND (len(ids) < 100 OR epoch_us(fetched_at) - epoch_us(timestamp) < reach)
