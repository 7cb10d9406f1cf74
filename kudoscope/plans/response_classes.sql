-- Whether each response is usable, empty or rejected.
SELECT source, request_key, fetched_at, status, copies,
       CASE WHEN items IS NULL THEN 'rejected'
            WHEN len(items) = 0 THEN 'empty'
            ELSE 'ok' END AS kind,
       CAST(len(items) AS INTEGER) AS elements
FROM (${pages})
