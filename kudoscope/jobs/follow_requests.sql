-- The follow requests for the stores as they stand.
SELECT * EXCLUDE (num) FROM (${outbox}) WHERE action = 'follow'
