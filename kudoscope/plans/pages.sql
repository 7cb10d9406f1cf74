-- Each distinct response of both sources. items is null unless the body is an array of objects.
WITH landed AS (
    SELECT 'notes' AS source, request_key, fetched_at, status, body FROM note_responses
    UNION ALL
    SELECT 'reactions', request_key, fetched_at, status, body FROM reaction_responses
), parsed AS (
    SELECT source, request_key, fetched_at, status, count(*) AS copies,
           CASE WHEN json_valid(body) THEN body END AS document
    FROM landed
    GROUP BY source, request_key, fetched_at, status, body
)
SELECT source, request_key, fetched_at, status, copies,
       CASE WHEN json_type(document) = 'ARRAY'
                 AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]') END AS items
FROM parsed
