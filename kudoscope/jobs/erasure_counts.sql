-- What erasing the excluded users removes from and changes in each table.
WITH owned AS (
    SELECT 'notelist' AS table_name, accountid AS owner FROM notelist
    UNION ALL SELECT 'reactionlist', userid FROM reactionlist
    UNION ALL SELECT 'action_results', userid FROM action_results
    UNION ALL SELECT 'note_responses', request_key FROM note_responses
), bodies AS (
    SELECT body, items, (SELECT coalesce(list(userid), []) FROM excluded_users) AS ids
    FROM reaction_responses JOIN (${pages}) USING (request_key, fetched_at)
    WHERE source = 'reactions'
), effects AS (
    SELECT table_name, coalesce(owner IN (FROM excluded_users), false) AS removed, 0 AS blanked,
           false AS changed
    FROM owned
    UNION ALL
    SELECT 'reaction_responses', false,
           len([item FOR item IN items IF list_contains(ids, item ->> '$.user.id')]) AS blanked,
           coalesce(blanked, len([id FOR id IN ids IF contains(body, id)])) > 0
    FROM bodies
)
SELECT table_name, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (changed) AS rows_changed,
       CAST(coalesce(sum(blanked), 0) AS BIGINT) AS elements_blanked,
       count(*) FILTER (NOT removed) AS rows_left
FROM (VALUES ('notelist'), ('reactionlist'), ('action_results'), ('note_responses'),
             ('reaction_responses')) AS names (table_name)
LEFT JOIN effects USING (table_name)
GROUP BY table_name
