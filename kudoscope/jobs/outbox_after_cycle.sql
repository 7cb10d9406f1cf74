-- The outbox after loading the notes, and then the reactions to the 100 newest of them.
WITH notelist AS (${notes_after_load}),
reactionlist AS (
    SELECT * FROM reactionlist UNION ALL BY NAME SELECT * FROM (${new_reactions_to_latest_notes})
)
SELECT * FROM (${outbox})
