-- The reactions that loading the responses for the 100 newest notes adds to the store.
SELECT * FROM (${new_reactions}) WHERE noteid IN (SELECT noteid FROM (${latest_notes}))
