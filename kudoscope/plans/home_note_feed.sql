-- Every polled version of the home account's notes.
SELECT accountid, fetched_at, position, noteid, text, timestamp
FROM (${note_sightings})
WHERE accountid IN (SELECT my_userid FROM instance_config WHERE is_home)
