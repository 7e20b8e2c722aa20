-- Every killed_by counter with the player's name and last seen time.
SELECT p.name, c.stat_key AS cause_of_death, c.stat_value AS death_count, p.last_seen
FROM stored_counters c JOIN player_registry p ON p.uuid = c.uuid
WHERE c.section = 'killed_by'
ORDER BY lower(p.name) ASC NULLS FIRST, c.stat_value DESC NULLS LAST, c.uuid, c.stat_key
