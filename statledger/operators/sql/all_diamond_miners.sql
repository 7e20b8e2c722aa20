-- Every mined diamond-ore counter with the player's name and last seen time.
SELECT p.name, c.stat_value AS diamonds_mined, p.last_seen
FROM stored_counters c JOIN player_registry p ON p.uuid = c.uuid
WHERE c.section = 'mined' AND c.stat_key = 'minecraft:diamond_ore'
ORDER BY c.stat_value DESC NULLS LAST, c.uuid
