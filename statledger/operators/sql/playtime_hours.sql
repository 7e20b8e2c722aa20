-- Hours played (play time / 72000, half up to 4 decimals) per player, longest first.
SELECT p.name,
       CAST(CAST((2 * 10000 * CAST(c.stat_value AS HUGEINT) + 72000) // (2 * 72000) AS DECIMAL(38,0)) * 0.0001
            AS DECIMAL(20,4)) AS hours_played
FROM stored_counters c JOIN player_registry p ON p.uuid = c.uuid
WHERE c.section = 'custom' AND c.stat_key = 'minecraft:play_time'
ORDER BY hours_played DESC NULLS LAST, c.uuid
