-- Lower-cased names shared by at least two players.
SELECT lower(name) AS name_key, CAST(count(DISTINCT uuid) AS BIGINT) AS players,
       CAST(count(DISTINCT name) AS BIGINT) AS spellings
FROM player_registry WHERE name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT uuid) >= 2
