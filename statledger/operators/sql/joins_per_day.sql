-- New registry rows per calendar day of first_seen, with the running total.
WITH d AS (SELECT CAST(first_seen AS DATE) AS join_date, count(*) AS joined
           FROM player_registry WHERE first_seen IS NOT NULL GROUP BY 1)
SELECT join_date, CAST(joined AS BIGINT) AS joined,
       CAST(sum(joined) OVER (ORDER BY join_date) AS BIGINT) AS cumulative
FROM d
