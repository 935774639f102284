-- Ten leading goal scorers per season from season totals.
WITH t AS (
  SELECT player_id, season, sum(coalesce(goals, 0)) AS goals, sum(coalesce(minutes, 0)) AS minutes
  FROM players_stats WHERE season IS NOT NULL GROUP BY player_id, season
), r AS (
  SELECT season, row_number() OVER (PARTITION BY season
                                    ORDER BY goals DESC, minutes ASC, player_id ASC) AS rn,
         player_id, goals, minutes
  FROM t
)
SELECT season, CAST(rn AS INTEGER) AS "rank", player_id, CAST(goals AS BIGINT) AS goals,
       CAST(minutes AS DOUBLE) AS minutes
FROM r WHERE rn <= 10
