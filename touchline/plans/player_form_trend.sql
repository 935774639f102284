-- Season-on-season form per player: goals and minutes per appearance and
-- their change from the previous season (seasons ordered by first year).
WITH totals AS (
  SELECT player_id, season,
         sum(coalesce(appearances, 0))::BIGINT AS appearances,
         sum(coalesce(goals, 0))::BIGINT AS goals,
         sum(coalesce(minutes, 0.0)) AS minutes
  FROM players_stats
  WHERE season IS NOT NULL
  GROUP BY player_id, season
), dated AS (
  SELECT *,
         CASE WHEN regexp_matches(season, '[0-9]{4}') THEN CAST(regexp_extract(season, '[0-9]{4}') AS INTEGER)
              WHEN regexp_matches(season, '^[0-9]{2}/[0-9]{2}$') THEN
                CASE WHEN CAST(substr(season, 1, 2) AS INTEGER) < 50
                     THEN CAST(substr(season, 1, 2) AS INTEGER) + 2000
                     ELSE CAST(substr(season, 1, 2) AS INTEGER) + 1900 END
         END AS start_year
  FROM totals
), rates AS (
  SELECT player_id, season, start_year, appearances,
         CASE WHEN appearances > 0 THEN goals / appearances END AS goals_per_appearance,
         CASE WHEN appearances > 0 THEN minutes / appearances END AS minutes_per_appearance
  FROM dated
)
SELECT player_id, season, appearances, goals_per_appearance, minutes_per_appearance,
       lag(season) OVER w AS previous_season,
       goals_per_appearance - lag(goals_per_appearance) OVER w AS goals_per_appearance_change,
       minutes_per_appearance - lag(minutes_per_appearance) OVER w AS minutes_per_appearance_change
FROM rates
WINDOW w AS (PARTITION BY player_id ORDER BY start_year NULLS LAST, season)
