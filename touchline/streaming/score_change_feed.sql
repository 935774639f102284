-- Score changes per match (date, home, away) over its snapshots in fetch order.
WITH obs AS (
  SELECT match_date, home_team, away_team, fetch_seq, score FROM (
    SELECT *, row_number() OVER (PARTITION BY match_date, home_team, away_team, fetch_seq
                                 ORDER BY competition_pos, match_pos) AS rn
    FROM (SELECT DISTINCT * FROM matches))
  WHERE rn = 1
), marked AS (
  SELECT *, lag(score) OVER w AS previous_score, lag(fetch_seq) OVER w AS previous_seq
  FROM obs
  WINDOW w AS (PARTITION BY match_date, home_team, away_team ORDER BY fetch_seq)
)
SELECT match_date, home_team, away_team, fetch_seq, previous_score, score
FROM marked
WHERE previous_seq IS NULL OR previous_score IS DISTINCT FROM score
