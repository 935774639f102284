-- Monthly value series per player with a profile, stats and a dated value:
-- observed months keep their mean, months between are interpolated.
WITH players AS (
  SELECT DISTINCT player_id FROM profiles
  WHERE player_id IN (SELECT player_id FROM players_stats)
), valued AS (
  SELECT DISTINCT * FROM market_value_history
  WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
    AND player_id IN (SELECT player_id FROM players)
), monthly AS (
  SELECT player_id, CAST(date_trunc('month', valuation_date) AS DATE) AS month,
         avg(CAST(market_value_amount AS DOUBLE)) AS value
  FROM valued GROUP BY 1, 2
), linked AS (
  SELECT *, lead(month) OVER w AS next_month, lead(value) OVER w AS next_value
  FROM monthly
  WINDOW w AS (PARTITION BY player_id ORDER BY month)
), steps AS (
  SELECT player_id, month, value, next_value,
         coalesce(CAST(date_diff('month', month, next_month) AS INTEGER), 1) AS gap
  FROM linked
), expanded AS (
  SELECT player_id, month, value, next_value, gap, unnest(range(gap)) AS k FROM steps
)
SELECT player_id, CAST(month + to_months(CAST(k AS INTEGER)) AS DATE) AS month,
       CASE WHEN k = 0 THEN value ELSE value + (next_value - value) * k / gap END
         AS market_value,
       k = 0 AS is_observed
FROM expanded
