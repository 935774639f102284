-- The 50 largest rises from first to latest valuation (largest amount on a shared date).
WITH v AS (
  SELECT * FROM market_value_history
  WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
), f AS (
  SELECT player_id,
         arg_min(market_value_amount, (valuation_date, -market_value_amount)) AS first_value,
         arg_max(market_value_amount, (valuation_date, market_value_amount)) AS last_value
  FROM v GROUP BY player_id
)
SELECT player_id, first_value, last_value, last_value - first_value AS rise
FROM f ORDER BY rise DESC, player_id ASC LIMIT 50
