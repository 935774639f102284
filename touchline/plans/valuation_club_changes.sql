-- Each change of valuation club per player in (date, club) order.
WITH d AS (
  SELECT DISTINCT player_id, valuation_date, valuation_club FROM market_value_history
  WHERE valuation_date IS NOT NULL AND valuation_club IS NOT NULL
), l AS (
  SELECT *, lag(valuation_club) OVER (PARTITION BY player_id
                                      ORDER BY valuation_date, valuation_club) AS prev
  FROM d
)
SELECT player_id, valuation_date AS change_date, prev AS from_club, valuation_club AS to_club
FROM l WHERE prev IS NOT NULL AND prev <> valuation_club
