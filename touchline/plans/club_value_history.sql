-- Each club's players and summed value per month; a valuation counts until the player's next, 12 months at most.
WITH v AS (
  SELECT player_id, date_trunc('month', valuation_date)::DATE AS month, market_value_amount AS amount, valuation_club AS club
  FROM market_value_history
  WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id, date_trunc('month', valuation_date)
                             ORDER BY valuation_date DESC, market_value_amount DESC, valuation_club ASC NULLS LAST) = 1
), held AS (
  SELECT *, lead(month) OVER (PARTITION BY player_id ORDER BY month) AS next_month FROM v
), months AS (
  SELECT unnest(generate_series((SELECT min(month) FROM v), (SELECT max(month) FROM v), INTERVAL 1 MONTH))::DATE AS month
)
SELECT m.month, h.club, count(*) AS players, sum(h.amount)::BIGINT AS club_value
FROM months m JOIN held h ON m.month >= h.month AND m.month < h.month + INTERVAL 12 MONTH
                         AND (h.next_month IS NULL OR m.month < h.next_month)
WHERE h.club IS NOT NULL
GROUP BY m.month, h.club
