-- Contracts ending from 2024-01-01 to 2025-01-01 inclusive, with the latest value.
WITH p AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
), latest AS (
  SELECT player_id, market_value_amount, valuation_date
  FROM market_value_history
  WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id
                             ORDER BY valuation_date DESC, market_value_amount DESC,
                                      valuation_club ASC NULLS LAST) = 1
)
SELECT p.player_id, p.full_name, p.club, p.contract_expires,
       l.market_value_amount AS latest_value, l.valuation_date AS latest_value_date
FROM p LEFT JOIN latest l ON l.player_id = p.player_id
WHERE p.contract_expires BETWEEN DATE '2024-01-01' AND DATE '2025-01-01'
