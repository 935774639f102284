-- Most recent valued valuation per player.
SELECT player_id, valuation_date, market_value_amount, valuation_club
FROM market_value_history
WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id
                           ORDER BY valuation_date DESC, market_value_amount DESC,
                                    valuation_club ASC NULLS LAST) = 1
