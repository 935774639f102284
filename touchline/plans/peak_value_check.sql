-- Stored peak against the largest listed amount per player.
SELECT player_id,
       max(highest_market_value) AS stored_peak,
       max(market_value_amount) AS max_amount,
       count(DISTINCT highest_market_value) AS peak_variants,
       CASE WHEN max(highest_market_value) IS NULL OR max(market_value_amount) IS NULL THEN 'unknown'
            WHEN max(highest_market_value) = max(market_value_amount) THEN 'match'
            WHEN max(highest_market_value) > max(market_value_amount) THEN 'above'
            ELSE 'below' END AS status
FROM market_value_history
GROUP BY player_id
