-- Count, mean and range of values per age at valuation, repeats counted once.
SELECT valuation_age, count(*) AS valuations, CAST(avg(market_value_amount) AS DOUBLE) AS avg_value,
       min(market_value_amount) AS min_value, max(market_value_amount) AS max_value
FROM (SELECT DISTINCT * FROM market_value_history
      WHERE valuation_age IS NOT NULL AND market_value_amount IS NOT NULL)
GROUP BY valuation_age
