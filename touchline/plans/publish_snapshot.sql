-- Rows stored per table for the default run date (2024-04-01).
SELECT 'profiles' AS table_name, DATE '2024-04-01' AS run_date, count(*) AS row_count
FROM profiles
UNION ALL
SELECT 'market_value_history', DATE '2024-04-01', count(*) FROM market_value_history
UNION ALL
SELECT 'players_stats', DATE '2024-04-01', count(*) FROM players_stats
