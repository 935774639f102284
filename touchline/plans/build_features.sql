-- Training rows: valued valuations x first profile x every stats line, grouped by the feature tuple.
WITH p AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
)
SELECT p.player_id, p.full_name, h.market_value_amount,
       CAST(2024 - year(p.date_of_birth) AS INTEGER) AS age, p.height, p.club, p.caps, p.goals,
       s.appearances, s.goals AS season_goals, s.assists, s.yellow_cards, s.second_yellow_cards,
       s.red_cards, s.minutes,
       CAST(month(h.valuation_date) AS INTEGER) AS market_value_month,
       CAST(year(h.valuation_date) AS INTEGER) AS market_value_year,
       count(DISTINCT s.season) AS num_seasons_played
FROM market_value_history h
JOIN p ON p.player_id = h.player_id
JOIN players_stats s ON s.player_id = h.player_id
WHERE h.market_value_amount IS NOT NULL
GROUP BY ALL
