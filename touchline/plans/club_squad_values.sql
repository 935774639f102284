-- Clubs of the first fetched profiles with the summed latest value of their players.
WITH p AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
), latest AS (
  SELECT player_id, market_value_amount AS v
  FROM market_value_history
  WHERE market_value_amount IS NOT NULL AND valuation_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id
                             ORDER BY valuation_date DESC, market_value_amount DESC,
                                      valuation_club ASC NULLS LAST) = 1
)
SELECT p.club, count(*) AS players, count(l.v) AS valued_players,
       CAST(coalesce(sum(l.v), 0) AS BIGINT) AS squad_value, max(l.v) AS top_value
FROM p LEFT JOIN latest l ON l.player_id = p.player_id
WHERE p.club IS NOT NULL
GROUP BY p.club
