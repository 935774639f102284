-- Valuation and stats downloads of crawled players that the ledger does not record as finished.
WITH players AS (
  SELECT DISTINCT CAST(regexp_extract(url, '/spieler/([0-9]+)', 1) AS BIGINT) AS player_id
  FROM landed WHERE kind = 'profile' AND regexp_matches(url, '/spieler/[0-9]+')
), work AS (
  SELECT 'market' AS kind, player_id FROM players UNION ALL SELECT 'stats', player_id FROM players
), done AS (
  SELECT DISTINCT kind, CAST(v AS BIGINT) AS player_id FROM (
    SELECT kind, TRY_CAST(trim(key) AS DOUBLE) AS v FROM ledger
    WHERE kind IN ('market', 'stats')
      AND regexp_full_match(key, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'))
  WHERE v = floor(v)
)
SELECT kind, player_id FROM work
WHERE (kind, player_id) NOT IN (SELECT (kind, player_id) FROM done)
