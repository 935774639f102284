-- Typed valuation history: one row per list item of each player's first
-- readable market payload (lowest fetch_seq), amounts in whole euros.
WITH docs AS (
  SELECT fetch_seq, url, regexp_replace(body, '^\x{FEFF}', '') AS body
  FROM landed WHERE kind = 'market'
), readable AS (
  SELECT * FROM docs
  WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
             AND coalesce(json_type(body, '$.list') = 'ARRAY', false) ELSE false END
), keyed AS (
  SELECT TRY_CAST(regexp_extract(url, '/(?:graph)/([0-9]+)', 1) AS BIGINT) AS player_id,
         fetch_seq, body
  FROM readable
), chosen AS (
  SELECT player_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) AS rn
    FROM keyed WHERE player_id IS NOT NULL)
  WHERE rn = 1
), items AS (
  SELECT player_id,
         json_extract_string(body, '$.highest') AS highest,
         json_extract_string(body, '$.highest_date') AS highest_date,
         json_extract_string(body, '$.last_change') AS last_change,
         unnest(json_extract(body, '$.list[*]')) AS item
  FROM chosen
), fields AS (
  SELECT player_id, highest, highest_date, last_change,
         json_extract_string(item, '$.verein') AS verein,
         trim(json_extract_string(item, '$.age')) AS age,
         trim(json_extract_string(item, '$.mw')) AS mw,
         json_extract_string(item, '$.datum_mw') AS datum_mw
  FROM items
)
SELECT
  verein AS valuation_club,
  CASE WHEN regexp_full_match(age, '[0-9]+') THEN TRY_CAST(age AS INTEGER) END AS valuation_age,
  player_id,
  CASE WHEN regexp_full_match(mw, '€([0-9]+(\.[0-9]+)?|\.[0-9]+)([km]?)') THEN
    CAST(floor(CAST(regexp_extract(mw, '€([0-9]+(\.[0-9]+)?|\.[0-9]+)', 1) AS DECIMAL(30, 6))
               * CASE regexp_extract(mw, '([km]?)$', 1) WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000
                 ELSE 1 END) AS BIGINT)
  END AS market_value_amount,
  CASE WHEN mw IN ('-', '') THEN NULL ELSE substr(mw, 1, 1) END AS currency,
  CAST(try_strptime(regexp_replace(trim(datum_mw), '\s+', ' ', 'g'), '%b %d, %Y') AS DATE)
    AS valuation_date,
  CASE WHEN regexp_full_match(trim(highest), '€([0-9]+(\.[0-9]+)?|\.[0-9]+)([km]?)') THEN
    CAST(floor(CAST(regexp_extract(trim(highest), '€([0-9]+(\.[0-9]+)?|\.[0-9]+)', 1)
                    AS DECIMAL(30, 6))
               * CASE regexp_extract(trim(highest), '([km]?)$', 1) WHEN 'k' THEN 1000
                 WHEN 'm' THEN 1000000 ELSE 1 END) AS BIGINT)
  END AS highest_market_value,
  CAST(try_strptime(regexp_replace(trim(highest_date), '\s+', ' ', 'g'), '%b %d, %Y') AS DATE)
    AS highest_market_value_date,
  CAST(try_strptime(regexp_replace(trim(last_change), '\s+', ' ', 'g'), '%b %d, %Y') AS DATE)
    AS last_change_date
FROM fields
