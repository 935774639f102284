-- Run dates with profile, valuation or stats documents the ledger does not record.
WITH docs AS (
  SELECT DISTINCT fetch_seq, kind, run_date,
         CASE WHEN kind = 'profile' THEN url
              ELSE CAST(TRY_CAST(nullif(regexp_extract(url, '/(?:spieler|graph)/([0-9]+)', 1), '') AS BIGINT) AS VARCHAR)
         END AS doc_key
  FROM landed WHERE kind IN ('profile', 'market', 'stats')
), keys AS (
  SELECT DISTINCT kind,
         CASE WHEN kind = 'profile' THEN key
              WHEN regexp_full_match(key, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND TRY_CAST(trim(key) AS DOUBLE) = floor(TRY_CAST(trim(key) AS DOUBLE))
              THEN CAST(CAST(TRY_CAST(trim(key) AS DOUBLE) AS BIGINT) AS VARCHAR)
         END AS doc_key
  FROM ledger WHERE kind IN ('profile', 'market', 'stats')
)
SELECT d.run_date,
       count(*) FILTER (WHERE k.doc_key IS NULL) AS missing,
       count(*) AS total
FROM docs d LEFT JOIN (SELECT * FROM keys WHERE doc_key IS NOT NULL) k
  ON k.kind = d.kind AND k.doc_key = d.doc_key
GROUP BY d.run_date
HAVING count(*) FILTER (WHERE k.doc_key IS NULL) > 0
