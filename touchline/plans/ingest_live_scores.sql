-- Competition and match rows of every live-score snapshot: headings in page
-- order, each taking the first score table after it; a heading without
-- matches keeps one row with empty match columns.
WITH docs AS (
  SELECT DISTINCT fetch_seq, url, regexp_replace(body, '^\x{FEFF}', '') AS body
  FROM landed WHERE kind = 'live'
), readable AS (
  SELECT fetch_seq, url,
         regexp_extract_all(body,
           '(?si)(<div\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?kategorie(?:\s[^"]*)?["][^>]*>.*?</div\s*>'
           || '|<table\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?livescore(?:\s[^"]*)?["][^>]*>.*?</table\s*>)',
           1) AS blocks
  FROM docs
  WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
    AND regexp_matches(body, '(?i)</html\s*>') AND regexp_matches(body, '(?is)<h1\b')
), numbered AS (
  SELECT fetch_seq, url, blocks, unnest(blocks) AS block, generate_subscripts(blocks, 1) AS i
  FROM readable
), heads AS (
  SELECT TRY_CAST(regexp_extract(url, 'datum=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE)
           AS match_date,
         fetch_seq,
         CAST(row_number() OVER (PARTITION BY fetch_seq ORDER BY i) - 1 AS INTEGER)
           AS competition_pos,
         CASE WHEN regexp_matches(block, '(?is)<h2\b[^>]*>.*?</h2\s*>') THEN
           regexp_extract(block, '(?is)<h2\b[^>]*>(.*?)</h2\s*>', 1) END AS h2,
         list_filter(list_slice(blocks, i + 1, len(blocks)),
                     lambda x: lower(x[1:6]) = '<table')[1] AS score_table
  FROM numbered
  WHERE lower(block[1:6]) <> '<table'
), named AS (
  SELECT match_date, fetch_seq, competition_pos,
         CASE WHEN regexp_matches(h2, '(?is)<a\b[^>]*>.*?</a\s*>') THEN
           replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(regexp_extract(h2, '(?is)<a\b[^>]*>(.*?)</a\s*>', 1),
                            '(?s)<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
             '&nbsp;', ' '), '&amp;', '&') END AS competition,
         nullif(regexp_extract(h2, '(?si)<img\b[^>]*?\bdata-src\s*=\s*["'']([^"'']*)["'']', 1), '')
           AS icon_url,
         regexp_extract_all(score_table,
           '(?si)<tr\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?begegnungZeile(?:\s[^"]*)?["][^>]*>(.*?)</tr\s*>',
           1) AS trs
  FROM heads
), lines AS (
  SELECT match_date, fetch_seq, competition_pos, competition, icon_url,
         unnest(CASE WHEN len(trs) > 0 THEN trs ELSE [NULL] END) AS tr,
         generate_subscripts(CASE WHEN len(trs) > 0 THEN trs ELSE [NULL] END, 1) AS k,
         coalesce(len(trs), 0) AS n
  FROM named
), cells AS (
  SELECT match_date, fetch_seq, competition_pos, competition, icon_url,
         CASE WHEN n > 0 THEN CAST(k - 1 AS INTEGER) END AS match_pos, tr,
         CASE WHEN regexp_matches(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?zeit(?:\s[^"]*)?["][^>]*>.*?</td\s*>')
           THEN regexp_extract(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?zeit(?:\s[^"]*)?["][^>]*>(.*?)</td\s*>', 1) END AS zeit,
         CASE WHEN regexp_matches(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?verein-heim(?:\s[^"]*)?["][^>]*>.*?</td\s*>')
           THEN regexp_extract(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?verein-heim(?:\s[^"]*)?["][^>]*>(.*?)</td\s*>', 1) END AS home,
         CASE WHEN regexp_matches(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?verein-gast(?:\s[^"]*)?["][^>]*>.*?</td\s*>')
           THEN regexp_extract(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?verein-gast(?:\s[^"]*)?["][^>]*>(.*?)</td\s*>', 1) END AS away,
         CASE WHEN regexp_matches(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?ergebnis(?:\s[^"]*)?["][^>]*>.*?</td\s*>')
           THEN regexp_extract(tr, '(?si)<td\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?ergebnis(?:\s[^"]*)?["][^>]*>(.*?)</td\s*>', 1) END AS result
  FROM lines
), parts AS (
  SELECT *,
         CASE WHEN regexp_matches(home, '(?is)<a\b[^>]*>.*?</a\s*>') THEN regexp_extract(home, '(?is)<a\b[^>]*>(.*?)</a\s*>', 1) END AS home_a,
         CASE WHEN regexp_matches(away, '(?is)<a\b[^>]*>.*?</a\s*>') THEN regexp_extract(away, '(?is)<a\b[^>]*>(.*?)</a\s*>', 1) END AS away_a,
         CASE WHEN regexp_matches(result, '(?is)<a\b[^>]*>.*?</a\s*>') THEN regexp_extract(result, '(?is)<a\b[^>]*>(.*?)</a\s*>', 1) END AS result_a
  FROM cells
), spans AS (
  SELECT *,
         CASE WHEN regexp_matches(result_a, '(?is)<span\b[^>]*>.*?</span\s*>') THEN regexp_extract(result_a, '(?is)<span\b[^>]*>(.*?)</span\s*>', 1) END AS result_span
  FROM parts
), texts AS (
  SELECT match_date, fetch_seq, competition_pos, competition, icon_url, match_pos,
         list_transform([zeit, home_a, away_a, result_span], lambda x:
           replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '(?s)<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
             '&nbsp;', ' '), '&amp;', '&')) AS t,
         nullif(regexp_extract(home, '(?si)<img\b[^>]*?\bdata-src\s*=\s*["'']([^"'']*)["'']', 1), '') AS home_icon_url,
         nullif(regexp_extract(away, '(?si)<img\b[^>]*?\bdata-src\s*=\s*["'']([^"'']*)["'']', 1), '') AS away_icon_url
  FROM spans
)
SELECT match_date, fetch_seq, competition_pos, competition, icon_url, match_pos,
       CASE WHEN match_pos IS NOT NULL THEN coalesce(t[1], '') END AS round,
       regexp_replace(t[2], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS home_team,
       regexp_replace(t[3], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS away_team,
       CASE WHEN match_pos IS NOT NULL THEN
         coalesce(regexp_replace(t[4], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 'N/A') END AS score,
       CASE WHEN match_pos IS NOT NULL THEN home_icon_url END AS home_icon_url,
       CASE WHEN match_pos IS NOT NULL THEN away_icon_url END AS away_icon_url
FROM texts
