-- Typed season lines from each player's first readable performance page:
-- cells read by the positions of the first thead's headers, every tr but
-- the page's first with at least nine td; no thead gives one empty line.
WITH docs AS (
  SELECT fetch_seq, url, regexp_replace(body, '^\x{FEFF}', '') AS body
  FROM landed WHERE kind = 'stats'
), readable AS (
  SELECT * FROM docs
  WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
    AND regexp_matches(body, '(?i)</html\s*>')
), chosen AS (
  SELECT player_id, body,
         regexp_matches(body, '(?is)<thead\b[^>]*>.*?</thead\s*>') AS has_head
  FROM (
    SELECT TRY_CAST(regexp_extract(url, '/(?:spieler)/([0-9]+)', 1) AS BIGINT) AS player_id,
           body, row_number() OVER (
             PARTITION BY TRY_CAST(regexp_extract(url, '/(?:spieler)/([0-9]+)', 1) AS BIGINT)
             ORDER BY fetch_seq) AS rn
    FROM readable)
  WHERE rn = 1 AND player_id IS NOT NULL
), cells AS (
  SELECT player_id,
         unnest(regexp_extract_all(regexp_extract(body, '(?is)<thead\b[^>]*>(.*?)</thead\s*>', 1),
                                   '(?is)<th\b[^>]*>(.*?)</th\s*>', 1)) AS th,
         generate_subscripts(regexp_extract_all(
           regexp_extract(body, '(?is)<thead\b[^>]*>(.*?)</thead\s*>', 1),
           '(?is)<th\b[^>]*>(.*?)</th\s*>', 1), 1) - 1 AS col_index
  FROM chosen WHERE has_head
), labelled AS (
  SELECT player_id, col_index,
         regexp_replace(
           replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(th, '(?s)<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
             '&nbsp;', ' '), '&amp;', '&'),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS text,
         nullif(regexp_extract(th, '(?is)<span\b[^>]*?\btitle\s*=\s*["'']([^"'']*)["'']', 1), '')
           AS title
  FROM cells
), positions AS (
  SELECT player_id,
         max(CASE WHEN 'Season' IN (text, title) THEN col_index END) AS i_season,
         max(CASE WHEN 'Appearances' IN (text, title) THEN col_index END) AS i_apps,
         max(CASE WHEN 'Goals' IN (text, title) THEN col_index END) AS i_goals,
         max(CASE WHEN 'Assists' IN (text, title) THEN col_index END) AS i_assists,
         max(CASE WHEN 'Yellow cards' IN (text, title) THEN col_index END) AS i_cards
  FROM labelled GROUP BY player_id
), trs AS (
  SELECT c.player_id, p.i_season, p.i_apps, p.i_goals, p.i_assists, p.i_cards,
         unnest(list_slice(regexp_extract_all(c.body, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1), 2,
                           1000000)) AS tr
  FROM chosen c LEFT JOIN positions p USING (player_id)
  WHERE c.has_head
), rows AS (
  SELECT *, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS tds,
         CASE WHEN regexp_matches(tr,
                '(?is)<td\b[^>]*?\bclass\s*=\s*"(?:[^"]*\s)?rechts(?:\s[^"]*)?"[^>]*>.*?</td\s*>')
              THEN regexp_extract(tr,
                '(?is)<td\b[^>]*?\bclass\s*=\s*"(?:[^"]*\s)?rechts(?:\s[^"]*)?"[^>]*>(.*?)</td\s*>', 1)
         END AS minutes_cell
  FROM trs
), texts AS (
  SELECT player_id, minutes_cell,
         list_transform(tds, lambda x: regexp_replace(
           replace(replace(replace(replace(replace(replace(replace(
             regexp_replace(x, '(?s)<[^>]*>', '', 'g'),
             '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
             '&nbsp;', ' '), '&amp;', '&'),
           '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS t,
         i_season, i_apps, i_goals, i_assists, i_cards
  FROM rows WHERE len(tds) >= 9
), picked AS (
  SELECT player_id,
         t[i_season + 1] AS season, t[i_apps + 1] AS apps, t[i_goals + 1] AS goals,
         t[i_assists + 1] AS assists, string_split(t[i_cards + 1], '/') AS cards,
         regexp_replace(regexp_replace(regexp_replace(
           regexp_replace(regexp_replace(
             replace(replace(replace(replace(replace(replace(replace(
               regexp_replace(minutes_cell, '(?s)<[^>]*>', '', 'g'),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
               '&nbsp;', ' '), '&amp;', '&'),
             '[\s\p{Z}]+', ' ', 'g'), '^ | $', '', 'g'),
           '''', '', 'g'),
           '\.([0-9]{3})($|[^0-9])', '\1\2', 'g'), '\.([0-9]{3})($|[^0-9])', '\1\2', 'g')
           AS minutes
  FROM texts
), whole AS (
  SELECT player_id, season,
         list_transform([apps, goals, assists, cards[1], cards[2], cards[3]],
                        lambda x: CASE WHEN regexp_full_match(
                                    regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '[0-9]+')
                                  THEN TRY_CAST(regexp_replace(x, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
                                                AS INTEGER) END) AS n,
         CASE WHEN regexp_full_match(minutes, '[0-9]+(\.[0-9]+)?') THEN CAST(minutes AS DOUBLE) END
           AS minutes
  FROM picked
)
SELECT player_id, season, n[1] AS appearances, n[2] AS goals, n[3] AS assists,
       n[4] AS yellow_cards, n[5] AS second_yellow_cards, n[6] AS red_cards, minutes
FROM whole
UNION ALL
SELECT player_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM chosen WHERE NOT has_head
