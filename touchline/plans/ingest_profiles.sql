-- Typed profiles from each player's first readable profile page.
WITH docs AS (
  SELECT fetch_seq, url, regexp_replace(body, '^\x{FEFF}', '') AS body
  FROM landed WHERE kind = 'profile'
), readable AS (
  SELECT * FROM docs
  WHERE body IS NOT NULL AND NOT regexp_full_match(body, '[\s\p{Z}]*')
    AND regexp_matches(body, '(?i)</html\s*>')
    AND regexp_matches(body,
      '(?is)<h1\b[^>]*?\bclass\s*=\s*"(?:[^"]*\s)?data-header__headline-wrapper(?:\s[^"]*)?"')
), chosen AS (
  SELECT player_id, url, body FROM (
    SELECT TRY_CAST(regexp_extract(url, '/(?:spieler)/([0-9]+)', 1) AS BIGINT) AS player_id,
           url, body, row_number() OVER (
             PARTITION BY TRY_CAST(regexp_extract(url, '/(?:spieler)/([0-9]+)', 1) AS BIGINT)
             ORDER BY fetch_seq) AS rn
    FROM readable)
  WHERE rn = 1 AND player_id IS NOT NULL
), pieces AS (
  SELECT player_id, url,
    regexp_extract(body, '(?si)<h1\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__headline-wrapper(?:\s[^"]*)?["][^>]*>(.*?)</h1\s*>', 1) AS headline_html,
    regexp_extract_all(body, '(?si)<li\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__label(?:\s[^"]*)?["][^>]*>(.*?)</li\s*>', 1) AS item_html,
    regexp_extract_all(body, '(?si)<span\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__label(?:\s[^"]*)?["][^>]*>([^<]*(?:<span\b[^>]*>[^<]*</span\s*>)?[^<]*)</span\s*>', 1) AS label_html,
    CASE WHEN regexp_matches(body, '(?si)<span\b[^>]*\bitemprop\s*=\s*["'']birthDate["''][^>]*>.*?</span\s*>')
      THEN regexp_extract(body, '(?si)<span\b[^>]*\bitemprop\s*=\s*["'']birthDate["''][^>]*>(.*?)</span\s*>', 1) END AS birth_html,
    CASE WHEN regexp_matches(body, '(?si)<span\b[^>]*\bitemprop\s*=\s*["'']height["''][^>]*>.*?</span\s*>')
      THEN regexp_extract(body, '(?si)<span\b[^>]*\bitemprop\s*=\s*["'']height["''][^>]*>(.*?)</span\s*>', 1) END AS height_html,
    CASE WHEN regexp_matches(body, '(?si)<span\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__club(?:\s[^"]*)?["][^>]*>.*?</span\s*>')
      THEN regexp_extract(body, '(?si)<span\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__club(?:\s[^"]*)?["][^>]*>(.*?)</span\s*>', 1) END AS club_html,
    CASE WHEN regexp_matches(body, '(?si)<a\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__league-link(?:\s[^"]*)?["][^>]*>.*?</a\s*>')
      THEN regexp_extract(body, '(?si)<a\b[^>]*?\bclass\s*=\s*["](?:[^"]*\s)?data-header__league-link(?:\s[^"]*)?["][^>]*>(.*?)</a\s*>', 1) END AS league_html,
    coalesce(
      nullif(regexp_extract(body, '(?si)<meta\b[^>]*\bproperty\s*=\s*["'']og:image["''][^>]*\bcontent\s*=\s*["'']([^"'']*)["'']', 1), ''),
      nullif(regexp_extract(body, '(?si)<meta\b[^>]*\bcontent\s*=\s*["'']([^"'']*)["''][^>]*\bproperty\s*=\s*["'']og:image["'']', 1), ''))
      AS og_image
  FROM chosen
), texts AS (
  -- text_of: tags removed, character references decoded; squeezed: inner
  -- white space collapsed and the ends trimmed.
  SELECT player_id, url, label_html, og_image,
    list_transform([headline_html, birth_html, height_html,
                    CASE WHEN regexp_matches(club_html, '(?is)<a\b[^>]*>.*?</a\s*>')
                         THEN regexp_extract(club_html, '(?is)<a\b[^>]*>(.*?)</a\s*>', 1) END,
                    league_html],
      lambda x: regexp_replace(regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(
          regexp_replace(x, '(?s)<[^>]*>', '', 'g'),
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
          '&nbsp;', ' '), '&amp;', '&'),
        '[\s\p{Z}\x{1c}-\x{1f}]+', ' ', 'g'), '^ | $', '', 'g')) AS t,
    list_transform(item_html,
      lambda x: regexp_replace(regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(
          regexp_replace(x, '(?s)<[^>]*>', '', 'g'),
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
          '&nbsp;', ' '), '&amp;', '&'),
        '[\s\p{Z}\x{1c}-\x{1f}]+', ' ', 'g'), '^ | $', '', 'g')) AS items
  FROM pieces
), item_rows AS (
  SELECT player_id, item, k,
         regexp_replace(split_part(item, ':', 1), '^ | $', '', 'g') AS label,
         CASE WHEN contains(item, ':')
              THEN regexp_replace(regexp_extract(item, '(?s)^[^:]*:(.*)$', 1), '^ | $', '', 'g')
         END AS value
  FROM (SELECT player_id, unnest(items) AS item, generate_subscripts(items, 1) AS k FROM texts)
), last_items AS (
  SELECT player_id, label, value FROM (
    SELECT *, row_number() OVER (PARTITION BY player_id, label ORDER BY k DESC) AS rn
    FROM item_rows)
  WHERE rn = 1
), typed_items AS (
  SELECT player_id,
    max(CASE WHEN label = 'Position' THEN value END) AS position_text,
    max(CASE WHEN label = 'Caps/Goals' THEN value END) AS caps_goals,
    max(CASE WHEN label = 'Date of death' THEN value END) AS death_text,
    map_from_entries(list({'key': label, 'value': value}) FILTER (WHERE label NOT IN (
      'Date of birth/Age', 'Height', 'Position', 'Caps/Goals', 'Date of death')))
      AS attributes
  FROM last_items GROUP BY player_id
), dated AS (
  SELECT player_id,
    list_transform(list_slice(label_html, 2, 3), lambda x:
      try_strptime(regexp_replace(regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(
          regexp_replace(
            CASE WHEN regexp_matches(x, '(?is)<span\b[^>]*>.*?</span\s*>')
                 THEN regexp_extract(x, '(?is)<span\b[^>]*>(.*?)</span\s*>', 1)
                 ELSE regexp_extract(regexp_replace(x, '(?s)<[^>]*>', '', 'g'), '(?s)^[^:]*:(.*)$', 1)
            END, '(?s)<[^>]*>', '', 'g'),
          '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&#x27;', ''''),
          '&nbsp;', ' '), '&amp;', '&'),
        '[\s\p{Z}\x{1c}-\x{1f}]+', ' ', 'g'), '^ | $', '', 'g'), '%b %d, %Y')) AS d
  FROM texts
)
SELECT t.player_id,
  CASE WHEN starts_with(t.t[1], '#') THEN
    TRY_CAST(nullif(regexp_replace(regexp_extract(t.t[1], '^#(\S*)', 1), '[^0-9]', '', 'g'), '')
             AS INTEGER) END AS shirt_number,
  CASE WHEN (CASE WHEN starts_with(t.t[1], '#')
                  THEN regexp_replace(regexp_replace(t.t[1], '^#\S*', ''), '^ | $', '', 'g')
                  ELSE t.t[1] END) IN ('-', 'N/A', '') THEN NULL
       WHEN starts_with(t.t[1], '#')
         THEN regexp_replace(regexp_replace(t.t[1], '^#\S*', ''), '^ | $', '', 'g')
       ELSE t.t[1] END AS full_name,
  CAST(try_strptime(regexp_extract(i.death_text, '([0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4})', 1),
                    '%d.%m.%Y') AS DATE) AS date_of_death,
  CASE WHEN regexp_full_match(trim(split_part(i.caps_goals, '/', 1)), '[0-9]+')
       THEN TRY_CAST(trim(split_part(i.caps_goals, '/', 1)) AS INTEGER) END AS caps,
  CASE WHEN contains(i.caps_goals, '/')
        AND regexp_full_match(trim(split_part(i.caps_goals, '/', 2)), '[0-9]+')
       THEN TRY_CAST(trim(split_part(i.caps_goals, '/', 2)) AS INTEGER) END AS goals,
  CASE WHEN i.position_text IN ('-', 'N/A', '') THEN NULL ELSE i.position_text END AS position,
  coalesce(i.attributes, MAP {}) AS attributes,
  CAST(try_strptime(regexp_replace(split_part(t.t[2], '(', 1), '^ | $', '', 'g'), '%b %d, %Y')
       AS DATE) AS date_of_birth,
  TRY_CAST(nullif(regexp_replace(t.t[3], '[^0-9]', '', 'g'), '') AS INTEGER) AS height,
  CASE WHEN t.t[4] IN ('-', 'N/A', '') THEN NULL ELSE t.t[4] END AS club,
  CASE WHEN t.t[5] IN ('-', 'N/A', '') THEN NULL ELSE t.t[5] END AS league,
  CAST(d.d[1] AS DATE) AS joined,
  CAST(d.d[2] AS DATE) AS contract_expires,
  CASE WHEN trim(t.og_image) IN ('-', 'N/A', '') THEN NULL ELSE trim(t.og_image) END AS player_img,
  t.url
FROM texts t
LEFT JOIN typed_items i USING (player_id)
LEFT JOIN dated d USING (player_id)
