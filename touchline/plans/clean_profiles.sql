-- First fetched profile per player with line breaks made spaces and outer white space cut.
WITH p AS (
  SELECT * FROM profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
)
SELECT player_id, fetch_seq, shirt_number,
       regexp_replace(regexp_replace(full_name, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS full_name,
       date_of_death, caps, goals,
       regexp_replace(regexp_replace(position, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS position,
       map_from_entries(list_transform(map_entries(attributes), lambda e: {'key': e.key,
         'value': regexp_replace(regexp_replace(e.value, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g')})) AS attributes,
       date_of_birth, height,
       regexp_replace(regexp_replace(club, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS club,
       regexp_replace(regexp_replace(league, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS league,
       joined, contract_expires,
       regexp_replace(regexp_replace(player_img, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS player_img,
       regexp_replace(regexp_replace(url, '\r\n|\n|\r', ' ', 'g'), '^[\s\p{Z}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{1c}-\x{1f}\x{85}]+$', '', 'g') AS url
FROM p
