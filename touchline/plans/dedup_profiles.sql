-- The first fetched profile row of every player.
SELECT * FROM profiles
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
