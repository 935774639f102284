-- Distinct non-null seasons with statistics per profiled player.
SELECT p.player_id, count(DISTINCT s.season) AS num_seasons_played
FROM (SELECT DISTINCT player_id FROM profiles) p
LEFT JOIN players_stats s ON s.player_id = p.player_id
GROUP BY p.player_id
