-- Matches of each date's newest snapshot (newest fetch_seq in competitions) with their competition.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM competitions GROUP BY match_date),
c AS (SELECT DISTINCT c.* FROM competitions c JOIN k USING (match_date, fetch_seq)),
m AS (SELECT DISTINCT m.* FROM matches m JOIN k USING (match_date, fetch_seq))
SELECT m.match_date, m.fetch_seq, m.competition_pos, c.competition, m.match_pos, m.round,
       m.home_team, m.away_team, m.score
FROM m JOIN c USING (match_date, fetch_seq, competition_pos)
