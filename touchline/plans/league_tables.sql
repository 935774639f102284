-- League tables per season from the finished league matches of each date's newest snapshot.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM competitions GROUP BY match_date),
only_icon AS (
  SELECT competition, min(icon_url) AS icon FROM competitions
  GROUP BY competition HAVING count(DISTINCT icon_url) = 1
), c AS (
  SELECT DISTINCT c.match_date, c.fetch_seq, c.competition_pos, c.competition, coalesce(c.icon_url, o.icon) AS icon_url
  FROM competitions c JOIN k USING (match_date, fetch_seq) LEFT JOIN only_icon o ON o.competition = c.competition
), m AS (
  SELECT c.*, m.home_team, m.away_team, split_part(trim(m.score), ':', 1)::BIGINT AS h, split_part(trim(m.score), ':', 2)::BIGINT AS a
  FROM matches m JOIN c USING (match_date, fetch_seq, competition_pos)
  WHERE regexp_full_match(trim(m.score), '[0-9]+:[0-9]+') AND home_team <> away_team
    AND (starts_with(trim(m.round), 'matchday') OR starts_with(trim(m.round), 'Group'))
  QUALIFY row_number() OVER (PARTITION BY m.match_date, c.competition, c.icon_url, home_team, away_team
                             ORDER BY m.competition_pos, m.match_pos) = 1
), lines AS (
  SELECT match_date, competition, icon_url, home_team AS team, h AS f, a AS g FROM m
  UNION ALL SELECT match_date, competition, icon_url, away_team, a, h FROM m
), t AS (
  SELECT CASE WHEN month(match_date) >= 7 THEN year(match_date) ELSE year(match_date) - 1 END AS y, competition, icon_url, team,
         count(*) AS played, count(*) FILTER (f > g) AS won, count(*) FILTER (f = g) AS drawn, count(*) FILTER (f < g) AS lost,
         sum(f)::BIGINT AS goals_for, sum(g)::BIGINT AS goals_against
  FROM lines GROUP BY ALL
)
SELECT printf('%02d/%02d', y % 100, (y + 1) % 100) AS season, competition, icon_url,
       row_number() OVER (PARTITION BY y, competition, icon_url
                          ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC, team)::INT AS rank,
       team, played, won, drawn, lost, goals_for, goals_against, 3 * won + drawn AS points
FROM t
