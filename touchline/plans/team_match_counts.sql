-- Home and away matches and match days per team over each date's newest snapshot.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM matches GROUP BY match_date),
m AS (SELECT DISTINCT m.* FROM matches m JOIN k USING (match_date, fetch_seq)),
s AS (
  SELECT home_team AS team, match_date, 1 AS h, 0 AS a FROM m
  UNION ALL
  SELECT away_team AS team, match_date, 0 AS h, 1 AS a FROM m
)
SELECT team, CAST(sum(h) AS BIGINT) AS home, CAST(sum(a) AS BIGINT) AS away,
       count(DISTINCT match_date) AS days
FROM s GROUP BY team
