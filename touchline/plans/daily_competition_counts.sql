-- Headings, matches and final results of each date's newest snapshot.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM competitions GROUP BY match_date),
c AS (SELECT DISTINCT c.* FROM competitions c JOIN k USING (match_date, fetch_seq)),
m AS (SELECT DISTINCT m.* FROM matches m JOIN k USING (match_date, fetch_seq)),
j AS (SELECT m.* FROM m JOIN c USING (match_date, fetch_seq, competition_pos))
SELECT c.match_date,
       (SELECT count(*) FROM c c2 WHERE c2.match_date = c.match_date) AS competitions,
       (SELECT count(*) FROM j WHERE j.match_date = c.match_date) AS matches,
       (SELECT count(*) FROM j WHERE j.match_date = c.match_date
          AND regexp_full_match(trim(j.score), '[0-9]+:[0-9]+')) AS results
FROM (SELECT DISTINCT match_date FROM c) c
