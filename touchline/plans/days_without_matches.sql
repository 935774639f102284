-- Days whose newest snapshot has no matches, or that have no snapshot: from 2024-08-01 to 2026-08-29,
-- and on to the first and last stored date where they lie outside.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM competitions GROUP BY match_date),
c AS (SELECT DISTINCT c.* FROM competitions c JOIN k USING (match_date, fetch_seq)),
m AS (SELECT DISTINCT m.* FROM matches m JOIN k USING (match_date, fetch_seq)),
j AS (SELECT m.* FROM m JOIN c USING (match_date, fetch_seq, competition_pos)),
days AS (SELECT CAST(unnest(generate_series(least(DATE '2024-08-01', min(match_date)),
                                            greatest(DATE '2026-08-29', max(match_date)), INTERVAL 1 DAY)) AS DATE)
                AS match_date
         FROM k)
SELECT days.match_date, days.match_date IN (SELECT match_date FROM k) AS has_snapshot
FROM days
WHERE days.match_date NOT IN (SELECT match_date FROM j)
