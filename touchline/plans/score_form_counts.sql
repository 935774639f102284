-- Matches of each date's newest snapshot counted by the form of their score text.
WITH k AS (SELECT match_date, max(fetch_seq) AS fetch_seq FROM matches GROUP BY match_date),
m AS (SELECT DISTINCT m.* FROM matches m JOIN k USING (match_date, fetch_seq)),
f AS (
  SELECT CASE
    WHEN regexp_full_match(trim(score), '[0-9]+:[0-9]+ (AM|PM)') THEN 'kickoff'
    WHEN regexp_full_match(trim(score), '[0-9]+:[0-9]+') THEN 'result'
    WHEN regexp_full_match(trim(score), '[0-9]+:[0-9]+ HT') THEN 'half_time'
    WHEN regexp_full_match(trim(score), '[0-9]+:[0-9]+ (AET|\(e\.t\.\))') THEN 'extra_time'
    WHEN regexp_full_match(trim(score), '[0-9]+:[0-9]+ (on pens|\(pen\))') THEN 'penalties'
    WHEN trim(score) IN ('N/A', '-') THEN 'none'
    ELSE 'other' END AS score_form
  FROM m
)
SELECT score_form, count(*) AS matches FROM f GROUP BY score_form
