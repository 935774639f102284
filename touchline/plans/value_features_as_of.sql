WITH people AS (
  SELECT player_id, date_of_birth, position FROM profiles
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY fetch_seq) = 1
), lines AS (
  SELECT *, trim(season) AS named,
    CASE WHEN regexp_full_match(trim(season), '[0-9]{2}/[0-9]{2}') THEN make_date(
           CASE WHEN trim(season)[4:5]::int >= 70 THEN 1900 ELSE 2000 END + trim(season)[4:5]::int, 6, 30)
         WHEN regexp_full_match(trim(season), '[0-9]{4}') THEN make_date(trim(season)::int, 12, 31) END AS over
  FROM players_stats
), valued AS (
  SELECT DISTINCT player_id, valuation_date, market_value_amount FROM market_value_history
  WHERE valuation_date IS NOT NULL AND market_value_amount IS NOT NULL
)
SELECT v.player_id, v.valuation_date, v.market_value_amount,
  year(v.valuation_date) - year(any_value(p.date_of_birth)) AS age, any_value(p.position) AS position,
  coalesce(sum(l.appearances) FILTER (l.over < v.valuation_date), 0) AS appearances,
  coalesce(sum(l.goals) FILTER (l.over < v.valuation_date), 0) AS goals,
  coalesce(sum(l.assists) FILTER (l.over < v.valuation_date), 0) AS assists,
  coalesce(sum(l.yellow_cards) FILTER (l.over < v.valuation_date), 0) AS yellow_cards,
  coalesce(sum(l.second_yellow_cards) FILTER (l.over < v.valuation_date), 0) AS second_yellow_cards,
  coalesce(sum(l.red_cards) FILTER (l.over < v.valuation_date), 0) AS red_cards,
  coalesce(sum(l.minutes) FILTER (l.over < v.valuation_date), 0) AS minutes,
  count(DISTINCT l.named) FILTER (l.over < v.valuation_date) AS seasons_played,
  count(l.player_id) FILTER (l.over IS NULL) AS undated_rows
FROM valued v JOIN people p USING (player_id) LEFT JOIN lines l USING (player_id)
GROUP BY v.player_id, v.valuation_date, v.market_value_amount
