-- Career totals per player over every stats line.
SELECT player_id, count(*) AS lines, count(DISTINCT season) AS seasons,
       CAST(sum(coalesce(appearances, 0)) AS BIGINT) AS appearances,
       CAST(sum(coalesce(goals, 0)) AS BIGINT) AS goals,
       CAST(sum(coalesce(assists, 0)) AS BIGINT) AS assists,
       CAST(sum(coalesce(yellow_cards, 0)) AS BIGINT) AS yellow_cards,
       CAST(sum(coalesce(second_yellow_cards, 0)) AS BIGINT) AS second_yellow_cards,
       CAST(sum(coalesce(red_cards, 0)) AS BIGINT) AS red_cards,
       CAST(sum(coalesce(minutes, 0)) AS DOUBLE) AS minutes
FROM players_stats GROUP BY player_id
