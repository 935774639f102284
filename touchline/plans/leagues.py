"""League tables from live scores, and squad values next to matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.text import trim_edges
from touchline.operators.keep import keep_first
from touchline.plans.scores import day_matches, newest_snapshot
from touchline.plans.valuations import squad_values
from touchline.sources.tables import Tables

LEAGUE_ROUND = r"\A(matchday|Group)"
RESULT = r"\A([0-9]+):([0-9]+)\z"


def season_of(day: Column) -> Column:
    """The season of a date, such as ``24/25``; seasons start on 1 July."""
    start = F.year(F.add_months(day, -6))
    return F.format_string("%02d/%02d", start % 100, (start + 1) % 100)


def league_matches(competitions: DataFrame, matches: DataFrame) -> DataFrame:
    """Finished league matches of the newest snapshots, each once.

    Countries share league names, so a league is a name with its icon.  A
    heading without one takes the only icon stored for its name, if it is so.
    """
    heads, rows = newest_snapshot(competitions, matches)
    icons = (competitions.where("icon_url IS NOT NULL").groupBy("competition")
                         .agg(F.min("icon_url").alias("only_icon"), F.max("icon_url").alias("last_icon"))
                         .where("only_icon = last_icon").drop("last_icon"))
    heads = heads.join(icons, "competition", "left").select(
        "match_date", "fetch_seq", "competition_pos", "competition", F.coalesce("icon_url", "only_icon").alias("icon_url"))
    score = trim_edges(F.col("score"))
    played = (rows.where(trim_edges(F.col("round")).rlike(LEAGUE_ROUND) & score.rlike(RESULT) & (F.col("home_team") != F.col("away_team")))
                  .join(heads, ["match_date", "fetch_seq", "competition_pos"])
                  .select("match_date", "competition", "icon_url", "home_team", "away_team", "competition_pos", "match_pos",
                          *[F.regexp_extract(score, RESULT, i).cast("long").alias(f"{side}_goals")
                            for i, side in enumerate(("home", "away"), 1)]))
    return keep_first(played, ["match_date", "competition", "icon_url", "home_team", "away_team"], ["competition_pos", "match_pos"])


def rank_leagues(competitions: DataFrame, matches: DataFrame) -> DataFrame:
    """Every league's table per season: three points for a win, one for a draw."""
    played = league_matches(competitions, matches)
    sides = F.array(*[F.struct(F.col(f"{one}_team").alias("team"), F.col(f"{one}_goals").alias("scored"),
                               F.col(f"{other}_goals").alias("conceded")) for one, other in (("home", "away"), ("away", "home"))])
    league = ["season", "competition", "icon_url"]
    lines = played.select(season_of(F.col("match_date")).alias("season"), "competition", "icon_url", F.inline(sides))
    table = lines.groupBy(*league, "team").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.expr("scored > conceded")).alias("won"),
        F.count_if(F.expr("scored = conceded")).alias("drawn"), F.count_if(F.expr("scored < conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"))
    table = table.withColumn("points", 3 * F.col("won") + F.col("drawn"))
    order = Window.partitionBy(*league).orderBy(F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(),
                                                F.desc("goals_for"), "team")
    return table.select(*league, F.row_number().over(order).alias("rank"), "team", "played", "won", "drawn", "lost",
                        "goals_for", "goals_against", "points")


def _shortens(word: Column, whole: Column) -> Column:
    """Whether a word is ``whole``, or its first letter and some later ones in order, then a full stop."""
    letters = F.regexp_extract_all(F.regexp_extract(word, r"(?s)\A(.*)\.\z", 1), F.lit("(?s)."), F.lit(0))
    left = F.aggregate(letters, whole, lambda rest, x: F.when(F.instr(rest, x) > 0, F.substr(rest, F.instr(rest, x) + 1)))
    return (word == whole) | ((F.size(letters) > 0) & F.startswith(whole, F.get(letters, 0)) & left.isNotNull())


def link_names(short: DataFrame, full: DataFrame) -> DataFrame:
    """``(team, club)``: the club that each name of ``short(team)`` means, if one alone does.

    That is the club of exactly this name in ``full(club)``, else the only one
    that it shortens word by word.  Names meet on the first letters of all
    their words, which shortening keeps.
    """
    def spelled(names: DataFrame, name: str) -> DataFrame:
        words = F.split(trim_edges(F.lower(name)), r"(?U)\s+")
        initials = F.array_join(F.transform(words, lambda w: F.left(w, F.lit(1))), " ")
        return names.select(name, words.alias(f"{name}_words"), initials.alias("initials"))

    exact = F.col("team") == F.col("club")
    fits = F.forall(F.zip_with("team_words", "club_words", _shortens), lambda x: x)
    found = spelled(short.distinct(), "team").join(spelled(full.distinct(), "club"), "initials").where(exact | fits)
    return (found.groupBy("team").agg(F.max(F.when(exact, F.col("club"))).alias("same"), F.min("club").alias("first"),
                                      F.max("club").alias("last"))
                 .select("team", F.coalesce("same", F.when(F.col("first") == F.col("last"), F.col("first"))).alias("club"))
                 .where("club IS NOT NULL"))


def value_matches(competitions: DataFrame, matches: DataFrame, profiles: DataFrame, history: DataFrame) -> DataFrame:
    """Every match of the newest snapshots with both teams' clubs and squad values, null where no club is known."""
    games = day_matches(competitions, matches)
    squads = squad_values(profiles, history).select("club", "squad_value")
    teams = games.select(F.explode(F.array("home_team", "away_team")).alias("team"))
    known = link_names(teams, squads.select("club")).join(squads, "club")
    for side in ("home", "away"):
        games = games.join(known.select(F.col("team").alias(f"{side}_team"), F.col("club").alias(f"{side}_club"),
                                        F.col("squad_value").alias(f"{side}_value")), f"{side}_team", "left")
    return games.select("match_date", "competition_pos", "match_pos", "competition", "home_team", "away_team", "score",
                        "home_club", "away_club", "home_value", "away_value")


def league_tables(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rank_leagues(t.competitions, t.matches)


def match_squad_values(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return value_matches(t.competitions, t.matches, t.profiles, t.market_value_history)
