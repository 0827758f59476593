"""Each innings ball by ball: progress and required rates, scorecards, partnerships, match-ups.

Each delivery counts once here, repeated rows being copies. Balls are dealt by
match in one shuffle, and every later step keeps that layout. A match has a
few hundred balls, so no match overloads a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketlake.functions.measures import (
    count_where,
    is_credited_wicket,
    is_legal_ball,
    percentage,
    ratio,
    runs_off_bat_and_bowler_extras,
)
from wicketlake.operators.balls import distinct_by_match

# Legal balls of a full innings.
INNINGS_BALLS = 120
# Legal balls a bowler has to bowl for a maiden over.
OVER_BALLS = 6


def _total(column) -> F.Column:
    """Sum in which a sum of nothing is 0."""
    return F.coalesce(F.sum(column), F.lit(0)).cast("long")


def balls_by_match(d: DataFrame, *columns: str) -> DataFrame:
    """match_id, delivery_id and ``columns`` of each delivery, once, with the balls of a match together."""
    return distinct_by_match(d.select("match_id", "delivery_id", *columns))


def innings_progress(d: DataFrame) -> DataFrame:
    """Every innings over by over: the over, the score so far and, in a chase, what is still required.

    The second innings chases the final score of the first, where that has
    balls; ``required_rate`` is NULL when no legal ball is left. Balls without
    an over number are left out throughout.
    """
    balls = balls_by_match(d.where(F.col("over").isNotNull()), "inning", "over", "total_runs", "is_wicket", "extra_type")
    overs = balls.groupBy("match_id", "inning", "over").agg(
        _total("total_runs").alias("over_runs"), _total("is_wicket").alias("over_wickets"), count_where(is_legal_ball()).alias("over_legal")
    )
    so_far = Window.partitionBy("match_id", "inning").orderBy("over").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    match = Window.partitionBy("match_id")
    first_score = F.sum(F.when(F.col("inning") == 1, F.col("over_runs"))).over(match)
    rows = overs.select(
        "match_id",
        "inning",
        "over",
        "over_runs",
        "over_wickets",
        F.sum("over_runs").over(so_far).alias("score"),
        F.sum("over_wickets").over(so_far).alias("wickets"),
        F.sum("over_legal").over(so_far).alias("legal_balls"),
        F.when(F.col("inning") == 2, first_score + 1).alias("target"),
    )
    needed = F.when(F.col("target").isNotNull(), F.greatest(F.col("target") - F.col("score"), F.lit(0)))
    left = INNINGS_BALLS - F.col("legal_balls")
    return rows.withColumn("runs_needed", needed).select(
        *rows.columns[:-1],
        ratio(6 * F.col("score"), "legal_balls").alias("run_rate"),
        "runs_needed",
        F.when(left > 0, ratio(6 * F.col("runs_needed"), left)).alias("required_rate"),
    )


def chase_win_rates(m: DataFrame, d: DataFrame) -> DataFrame:
    """How often a chase succeeds, by over, wickets lost and required rate rounded down.

    A chase is won if the match was won by wickets and lost if it was won by
    runs; other matches are left out. Each over of a chase counts as one
    position.
    """
    decided = m.where(F.col("result").isin("wickets", "runs")).select("match_id", (F.col("result") == "wickets").alias("won")).distinct()
    positions = innings_progress(d).where("inning = 2 and required_rate is not null").join(decided, "match_id")
    rates = positions.groupBy("over", "wickets", F.floor("required_rate").alias("rate_band")).agg(
        F.count(F.lit(1)).alias("chases"), count_where(F.col("won")).alias("chases_won")
    )
    return rates.withColumn("win_percentage", percentage("chases_won", "chases"))


def batting_scorecards(d: DataFrame) -> DataFrame:
    """The batting card of every innings: runs, balls, boundaries and how the player got out.

    Lists everyone named as striker, partner or dismissed player, so a batter
    who was out without facing a ball has a row. The last wicket of a player
    in an innings counts. Wides count as balls faced.
    """
    balls = balls_by_match(
        d, "inning", "over", "ball", "batter", "non_striker", "player_dismissed", "batsman_runs", "is_wicket", "dismissal_kind", "bowler", "fielder"
    )
    out = F.when(F.col("is_wicket") == 1, F.struct("over", "ball", "delivery_id", "dismissal_kind", "bowler", "fielder"))
    roles = [
        F.struct(F.col(name).alias("player"), F.lit(name == "batter").alias("faced"), (out if name == "player_dismissed" else F.lit(None)).alias("out"))
        for name in ("batter", "non_striker", "player_dismissed")
    ]
    entries = balls.select("match_id", "inning", "batsman_runs", F.inline(F.array(*roles))).where(F.col("player").isNotNull())
    runs = F.when(F.col("faced"), F.col("batsman_runs"))
    cards = entries.groupBy("match_id", "inning", F.col("player").alias("batter")).agg(
        _total(runs).alias("runs"),
        count_where(F.col("faced")).alias("balls_faced"),
        count_where(runs == 4).alias("fours"),
        count_where(runs == 6).alias("sixes"),
        # NULL is smaller than any over, so the greatest entry is the last wicket.
        F.max("out").alias("out"),
    )
    return cards.select(
        *cards.columns[:-1],
        percentage("runs", "balls_faced").alias("strike_rate"),
        F.col("out").isNotNull().alias("is_out"),
        "out.dismissal_kind",
        "out.bowler",
        "out.fielder",
    )


def bowling_scorecards(d: DataFrame) -> DataFrame:
    """The bowling card of every innings: balls, maidens, runs conceded, wickets, wides, no-balls, economy.

    A maiden is an over in which one bowler bowled every ball, six of them
    legal, and conceded nothing. Runs off the bat, wides and no-balls are
    charged to the bowler. A missing name is a bowler of its own.
    """
    balls = balls_by_match(d, "inning", "over", "bowler", "batsman_runs", "extra_runs", "extra_type", "is_wicket", "dismissal_kind")
    spells = balls.groupBy("match_id", "inning", "over", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        count_where(is_legal_ball()).alias("legal_balls"),
        _total(runs_off_bat_and_bowler_extras()).alias("runs_conceded"),
        count_where(is_credited_wicket()).alias("wickets"),
        count_where(F.col("extra_type") == "wides").alias("wides"),
        count_where(F.col("extra_type") == "noballs").alias("noballs"),
    )
    alone = F.sum("balls").over(Window.partitionBy("match_id", "inning", "over")) == F.col("balls")
    spells = spells.withColumn("maiden", alone & F.col("over").isNotNull() & (F.col("legal_balls") >= OVER_BALLS) & (F.col("runs_conceded") == 0))
    cards = spells.groupBy("match_id", "inning", "bowler").agg(
        F.sum("legal_balls").alias("legal_balls"),
        count_where(F.col("maiden")).alias("maidens"),
        *(F.sum(c).alias(c) for c in ("runs_conceded", "wickets", "wides", "noballs")),
    )
    return cards.withColumn("economy", ratio(6 * F.col("runs_conceded"), "legal_balls"))


def partnerships(d: DataFrame) -> DataFrame:
    """What each pair of batters added together in every innings, and for which wicket.

    The two names come in alphabetical order. ``wicket`` counts the wickets
    that had fallen before the pair's first ball, plus one. Extras count for the
    pair but for neither player.
    """
    balls = balls_by_match(d, "inning", "over", "ball", "batter", "non_striker", "batsman_runs", "total_runs", "is_wicket")
    before = (
        Window.partitionBy("match_id", "inning")
        .orderBy(F.col("over").asc_nulls_first(), "ball", "delivery_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallen = F.coalesce(F.sum(F.when(F.col("is_wicket") == 1, 1).otherwise(0)).over(before), F.lit(0))
    pairs = balls.withColumn("fallen", fallen).where(F.col("batter") != F.col("non_striker"))
    keys = [F.least("batter", "non_striker").alias("player1"), F.greatest("batter", "non_striker").alias("player2")]
    own = lambda player: F.when(F.col("batter") == F.col(player), F.col("batsman_runs"))
    return pairs.select("*", *keys).groupBy("match_id", "inning", "player1", "player2").agg(
        (F.min("fallen") + 1).alias("wicket"),
        _total("total_runs").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        _total(own("player1")).alias("player1_runs"),
        _total(own("player2")).alias("player2_runs"),
    )


def batter_bowler_matchups(d: DataFrame) -> DataFrame:
    """The record of every batter against every bowler faced, over all matches.

    Counts are made per match first, so distinct matches are a plain count and
    a pair that met often sends one row per match. Only wickets credited to
    the bowler in which this batter was out count as dismissals.
    """
    balls = balls_by_match(d, "batter", "bowler", "batsman_runs", "is_wicket", "dismissal_kind", "player_dismissed")
    per_match = balls.groupBy("match_id", "batter", "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        _total("batsman_runs").alias("runs"),
        count_where(F.col("batsman_runs") == 4).alias("fours"),
        count_where(F.col("batsman_runs") == 6).alias("sixes"),
        count_where(is_credited_wicket() & (F.col("player_dismissed") == F.col("batter"))).alias("dismissals"),
    )
    counts = ["balls", "runs", "fours", "sixes", "dismissals"]
    pairs = per_match.groupBy("batter", "bowler").agg(F.count(F.lit(1)).alias("matches"), *(F.sum(c).alias(c) for c in counts))
    return pairs.withColumns({"strike_rate": percentage("runs", "balls"), "average": ratio("runs", "dismissals")})
