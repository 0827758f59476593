"""Team ratings by the strength of the opponents that a team beat and lost to."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.functions.cleaning import normalize_team
from wicketlake.operators.ids import dense_offsets
from wicketlake.sources.tables import work_root, written


def _added_up(pairs: DataFrame, teams: int, names: list[str], terms: Callable[..., tuple]) -> np.ndarray:
    """Per team, the sums of ``terms(team, other, n)``, one for each name, over the opponents it met.

    They are added up where the pairs are.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            team, other, n = (c.to_numpy() for c in batch.columns)
            own, place = np.unique(team, return_inverse=True)
            sums = [np.bincount(place, term, len(own)) for term in terms(team, other, n)]
            yield pa.RecordBatch.from_arrays([pa.array(own), *map(pa.array, sums)], ["team", *names])

    rows = pairs.mapInArrow(add, ", ".join(["team long", *(f"{name} double" for name in names)])).toArrow()
    own = rows.column("team").to_numpy()
    return np.array([np.bincount(own, rows.column(c).to_numpy(), teams) for c in names])


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _newton_step(pairs: DataFrame, log: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    """The step at which the slope would vanish if it went on changing as it does now, by conjugate gradients."""

    def change(along: np.ndarray) -> np.ndarray:
        def terms(team, other, n):
            chance = _chance(log[team] - log[other])
            weight = n * chance * (1 - chance)
            return (weight * (along[team] - along[other]),)

        alone = _chance(log)
        return _added_up(pairs, len(log), ["change"], terms)[0] + 2 * alone * (1 - alone) * along

    step, left = np.zeros(len(log)), slope.copy()
    eased = left / curve
    along, size = eased, left @ eased
    enough = size * min(1e-2, size) ** 2
    for _ in range(len(log)):
        if size <= max(enough, 1e-26):
            break
        changed = change(along)
        length = size / (along @ changed)
        step, left = step + length * along, left - length * changed
        eased = left / curve
        before, size = size, left @ eased
        along = eased + size / before * along
    return step


def strengths(wins: np.ndarray, pairs: DataFrame) -> np.ndarray:
    """The most likely strengths, given each team's wins and ``pairs(team, other, n)``, how often each two met.

    Teams are numbered from 0, and each pair is listed from both sides. A
    team of strength p beats one of strength q with probability p / (p + q).
    Every team also has a win and a loss against an opponent of strength 1, so one solution
    exists. Newton's method on the logarithms finds it; a step is halved while it
    makes the results less likely. Only numbers per team, never the pairs, leave the tasks.
    """

    def look(log: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """How likely the results are, the slope of that for each team, and how fast its slope changes."""

        def terms(team, other, n):
            chance = _chance(log[team] - log[other])
            return n * chance, n * chance * (1 - chance), n * np.logaddexp(log[team], log[other]) / 2

        expected, curve, shared = _added_up(pairs, len(log), ["expected", "curve", "shared"], terms)
        alone = _chance(log)
        likely = (wins + 1) @ log - shared.sum() - 2 * np.logaddexp(log, 0).sum()
        return likely, wins + 1 - expected - 2 * alone, curve + 2 * alone * (1 - alone)

    log = np.zeros(len(wins))
    likely, slope, curve = look(log)
    for _ in range(100):
        step = _newton_step(pairs, log, slope, curve)
        if np.abs(step).max(initial=0) < 1e-7:
            # What is left after such a step is far smaller still.
            log = log + step
            break
        found = look(log + step)
        while found[0] < likely - 1e-12 * abs(likely) - 1e-9:
            step /= 2
            found = look(log + step)
        log, (likely, slope, curve) = log + step, found
    return np.exp(log)


def team_ratings(m: DataFrame) -> DataFrame:
    """team, matches, wins and strength of every team with a decided match; repeated match rows count once.

    Matches are added up per pair of teams first, and the strengths are solved
    over these sums, for any number of teams.
    """
    spark = m.sparkSession
    work_root(spark)  # the numbers of the teams are checkpointed there
    teams = [normalize_team(c).alias(c) for c in ("team1", "team2", "winner")]
    counted = m.select("match_id", *teams).distinct().where("team1 <> team2 and winner in (team1, team2)")
    sides = F.array(F.struct(F.col("team1").alias("team"), F.col("team2").alias("other")), F.struct(F.col("team2").alias("team"), F.col("team1").alias("other")))
    pairs = counted.select("winner", F.inline(sides)).groupBy("team", "other").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("winner") == F.col("team")).alias("won"))
    pairs = written(pairs, "team-pairs")
    sums = pairs.groupBy("team").agg(F.sum("n").alias("matches"), F.sum("won").alias("wins"), F.lit(1).alias("one"))
    places = dense_offsets(sums, "team", "one", int(spark.conf.get("spark.sql.shuffle.partitions")))
    table = written(sums.join(places.select("team", F.col("offset").alias("place")), "team").drop("one"), "teams")
    own, other = (table.select(F.col("team").alias(name), F.col("place").alias(f"{name} place")) for name in ("team", "other"))
    numbered = pairs.join(own, "team").join(other, "other").select("team place", "other place", "n")
    known = table.select("place", "wins").toArrow().sort_by("place")
    found = strengths(known.column("wins").to_numpy().astype(float), written(numbered.coalesce(spark.sparkContext.defaultParallelism), "numbered-pairs"))
    solved = spark.createDataFrame(pa.table({"place": np.arange(len(found)), "strength": found}), "place long, strength double")
    return table.join(solved, "place").select("team", "matches", "wins", "strength")
