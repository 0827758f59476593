"""Cricket measures as Spark Column expressions.

Every ratio is computed with exact integer arithmetic and rounded half away
from zero, then emitted as a double.  Doing the division in floating point
first and rounding afterwards gets values such as 100 * 23 / 160 = 14.375
wrong (it rounds to 14.37), so the quotient is formed with integer ``div``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extra types that make a delivery illegal (it is bowled again).
ILLEGAL_EXTRAS = ("wides", "noballs")

# Dismissal kinds that are not credited to the bowler.
UNCREDITED_KINDS = ("run out", "retired hurt", "obstructing the field")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or ``den`` is 0.  Both sides are integral
    (counts or sums of integer columns).
    """
    n = _col(num).cast("long")
    d = F.nullif(_col(den).cast("long"), F.lit(0))
    p = 10**scale
    # |q| = floor((2 * |n| * p + |d|) / (2 * |d|)); the sign is that of n / d.
    two_n = F.abs(n) * F.lit(2 * p)
    abs_d = F.abs(d)
    q = F.call_function("div", two_n + abs_d, abs_d * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("double") / F.lit(float(p))).alias("ratio")


def percentage(num: Column | str, den: Column | str, scale: int = 2) -> Column:
    """``100 * num / den`` as an exact, half-up rounded double."""
    return ratio(_col(num).cast("long") * F.lit(100), den, scale)


def is_legal_ball(extra_type: Column | str = "extra_type") -> Column:
    """A ball that counts towards the over: no wide and no no-ball."""
    c = _col(extra_type)
    return c.isNull() | ~c.isin(*ILLEGAL_EXTRAS)


def is_credited_wicket(
    is_wicket: Column | str = "is_wicket", kind: Column | str = "dismissal_kind"
) -> Column:
    """A wicket credited to the bowler.

    Works as a deny-list: any non-NULL kind other than the three exact
    spellings in ``UNCREDITED_KINDS`` counts, so 'Caught' and 'run out '
    (trailing blank) are credited.
    """
    k = _col(kind)
    return (_col(is_wicket) == 1) & k.isNotNull() & ~k.isin(*UNCREDITED_KINDS)


def runs_off_bat_and_bowler_extras(
    batsman_runs: Column | str = "batsman_runs",
    extra_runs: Column | str = "extra_runs",
    extra_type: Column | str = "extra_type",
) -> Column:
    """Runs charged to a bowler in the phase views.

    Bat runs plus the extra runs of wides and no-balls; byes and leg byes are
    not charged.  NULL when a needed term is NULL, so SUM skips the row.
    """
    et = _col(extra_type)
    charged = et.isNotNull() & et.isin(*ILLEGAL_EXTRAS)
    return _col(batsman_runs) + F.when(charged, _col(extra_runs)).otherwise(F.lit(0))


def runs_excluding_extras(
    total_runs: Column | str = "total_runs", extra_runs: Column | str = "extra_runs"
) -> Column:
    """Runs charged to a bowler in the career and season views: total - extras."""
    return _col(total_runs) - _col(extra_runs)


def count_where(cond: Column) -> Column:
    """COUNT of rows where ``cond`` is true, as bigint (NULL counts as false)."""
    return F.count_if(cond).cast("long")


def league_points(team: Column | str, winner: Column | str, result: Column | str) -> Column:
    """League table points for ``team`` in one match.

    2 for a win; 1 when there is no winner or the result is a tie or no
    result; else 0.  A tie that still names a winner therefore gives the
    winner 2 and the other side 1.
    """
    t, w, r = _col(team), _col(winner), _col(result)
    return (
        F.when(w == t, F.lit(2))
        .when(w.isNull() | r.isin("tie", "no result"), F.lit(1))
        .otherwise(F.lit(0))
    )


def desc_nulls_first(c: str) -> Column:
    """Descending sort key that places NULL first (the reports' order)."""
    return F.col(c).desc_nulls_first()


def asc_nulls_last(c: str) -> Column:
    """Ascending sort key that places NULL last (the reports' order)."""
    return F.col(c).asc_nulls_last()
