"""Cleaning rules for match fields: team names, cities, dates, outcomes.

All helpers are native Column expressions, so cleaning stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Old franchise name -> current franchise name (exact, case-sensitive).
TEAM_ALIASES: dict[str, str] = {
    "Kings XI Punjab": "Punjab Kings",
    "Delhi Daredevils": "Delhi Capitals",
    "Rising Pune Supergiants": "Rising Pune Supergiant",
    "Royal Challengers Bangalore": "Royal Challengers Bengaluru",
}

# Venue substring rules for a missing city, tried in this order; the first
# rule with any matching substring wins, otherwise the city is 'Unknown'.
CITY_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("Chinnaswamy",), "Bangalore"),
    (("Wankhede",), "Mumbai"),
    (("Eden Gardens",), "Kolkata"),
    (("Feroz Shah Kotla", "Arun Jaitley"), "Delhi"),
    (("Chidambaram", "Chepauk"), "Chennai"),
    (("Rajiv Gandhi",), "Hyderabad"),
    (("Punjab Cricket Association", "IS Bindra"), "Chandigarh"),
)
UNKNOWN_CITY = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_team(name: Column | str, aliases: Mapping[str, str] = TEAM_ALIASES) -> Column:
    """Current franchise name for ``name``; NULL for NULL or ''.

    One exact lookup: 'Kings XI Punjab ' (trailing blank) is not renamed and
    a renamed value is never looked up again.
    """
    c = _col(name)
    if not aliases:
        return F.nullif(c, F.lit(""))
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), F.nullif(c, F.lit("")))


def impute_city(
    city: Column | str,
    venue: Column | str,
    rules: Sequence[tuple[Sequence[str], str]] = CITY_RULES,
    default: str = UNKNOWN_CITY,
) -> Column:
    """Fill an empty city from the venue name.

    Only when city is NULL or '' and the venue is non-empty; a given city is
    never replaced.  Matching is a case-sensitive substring test.
    """
    c, v = _col(city), _col(venue)
    guess = F.lit(default)
    for needles, target in reversed(list(rules)):
        hit = None
        for needle in needles:
            test = v.contains(needle)
            hit = test if hit is None else (hit | test)
        guess = F.when(hit, F.lit(target)).otherwise(guess)
    missing = c.isNull() | (c == "")
    has_venue = v.isNotNull() & (v != "")
    return F.when(missing & has_venue, guess).otherwise(c)


def whole_number(text: Column | str) -> Column:
    """Integer value of a text holding a whole number ('7', ' 7', '+7'), else NULL.

    '7.5', 'TBD' and out-of-range values give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))


def iso_date(text: Column | str) -> Column:
    """DATE of a strict ``YYYY-MM-DD`` text, NULL when malformed (month 13...)."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
