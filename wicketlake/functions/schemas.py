"""Schemas of the raw match document and the two warehouse tables."""

from __future__ import annotations

# Every path of a match document that the tables read.  ``season`` and
# ``match_number`` are strings so that JSON text and numbers both parse;
# ``extras`` and ``outcome.by`` are maps because their key order or key set
# carries meaning.  ``_corrupt`` receives the text of a document in which a
# read value has the wrong JSON kind.
MATCH_DOCUMENT_DDL = """
info struct<
  dates: array<string>, season: string, teams: array<string>,
  toss: struct<winner: string, decision: string>,
  outcome: struct<winner: string, result: string, by: map<string, int>>,
  player_of_match: array<string>, venue: string, city: string,
  event: struct<match_number: string, stage: string>>,
innings array<struct<
  team: string,
  overs: array<struct<
    over: int,
    deliveries: array<struct<
      batter: string, bowler: string, non_striker: string,
      runs: struct<batter: int, extras: int, total: int>,
      extras: map<string, int>,
      wickets: array<struct<kind: string, player_out: string,
                            fielders: array<struct<name: string>>>>>>>>>>,
_corrupt string
"""

MATCH_DOCUMENT_SCHEMA: str = " ".join(MATCH_DOCUMENT_DDL.split())

MATCHES_DDL = (
    "match_id bigint, season string, date date, team1 string, team2 string, "
    "toss_winner string, toss_decision string, winner string, result string, "
    "result_margin int, player_of_match string, venue string, city string, "
    "match_number int, stage string"
)

DELIVERIES_DDL = (
    "delivery_id bigint, match_id bigint, inning int, batting_team string, "
    "bowling_team string, over int, ball int, batter string, bowler string, "
    "non_striker string, batsman_runs int, extra_runs int, total_runs int, "
    "is_wicket int, dismissal_kind string, player_dismissed string, fielder string, "
    "extra_type string"
)

MATCH_COLUMNS = [part.split()[0] for part in MATCHES_DDL.split(", ")]
DELIVERY_COLUMNS = [part.split()[0] for part in DELIVERIES_DDL.split(", ")]

# Width limits (in characters) of the warehouse string columns.  Columns not
# listed here are limited to DEFAULT_WIDTH.
DEFAULT_WIDTH = 100
STRING_WIDTHS: dict[str, int] = {
    "season": 20,
    "toss_decision": 20,
    "result": 50,
    "stage": 50,
    "dismissal_kind": 50,
    "extra_type": 50,
    "venue": 200,
}


def width_of(column: str) -> int:
    """Width limit of a warehouse string column."""
    return STRING_WIDTHS.get(column, DEFAULT_WIDTH)
