"""Shared pieces of the reference SQL (DuckDB dialect) that the tests run
over the same Parquet tables to check the Spark jobs."""

from __future__ import annotations

from halftime.config import MISSING_TOKENS
from halftime.sources.tables import DELIVERIES_SCHEMA, MATCHES_SCHEMA

TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS) + ")"


def _q(name: str) -> str:
    return f'"{name}"'


def _normalised_select(schema, table: str) -> str:
    cols = []
    for f in schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(f"CASE WHEN {_q(f.name)} IN {TOKENS} THEN NULL ELSE {_q(f.name)} END AS {_q(f.name)}")
        else:
            cols.append(_q(f.name))
    return f"SELECT {', '.join(cols)} FROM {table}"


# nm: matches with missing tokens nulled; nd: deliveries likewise;
# rm: resolved matches with the parsed season year; fi: first-innings balls.
NM = f"nm AS ({_normalised_select(MATCHES_SCHEMA, 'matches')})"
ND = f"nd AS ({_normalised_select(DELIVERIES_SCHEMA, 'deliveries')})"
RM = (
    "rm AS (SELECT *, CAST(regexp_extract(season, '([0-9]{4})', 1) AS INTEGER) AS season_year "
    "FROM nm WHERE winner IS NOT NULL)"
)
FI = "fi AS (SELECT * FROM nd WHERE inning = 1)"
LEGAL = "(extras_type IS NULL OR extras_type NOT IN ('wides', 'noballs'))"
