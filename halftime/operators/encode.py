"""Name vocabularies (teams, venues) numbered in code-point order, strict
encoding of match names to ids, and decoding back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.functions.columns import require_not_null
from halftime.operators.numbering import number_within_groups
from halftime.operators.sqlparts import NM


def _team_names(resolved: DataFrame) -> DataFrame:
    t1 = resolved.select(require_not_null(F.col("team1"), "resolved match without team1").alias("label"))
    t2 = resolved.select(require_not_null(F.col("team2"), "resolved match without team2").alias("label"))
    tw = resolved.select(F.col("toss_winner").alias("label")).filter(F.col("label").isNotNull())
    return t1.unionAll(t2).unionAll(tw).withColumn("kind", F.lit("team"))


def _venue_names(resolved: DataFrame) -> DataFrame:
    label = require_not_null(F.col("venue"), "resolved match without venue")
    return resolved.select(label.alias("label"), F.lit("venue").alias("kind"))


def _numbered(names: DataFrame) -> DataFrame:
    """Labels numbered 0..n-1 per kind in code-point order (Spark compares
    strings as UTF-8 bytes, which is code-point order)."""
    numbered = number_within_groups(names.distinct(), ["kind"], ["label"], "_rank")
    return numbered.select("kind", (F.col("_rank") - 1).cast("int").alias("id"), "label")


def vocabularies(resolved: DataFrame) -> DataFrame:
    """``kind, id, label`` for both vocabularies of the resolved matches.

    kind 'team': distinct team1, team2 and non-null toss_winner names; kind
    'venue': distinct venue spellings; numbered in one pass. A null team1,
    team2 or venue stops the job.
    """
    return _numbered(_team_names(resolved).unionByName(_venue_names(resolved)))


def of_kind(vocabs: DataFrame, kind: str) -> DataFrame:
    return vocabs.filter(F.col("kind") == kind).select("id", "label")


def team_vocabulary(resolved: DataFrame) -> DataFrame:
    """The team vocabulary (``id, label``) of the resolved matches."""
    return of_kind(_numbered(_team_names(resolved)), "team")


TEAM_VOCABULARY_SQL = f"""WITH {NM},
names AS (SELECT team1 AS label FROM nm WHERE winner IS NOT NULL UNION SELECT team2 FROM nm WHERE winner IS NOT NULL
  UNION SELECT toss_winner FROM nm WHERE winner IS NOT NULL AND toss_winner IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id, label FROM names"""


def venue_vocabulary(resolved: DataFrame) -> DataFrame:
    """The venue vocabulary (``id, label``): each spelling is its own entry."""
    return of_kind(_numbered(_venue_names(resolved)), "venue")


def _lookup(df: DataFrame, vocab: DataFrame, column: str, id_name: str) -> DataFrame:
    """Left-join the id of ``column``; a null or unknown name stops the job."""
    v = vocab.select(F.col("label").alias(f"_{id_name}_label"), F.col("id").alias(f"_{id_name}"))
    joined = df.join(v, df[column] == v[f"_{id_name}_label"], "left")
    checked = require_not_null(F.col(f"_{id_name}"), f"{column} without a vocabulary id")
    return joined.withColumn(id_name, checked).drop(f"_{id_name}_label", f"_{id_name}")


def encode_team_columns(df: DataFrame, vocab: DataFrame) -> DataFrame:
    """Add team1_id, team2_id, toss_winner_id (strict)."""
    out = df
    for column in ("team1", "team2", "toss_winner"):
        out = _lookup(out, vocab, column, f"{column}_id")
    return out


def encode_venue_column(df: DataFrame, vocab: DataFrame) -> DataFrame:
    return _lookup(df, vocab, "venue", "venue_id")


def encode_teams(resolved: DataFrame) -> DataFrame:
    vocab = team_vocabulary(resolved)
    return encode_team_columns(resolved.select("id", "team1", "team2", "toss_winner"), vocab).select(
        "id", "team1_id", "team2_id", "toss_winner_id"
    )


ENCODE_TEAMS_SQL = f"""WITH {NM},
names AS (SELECT team1 AS label FROM nm WHERE winner IS NOT NULL UNION SELECT team2 FROM nm WHERE winner IS NOT NULL
  UNION SELECT toss_winner FROM nm WHERE winner IS NOT NULL AND toss_winner IS NOT NULL),
tv AS (SELECT CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS id, label FROM names)
SELECT nm.id, a.id AS team1_id, b.id AS team2_id, c.id AS toss_winner_id
FROM nm JOIN tv a ON a.label = nm.team1 JOIN tv b ON b.label = nm.team2 JOIN tv c ON c.label = nm.toss_winner
WHERE nm.winner IS NOT NULL"""


def encode_venues(resolved: DataFrame) -> DataFrame:
    vocab = venue_vocabulary(resolved)
    return encode_venue_column(resolved.select("id", "venue"), vocab).select("id", "venue", "venue_id")


ENCODE_VENUES_SQL = f"""WITH {NM},
vv AS (SELECT CAST(row_number() OVER (ORDER BY venue) - 1 AS INTEGER) AS id, venue
  FROM (SELECT DISTINCT venue FROM nm WHERE winner IS NOT NULL))
SELECT nm.id, nm.venue, vv.id AS venue_id FROM nm JOIN vv ON vv.venue = nm.venue WHERE nm.winner IS NOT NULL"""


def decode_labels(features: DataFrame, team_vocab: DataFrame, venue_vocab: DataFrame) -> DataFrame:
    """Names back from the ids of the feature table."""
    out = features.select("id", "team1_id", "team2_id", "toss_winner_id", "venue_id")
    for id_col, name, vocab in (
        ("team1_id", "team1", team_vocab),
        ("team2_id", "team2", team_vocab),
        ("toss_winner_id", "toss_winner", team_vocab),
        ("venue_id", "venue", venue_vocab),
    ):
        v = vocab.select(F.col("id").alias(f"_{name}_id"), F.col("label").alias(name))
        out = out.join(v, out[id_col] == v[f"_{name}_id"], "left").drop(f"_{name}_id")
    return out.select("id", "team1", "team2", "toss_winner", "venue")


DECODE_LABELS_SQL = f"""WITH {NM}
SELECT id, team1, team2, toss_winner, venue FROM nm WHERE winner IS NOT NULL"""


def vocabulary_listing(team_vocab: DataFrame, venue_vocab: DataFrame) -> DataFrame:
    return team_vocab.select(F.lit("team").alias("kind"), F.col("id").alias("position"), "label").unionByName(
        venue_vocab.select(F.lit("venue").alias("kind"), F.col("id").alias("position"), "label")
    )


VOCABULARY_LISTING_SQL = f"""WITH {NM},
names AS (SELECT team1 AS label FROM nm WHERE winner IS NOT NULL UNION SELECT team2 FROM nm WHERE winner IS NOT NULL
  UNION SELECT toss_winner FROM nm WHERE winner IS NOT NULL AND toss_winner IS NOT NULL),
venues AS (SELECT DISTINCT venue AS label FROM nm WHERE winner IS NOT NULL)
SELECT 'team' AS kind, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS position, label FROM names
UNION ALL
SELECT 'venue', CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER), label FROM venues"""
