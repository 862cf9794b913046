"""First-innings statistics as they were known at half-time.

The feature table counts every ball of the first innings, also those that the
feed sent after the second had begun. A live forecast cannot see these, so a
model that is to make one should learn from this table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halftime.functions.columns import normalise_text_columns
from halftime.operators.clean import resolved_matches
from halftime.operators.sqlparts import ND, NM, RM
from halftime.plans.features import INNINGS_STATISTICS_SQL, STATISTIC_TYPES, delivery_cells, innings_statistics


def halftime_snapshot(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per resolved match whose second innings has begun.

    Half-time is when the feed sent the first ball of the second innings;
    ``late_rows`` counts the first-innings rows that came then or later, and the
    statistics leave them out. A match without earlier balls has 0 in all.
    """
    resolved = resolved_matches(normalise_text_columns(matches)).select("id", "team1", "team2")
    begun = deliveries.where("inning = 2").groupBy("match_id").agg(F.min("feed_ts").alias("halftime_ts"))
    first = deliveries.where("inning = 1").join(begun, "match_id")
    in_time = F.col("feed_ts") < F.col("halftime_ts")
    late = first.where(~in_time).groupBy(F.col("match_id").alias("id")).agg(F.count("*").alias("late_rows"))
    statistics = innings_statistics(delivery_cells(first.where(in_time)), resolved)
    table = resolved.join(begun.withColumnRenamed("match_id", "id"), "id").join(late, "id", "left").join(statistics, "id", "left")
    filled = [F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name) for name, kind in STATISTIC_TYPES.items()]
    return table.select("id", "halftime_ts", F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"), *filled)


HALFTIME_SNAPSHOT_SQL = f"""WITH {NM}, {ND}, {RM},
h AS (SELECT match_id, min(feed_ts) AS halftime_ts FROM nd WHERE inning = 2 GROUP BY match_id),
fi AS (SELECT nd.* FROM nd JOIN h ON h.match_id = nd.match_id WHERE inning = 1 AND feed_ts < halftime_ts),
late AS (SELECT nd.match_id, count(*) AS late_rows FROM nd JOIN h ON h.match_id = nd.match_id
  WHERE inning = 1 AND feed_ts >= halftime_ts GROUP BY nd.match_id),
{INNINGS_STATISTICS_SQL}
SELECT rm.id, h.halftime_ts, coalesce(late_rows, 0) AS late_rows,
  {", ".join(f"CAST(coalesce({name}, 0) AS {kind}) AS {name}" for name, kind in STATISTIC_TYPES.items())}
FROM rm JOIN h ON h.match_id = rm.id LEFT JOIN late ON late.match_id = rm.id LEFT JOIN sm ON sm.match_id = rm.id
  LEFT JOIN bb ON bb.match_id = rm.id LEFT JOIN bw ON bw.match_id = rm.id
  LEFT JOIN tb ON tb.match_id = rm.id LEFT JOIN td ON td.match_id = rm.id"""
