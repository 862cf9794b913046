"""halftime: half-time match features, model selection and scoring for
ball-by-ball T20 data, written as Spark DataFrame jobs.

Sub-packages:

* ``sources``   - declared schemas and readers of the raw tables.
* ``functions`` - column expressions (missing tokens, strict parsing, rates).
* ``operators`` - DataFrame -> DataFrame building blocks (innings statistics,
  encoders, season context, analytics, data quality, trial-log flattening).
* ``plans``     - multi-step jobs: feature table, split, scaling, model search,
  reports, scoring and incremental upkeep of the feature table.
* ``streaming`` - Structured Streaming versions of the live jobs.
* ``jobs``      - one function per named job, taking (spark, data_dir).
"""

__all__ = ["config"]
