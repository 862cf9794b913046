"""Declared schemas and readers of the raw input tables."""

from halftime.sources.tables import (
    DELIVERIES_SCHEMA,
    HOME_GROUNDS_SCHEMA,
    MATCHES_SCHEMA,
    SCENARIOS_SCHEMA,
    TUNING_TRIALS_SCHEMA,
    read_deliveries,
    read_home_grounds,
    read_matches,
    read_scenarios,
    read_table,
    read_tuning_trials,
    table_path,
)

__all__ = [
    "DELIVERIES_SCHEMA",
    "HOME_GROUNDS_SCHEMA",
    "MATCHES_SCHEMA",
    "SCENARIOS_SCHEMA",
    "TUNING_TRIALS_SCHEMA",
    "read_deliveries",
    "read_home_grounds",
    "read_matches",
    "read_scenarios",
    "read_table",
    "read_tuning_trials",
    "table_path",
]
