"""Constants shared by every job: missing-value tokens, the feature order and
the search grids."""

from __future__ import annotations

# Text values that a CSV-style reader treats as missing. A text cell equal to
# one of these (exactly, case-sensitive, no trimming) is read as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The 27 model inputs in their fixed order. Scoring relies on the same order.
FEATURES = (
    "season",
    "team1_id",
    "team2_id",
    "venue_id",
    "toss_winner_id",
    "toss_decision_bin",
    "total_runs",
    "balls",
    "wickets",
    "total_wides",
    "total_noballs",
    "best_bat_runs",
    "max_fours",
    "max_sixes",
    "century_hit",
    "half_century_hit",
    "best_bowl_wkts",
    "best_dot_balls",
    "best_economy",
    "total_fours",
    "total_sixes",
    "total_dot_balls",
    "team1_home",
    "is_after_half",
    "is_playoff",
    "is_final",
    "season_weight",
)

# The 22 numeric fields a what-if scenario supplies by hand (feature order,
# without season and the four name-derived ids).
SCENARIO_NUMERIC_FIELDS = FEATURES[5:]

LABEL = "team1_win"

# Recency weighting: the current season weighs 3, seasons within
# RECENT_WINDOW years before it weigh 2 (strictly inside the window), others 1.
RECENT_WINDOW = 2

# Random-forest search grid (384 combinations) and budget.
FOREST_GRID = {
    "n_estimators": [100, 200, 300, 500],
    "max_depth": [None, 10, 15, 20],
    "max_features": ["sqrt", "log2"],
    "min_samples_split": [2, 5, 10],
    "class_weight": [None, "balanced"],
    "bootstrap": [True, False],
}
FOREST_CANDIDATES = 20
FOREST_FOLDS = 5

# Perceptron search grid (432 combinations) and budget.
MLP_GRID = {
    "hidden_layers": [(50,), (100,), (50, 50), (100, 100)],
    "activation": ["relu", "tanh", "logistic"],
    "solver": ["adam", "sgd"],
    "alpha": [0.0001, 0.001, 0.01],
    "learning_rate": ["constant", "adaptive"],
    "max_iter": [200, 300, 500],
}
MLP_CANDIDATES = 10
MLP_FOLDS = 3

SEED = 42

TEAM1_WINS = "Team 1 Wins"
TEAM2_WINS = "Team 2 Wins"
