"""One function per named job. Each takes ``(spark, data_dir)``, reads the raw
tables it needs from ``data_dir`` (``<name>.parquet`` each) and returns the
job's result as a DataFrame. Side outputs (quarantine, models, stream sinks)
go under the shared folder of the session (``spark.checkpoint.dir``)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halftime import storage
from halftime.functions.columns import normalise_text_columns
from halftime.operators import analytics, audit, clean, context, encode, evaluate, form, innings, quality
from halftime.operators import trials as trial_ops
from halftime.plans import backtest, features, forecast, ingest, permutation, scale, scoring, snapshot, split
from halftime.plans.training import SINGLE_FOREST, SINGLE_NET, TrainingRun
from halftime.session import fresh_dir, work_dir
from halftime.streaming import live
from halftime.sources.tables import read_table, table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), name)


def _matches(spark, data_dir):
    return normalise_text_columns(_read(spark, data_dir, "matches"))


def _deliveries(spark, data_dir):
    return normalise_text_columns(_read(spark, data_dir, "deliveries"))


def _first(spark, data_dir):
    return clean.first_innings(_deliveries(spark, data_dir))


def _resolved(spark, data_dir):
    """Resolved matches with the integer season year as ``season``."""
    return context.resolved_with_year(_matches(spark, data_dir))


# --- cleaning -------------------------------------------------------------


def scan_matches(spark, data_dir):
    return _read(spark, data_dir, "matches")


def team_form_features(spark, data_dir):
    return form.team_form_features(clean.resolved_matches(_matches(spark, data_dir)))


def ground_register(spark, data_dir):
    return form.ground_register(_matches(spark, data_dir), normalise_text_columns(_read(spark, data_dir, "home_grounds")))


def na_normalise(spark, data_dir):
    return clean.na_normalise(_read(spark, data_dir, "matches"), _read(spark, data_dir, "deliveries"))[2]


def drop_unresolved(spark, data_dir):
    return clean.drop_unresolved(_matches(spark, data_dir))


def season_parse(spark, data_dir):
    return clean.season_parse(_matches(spark, data_dir))


def first_innings(spark, data_dir):
    return _first(spark, data_dir)


def legal_deliveries(spark, data_dir):
    return clean.legal_deliveries(_first(spark, data_dir))


# --- first-innings statistics -----------------------------------------------


def ball_counts(spark, data_dir):
    return innings.ball_counts(_first(spark, data_dir))


def innings_summary(spark, data_dir):
    return innings.innings_summary(_first(spark, data_dir))


def batter_lines(spark, data_dir):
    return innings.batter_lines(_first(spark, data_dir))


def batter_milestones(spark, data_dir):
    return innings.batter_milestones(innings.batter_lines(_first(spark, data_dir))).select(
        "match_id", "batting_team", "batter", "runs", "century", "half_century"
    )


def bowler_lines(spark, data_dir):
    return innings.bowler_lines(_first(spark, data_dir))


def bowler_economy(spark, data_dir):
    return innings.bowler_economy(innings.bowler_lines(_first(spark, data_dir))).select(
        "match_id", "bowling_team", "bowler", "runs", "balls", "economy"
    )


def best_batter(spark, data_dir):
    lines = innings.batter_milestones(innings.batter_lines(_first(spark, data_dir)))
    return innings.best_batter(lines, clean.resolved_matches(_matches(spark, data_dir)))


def best_bowler(spark, data_dir):
    lines = innings.bowler_economy(innings.bowler_lines(_first(spark, data_dir)))
    return innings.best_bowler(lines, clean.resolved_matches(_matches(spark, data_dir)))


def team_boundaries(spark, data_dir):
    return innings.team_boundaries(_first(spark, data_dir), clean.resolved_matches(_matches(spark, data_dir)))


def team_dot_balls(spark, data_dir):
    return innings.team_dot_balls(_first(spark, data_dir), clean.resolved_matches(_matches(spark, data_dir)))


# --- match context and encoders ---------------------------------------------


def current_season(spark, data_dir):
    return context.current_season(_resolved(spark, data_dir))


def season_weight(spark, data_dir):
    return context.season_weight(_resolved(spark, data_dir))


def match_number(spark, data_dir):
    return context.match_number(_resolved(spark, data_dir))


def season_size(spark, data_dir):
    return context.season_size(_resolved(spark, data_dir))


def match_stage(spark, data_dir):
    return context.match_stage(_resolved(spark, data_dir))


def home_advantage(spark, data_dir):
    return context.home_advantage(
        clean.resolved_matches(_matches(spark, data_dir)), _read(spark, data_dir, "home_grounds")
    )


def target_label(spark, data_dir):
    return context.target_label(clean.resolved_matches(_matches(spark, data_dir)))


def toss_decision_bin(spark, data_dir):
    return context.toss_decision_bin(clean.resolved_matches(_matches(spark, data_dir)))


def team_vocabulary(spark, data_dir):
    return encode.team_vocabulary(clean.resolved_matches(_matches(spark, data_dir)))


def encode_teams(spark, data_dir):
    return encode.encode_teams(clean.resolved_matches(_matches(spark, data_dir)))


def encode_venues(spark, data_dir):
    return encode.encode_venues(clean.resolved_matches(_matches(spark, data_dir)))


def vocabulary_listing(spark, data_dir):
    vocabs = encode.vocabularies(clean.resolved_matches(_matches(spark, data_dir)))
    return encode.vocabulary_listing(encode.of_kind(vocabs, "team"), encode.of_kind(vocabs, "venue"))


# --- feature table ----------------------------------------------------------


def build_feature_table(spark, data_dir):
    """The feature-table plan itself (not stored)."""
    return features.match_feature_table(
        _read(spark, data_dir, "matches"), _read(spark, data_dir, "deliveries"), _read(spark, data_dir, "home_grounds")
    )


def input_key(spark, data_dir, tables=("matches", "deliveries", "home_grounds")):
    """Fingerprint of the input tables and of this library's code."""
    return storage.fingerprint(spark, [table_path(data_dir, t) for t in tables], storage.code_version())


def feature_table(spark, data_dir):
    """The feature table, written once per input and code version to the
    shared folder and read back; later jobs reuse the stored copy."""
    base = work_dir(spark, "tables", "features", input_key(spark, data_dir))
    return storage.materialised(spark, base, lambda: build_feature_table(spark, data_dir))


def match_feature_table(spark, data_dir):
    return feature_table(spark, data_dir)


def decode_labels(spark, data_dir):
    vocabs = encode.vocabularies(clean.resolved_matches(_matches(spark, data_dir)))
    return encode.decode_labels(feature_table(spark, data_dir), encode.of_kind(vocabs, "team"), encode.of_kind(vocabs, "venue"))


# --- analytics --------------------------------------------------------------



def batter_career(spark, data_dir):
    return analytics.batter_career(_deliveries(spark, data_dir), _read(spark, data_dir, "matches"))


def bowler_career(spark, data_dir):
    return analytics.bowler_career(_deliveries(spark, data_dir), _read(spark, data_dir, "matches"))


def top_run_scorers(spark, data_dir):
    return analytics.top_run_scorers(_deliveries(spark, data_dir), _read(spark, data_dir, "matches"))


def approx_distinct_batters(spark, data_dir):
    return analytics.approx_distinct_batters(_deliveries(spark, data_dir), _read(spark, data_dir, "matches"))


def first_innings_total_quantiles(spark, data_dir):
    return analytics.first_innings_total_quantiles(_matches(spark, data_dir), _deliveries(spark, data_dir))


def team_season_record(spark, data_dir):
    return analytics.team_season_record(_resolved(spark, data_dir))


def venue_par_score(spark, data_dir):
    return analytics.venue_par_score(_matches(spark, data_dir), _deliveries(spark, data_dir))


def toss_outcome_rates(spark, data_dir):
    return analytics.toss_outcome_rates(_resolved(spark, data_dir))


def home_win_rate(spark, data_dir):
    resolved = context.home_flag(_resolved(spark, data_dir), _read(spark, data_dir, "home_grounds"))
    return analytics.home_win_rate(resolved)


def season_feature_profile(spark, data_dir):
    return analytics.season_feature_profile(feature_table(spark, data_dir))


def season_partition(spark, data_dir):
    return features.season_partition(feature_table(spark, data_dir))


# --- data quality -------------------------------------------------------------


def feed_quality_report(spark, data_dir):
    return quality.feed_quality_report(_matches(spark, data_dir), _read(spark, data_dir, "deliveries"))


def result_audit(spark, data_dir):
    """Results worked out from the balls, compared with the match file."""
    return audit.result_audit(_matches(spark, data_dir), deliveries_ingest(spark, data_dir))


def orphan_repair(spark, data_dir):
    """Balls of unknown matches with the match that lacks them; the mended ball
    table is written to the shared folder."""
    balls, matches = _deliveries(spark, data_dir), _matches(spark, data_dir)
    folder = fresh_dir(spark, "repair")
    audit.orphan_fits(balls, matches).write.parquet(f"{folder}/fits")
    fits = spark.read.parquet(f"{folder}/fits")
    audit.repaired_balls(balls, matches, fits).write.parquet(f"{folder}/deliveries")
    return fits.select("match_id", "inning", "over", "ball", "batter", "bowler", "feed_ts", "fits", "new_match_id")


def halftime_snapshot(spark, data_dir):
    """Half-time statistics without the balls that the feed sent later."""
    return snapshot.halftime_snapshot(_read(spark, data_dir, "matches"), _read(spark, data_dir, "deliveries"))


def orphan_deliveries(spark, data_dir):
    return quality.orphan_deliveries(_read(spark, data_dir, "deliveries"), _read(spark, data_dir, "matches"))


def matches_without_balls(spark, data_dir):
    return quality.matches_without_balls(_matches(spark, data_dir), _read(spark, data_dir, "deliveries"))


# --- tuning-trial log -----------------------------------------------------------



def _trials(spark, data_dir):
    return _read(spark, data_dir, "tuning_trials")


def trial_space(spark, data_dir):
    return trial_ops.trial_space(_trials(spark, data_dir))


def trial_values(spark, data_dir):
    return trial_ops.trial_values(_trials(spark, data_dir))


def trial_metrics(spark, data_dir):
    return trial_ops.trial_metrics(_trials(spark, data_dir))


def trial_best_step(spark, data_dir):
    return trial_ops.trial_best_step(trial_ops.trial_metrics(_trials(spark, data_dir)))


def trial_leaderboard(spark, data_dir):
    return trial_ops.trial_leaderboard(_trials(spark, data_dir))


def trial_timeline(spark, data_dir):
    return trial_ops.trial_timeline(_trials(spark, data_dir))


def trial_dedup(spark, data_dir):
    return trial_ops.trial_dedup(_trials(spark, data_dir))


def stepped_candidates(spark, data_dir):
    return trial_ops.stepped_candidates(_trials(spark, data_dir))


def trial_shape_check(spark, data_dir):
    return trial_ops.trial_shape_check(_trials(spark, data_dir))


def study_summary(spark, data_dir):
    return trial_ops.study_summary(_trials(spark, data_dir))


# --- ingest -------------------------------------------------------------------



def matches_ingest(spark, data_dir):
    """Clean match table; the quarantine lies next to it in the run folder."""
    return ingest.matches_ingest(_read(spark, data_dir, "matches"), fresh_dir(spark, "ingest", "matches"))[0]


def deliveries_ingest(spark, data_dir):
    return ingest.deliveries_ingest(
        _read(spark, data_dir, "deliveries"), _read(spark, data_dir, "matches"), fresh_dir(spark, "ingest", "deliveries")
    )[0]


def trial_log_ingest(spark, data_dir):
    return ingest.trial_log_ingest(_trials(spark, data_dir), fresh_dir(spark, "ingest", "trials"))[0]


# --- model plumbing -------------------------------------------------------------



def season_split(spark, data_dir):
    return split.season_split(feature_table(spark, data_dir))


def stratified_folds(spark, data_dir):
    return split.stand_in_folds(feature_table(spark, data_dir))


def scaler_stats(spark, data_dir):
    return scale.scaler_stats(scale.past_seasons(feature_table(spark, data_dir)))


def scaled_features(spark, data_dir):
    table = feature_table(spark, data_dir)
    return scale.scale_columns(table, scale.scaler_stats(scale.past_seasons(table)))


def _stand_in(spark, data_dir):
    return evaluate.stand_in_predictions(feature_table(spark, data_dir))


def confusion_counts(spark, data_dir):
    return evaluate.confusion_counts(_stand_in(spark, data_dir))


def accuracy(spark, data_dir):
    return evaluate.accuracy(_stand_in(spark, data_dir))


def classification_report(spark, data_dir):
    return evaluate.classification_report(_stand_in(spark, data_dir))


def verdict_text(spark, data_dir):
    return evaluate.verdict_text(_stand_in(spark, data_dir))


def probability_threshold(spark, data_dir):
    return evaluate.probability_threshold(evaluate.stand_in_probabilities(innings.innings_summary(_first(spark, data_dir))))


# --- training, reports and scoring -------------------------------------------------


def training_run(spark, data_dir):
    """The stored training run for these input tables (stages are reused)."""
    root = work_dir(spark, "train", input_key(spark, data_dir))
    return TrainingRun(spark, root, lambda: feature_table(spark, data_dir))


def forest_search(spark, data_dir):
    candidates, _ = training_run(spark, data_dir).forest()
    return candidates.drop("setting").orderBy("candidate_id")


def mlp_search(spark, data_dir):
    candidates, _ = training_run(spark, data_dir).mlp()
    return candidates.drop("setting").orderBy("candidate_id")


def forest_fit_score(spark, data_dir):
    return training_run(spark, data_dir).single_forest()


def mlp_fit_score(spark, data_dir):
    return training_run(spark, data_dir).nets_by_activation()


def weighted_train(spark, data_dir):
    """Training rows with the season weight that the forest gives them."""
    table = feature_table(spark, data_dir)
    train = split.season_split(table).where(~F.col("is_test")).select("id")
    return table.join(train, "id").withColumn("weight", F.col("season_weight").cast("double"))


def _season_forecasts(spark, data_dir):
    """Forecasts of the backtest, stored once per input."""

    def store(frame):
        path = fresh_dir(spark, "backtest")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    def build(folder):
        found = backtest.season_forecasts(feature_table(spark, data_dir), SINGLE_FOREST, SINGLE_NET, store)
        found.write.parquet(folder + "/forecasts")

    return spark.read.parquet(training_run(spark, data_dir).stage("season_forecasts", build) + "/forecasts")


def season_backtest(spark, data_dir):
    return backtest.season_backtest(feature_table(spark, data_dir), _season_forecasts(spark, data_dir))


def forecast_calibration(spark, data_dir):
    """Forecast probabilities of both models against what happened."""
    return backtest.forecast_calibration(_season_forecasts(spark, data_dir))


def permutation_importance(spark, data_dir):
    """Accuracy that both saved models lose for each scrambled feature."""
    run = training_run(spark, data_dir)
    return permutation.permutation_importance(run.test_rows(), {"forest": run.score_by_forest, "net": run.score_by_net})


def best_candidate(spark, data_dir):
    return training_run(spark, data_dir).best_candidates()


def forest_holdout_report(spark, data_dir):
    return training_run(spark, data_dir).forest_report()


def mlp_holdout_report(spark, data_dir):
    return training_run(spark, data_dir).mlp_report()


def feature_importance(spark, data_dir):
    return training_run(spark, data_dir).importances().select("feature", "position", "importance")


def train_and_report(spark, data_dir):
    return training_run(spark, data_dir).summary()


def _scenario_inputs(spark, data_dir):
    resolved = clean.resolved_matches(_matches(spark, data_dir))
    vocabs = encode.vocabularies(resolved)
    current = context.current_season(context.resolved_with_year(_matches(spark, data_dir)))
    return encode.of_kind(vocabs, "team"), encode.of_kind(vocabs, "venue"), current


def scenario_encode(spark, data_dir):
    """Accepted scenarios with their ids; rejects go to a run folder."""
    teams, venues, current = _scenario_inputs(spark, data_dir)
    accepted, rejected = scoring.scenario_encode(_read(spark, data_dir, "scenarios"), teams, venues, current)
    rejected.write.parquet(fresh_dir(spark, "scenarios", "rejected"))
    return accepted.select("scenario_id", "team1_id", "team2_id", "toss_winner_id", "venue_id", "season")


def score_scenarios(spark, data_dir):
    run = training_run(spark, data_dir)
    _, forest = run.forest()
    _, mlp = run.mlp()
    teams, venues, current = _scenario_inputs(spark, data_dir)
    accepted, rejected = scoring.scenario_encode(_read(spark, data_dir, "scenarios"), teams, venues, current)
    rejected.write.parquet(fresh_dir(spark, "scenarios", "rejected"))
    out = fresh_dir(spark, "scenarios", "scored")
    scoring.score_scenarios(accepted.drop("requested_at"), forest, mlp, run.scaler()).write.parquet(out)
    return spark.read.parquet(out)


def halftime_forecast(spark, data_dir):
    """A forecast for every match with a first innings and no result, written
    once per run; matches that cannot be scored lie in ``rejected`` beside it."""
    run = training_run(spark, data_dir)
    (_, forest), (_, net) = run.forest(), run.mlp()
    tables = [_read(spark, data_dir, name) for name in ("matches", "deliveries", "home_grounds")]
    rows, rejected = forecast.forecast_features(*tables)
    out = fresh_dir(spark, "forecasts")
    rejected.write.parquet(out + "/rejected")
    rows.write.parquet(out + "/features")
    rows = spark.read.parquet(out + "/features")
    forecast.halftime_forecast(rows, forest, net, run.scaler()).write.parquet(out + "/forecasts")
    return spark.read.parquet(out + "/forecasts")


# --- live jobs (Structured Streaming) -------------------------------------------------
#
# Each job streams its raw table, keeps its progress and state in a folder
# named after the stream and its source, and returns the current result. New
# files in the source continue the stream. Calling a job again resumes from that progress: rows already
# counted are not counted again.


#: Format of the copy filter's keys; state with keys of another format cannot go on.
COPY_KEYS = "-16-bytes"


def _stream_dir(spark, data_dir, name):
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return work_dir(spark, "streams", name, source)


def live_innings_stream(spark, data_dir):
    out = _stream_dir(spark, data_dir, "innings" + COPY_KEYS)
    return live.live_innings_stream(spark, table_path(data_dir, "deliveries"), out)


def live_batter_stream(spark, data_dir):
    out = _stream_dir(spark, data_dir, "batters" + COPY_KEYS)
    return live.live_batter_stream(spark, table_path(data_dir, "deliveries"), out)


def delivery_dedup_stream(spark, data_dir):
    out = _stream_dir(spark, data_dir, "clean_balls" + COPY_KEYS)
    return live.delivery_dedup_stream(spark, table_path(data_dir, "deliveries"), out)


def standings_stream(spark, data_dir):
    out = _stream_dir(spark, data_dir, "standings")
    return live.standings_stream(spark, table_path(data_dir, "matches"), out)


def scenario_scorer(spark, data_dir):
    """``score_batch(df) -> (scored, rejected)`` with both saved models, the
    scaler and the name vocabularies loaded once."""
    run = training_run(spark, data_dir)
    _, forest = run.forest()
    _, mlp = run.mlp()
    stats = run.scaler().cache()
    teams, venues, current = (df.cache() for df in _scenario_inputs(spark, data_dir))

    def score_batch(batch):
        accepted, rejected = scoring.scenario_encode(batch, teams, venues, current)
        return scoring.score_scenarios(accepted, forest, mlp, stats), rejected

    return score_batch


def scenario_scoring_stream(spark, data_dir):
    """Scored scenarios (one row each); rejects lie in ``rejected`` beside them."""
    out = _stream_dir(spark, data_dir, "scenarios")
    scored, _ = live.scenario_scoring_stream(spark, table_path(data_dir, "scenarios"), out, scenario_scorer(spark, data_dir))
    if scored is None:
        return spark.createDataFrame([], live.SCORED_SCHEMA)
    return scored.select(*live.SCORED_SCHEMA.fieldNames())
