"""Entry points for the machine learning jobs, which read their tables from ``data_dir``.

Models and quality reports are written to ``output_dir``, which defaults to a new shared directory.
"""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgersift.learning import candidates, rule_weights, rulebook, triage
from ledgersift.learning.anomalies import AnomalyModel
from ledgersift.learning.behaviour import build_behaviour_features, build_size_features
from ledgersift.learning.evaluation import evaluate_auc
from ledgersift.learning.segments import PeerGroups
from ledgersift.learning.storage import load_json, save_json
from ledgersift.operators.lineage import materialize
from ledgersift.reports.profiles import user_activity_profile
from ledgersift.rules.queries import all_flags
from ledgersift.rules.scoring import with_risk_score
from ledgersift.session import new_checkpoint_path
from ledgersift.sources.tables import (
    write_and_read_table,
    read_external_alerts,
    read_table,
    read_transfers,
)
from ledgersift.tuning.backtest import get_user_verdicts

log = logging.getLogger(__name__)


def user_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's anomaly score and risk score; verdicts are used only for evaluation."""
    output_dir = output_dir or new_checkpoint_path(spark, "anomalies")
    features = build_behaviour_features(read_transfers(spark, data_dir))
    users = materialize(with_risk_score(features, all_flags(spark, data_dir)))
    model = AnomalyModel.fit(users)
    model.save(spark, f"{output_dir}/model")
    scores = model.score(users).select(
        "user_id", "risk_score", "anomaly_score", "main_factor"
    )

    reviewed = scores.join(
        get_user_verdicts(read_table(spark, data_dir, "case_reviews")), "user_id"
    )
    metrics = evaluate_auc(reviewed, "confirmed", ["anomaly_score", "risk_score"])
    _save_report(spark, {"quality": metrics}, output_dir)
    return scores


def behaviour_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into three peer groups by activity volume."""
    output_dir = output_dir or new_checkpoint_path(spark, "segments")
    features = materialize(build_size_features(read_transfers(spark, data_dir)))
    model = PeerGroups.fit(features)
    model.save(spark, f"{output_dir}/model")
    return model.assign(features)


def alert_triage_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on earlier verdicts, evaluate on later ones, and predict a probability per user."""
    output_dir = output_dir or new_checkpoint_path(spark, "triage")
    reviews = read_table(spark, data_dir, "case_reviews")
    examples = materialize(
        triage.build_examples(
            read_transfers(spark, data_dir), all_flags(spark, data_dir), reviews
        )
    )
    triage.fit(examples).write().overwrite().save(f"{output_dir}/model")
    model = PipelineModel.load(f"{output_dir}/model")
    predictions = triage.predict(model, examples)

    report = {
        "quality": triage.evaluate_holdout(predictions),
        "influence": triage.influence(model),
    }
    _save_report(spark, report, output_dir)
    return predictions


def learned_rule_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's weight from verdicts, for comparison with the fixed severities."""
    reviews = read_table(spark, data_dir, "case_reviews")
    return rule_weights.learned_rule_weights(all_flags(spark, data_dir), reviews)


def candidate_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn up to five interpretable rules for confirmed users that the six existing rules miss."""
    output_dir = output_dir or new_checkpoint_path(spark, "candidates")
    profiles = user_activity_profile(read_transfers(spark, data_dir))
    flagged = all_flags(spark, data_dir).select("user_id").distinct()
    unflagged = profiles.join(flagged, "user_id", "left_anti")
    users = materialize(
        triage.with_cohorts(unflagged, read_table(spark, data_dir, "case_reviews"))
    )
    learned_rules = candidates.learn_rules(users.where("cohort = 'train'"))
    save_json(spark, {"rules": learned_rules}, f"{output_dir}/model")
    rules = load_json(spark, f"{output_dir}/model")["rules"]

    _save_report(
        spark,
        candidates.evaluate_rule_set(users.where("cohort = 'test'"), rules),
        output_dir,
    )
    matched_df = write_and_read_table(
        candidates.match_rules(users, rules), f"{output_dir}/matches"
    )
    return candidates.count_rule_matches(matched_df)


def alert_rulebook_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the three most relevant rulebook passages to each internal and external alert."""
    alerts = all_flags(spark, data_dir).unionByName(
        read_external_alerts(spark, data_dir)
    )
    return rulebook.attach_rulebook_context(
        materialize(alerts), read_table(spark, data_dir, "documents")
    )


def _save_report(spark: SparkSession, report: dict, output_dir: str) -> None:
    log.info("Model in %s: %s", output_dir, report)
    save_json(spark, report, f"{output_dir}/report")
