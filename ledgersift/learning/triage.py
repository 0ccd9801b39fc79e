"""Trains a suspicious-user classifier on analyst verdicts to prioritize the review queue."""

import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs
from ledgersift.learning.behaviour import FEATURES, Scaling, build_behaviour_features
from ledgersift.learning.evaluation import evaluate_auc
from ledgersift.rules.catalog import RULE_CODES
from ledgersift.rules.scoring import WEIGHT

INPUT_COLUMNS = [*FEATURES, *RULE_CODES]
# Time-based split: reviews closed before this date are used for training, the rest for testing.
TEST_START_DATE = datetime.date(2026, 5, 25)
# L2 penalty relative to the summed log loss, so its effect shrinks as the training set grows.
REGULARIZATION_STRENGTH = 20.0


def build_examples(
    transactions: DataFrame,
    alerts: DataFrame,
    case_reviews: DataFrame,
    test_start_date: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Build one row per user with ``INPUT_COLUMNS``, ``risk_score``, ``cohort`` and ``label``."""
    rule_indicators = {code: f"max(double(rule = '{code}'))" for code in RULE_CODES}
    alert_features = alerts.groupBy("user_id").agg(
        *named_exprs(**rule_indicators, risk_score=f"sum({WEIGHT})")
    )
    users = build_behaviour_features(transactions).join(
        alert_features, "user_id", "left"
    )
    users = with_cohorts(
        users.fillna(0, [*RULE_CODES, "risk_score"]), case_reviews, test_start_date
    )
    return users.select("user_id", "cohort", "label", "risk_score", *INPUT_COLUMNS)


def with_cohorts(
    users: DataFrame,
    case_reviews: DataFrame,
    test_start_date: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Add ``cohort`` and ``label`` columns to a DataFrame with one row per user.

    Users with a verdict before ``test_start_date`` are ``train``, labelled from those verdicts only
    to prevent label leakage. Other users with a verdict are ``test``; the rest are ``unreviewed``.
    """
    verdicts = (
        case_reviews.dropna(subset=["suspicious", "closed_at"])
        .groupBy("user_id")
        .agg(
            *named_exprs(
                early=f"bool_or(suspicious) FILTER (WHERE closed_at < TIMESTAMP_NTZ '{test_start_date}')",
                ever="bool_or(suspicious)",
            )
        )
    )
    cohort_expr = """CASE WHEN early IS NOT NULL THEN 'train'
        WHEN ever IS NOT NULL THEN 'test' ELSE 'unreviewed' END"""
    joined_df = users.join(verdicts, "user_id", "left")
    return joined_df.select(
        *users.columns, *named_exprs(cohort=cohort_expr, label="coalesce(early, ever)")
    )


def fit(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on the ``train`` cohort from ``build_examples``.

    One pseudo-observation per class is added at the feature means. This prior keeps the model well
    defined and avoids overconfidence when labels are scarce or all belong to one class.
    """
    scaling = Scaling.fit(examples, INPUT_COLUMNS)
    mean_cols = named_exprs(
        **{name: f"{mean}D" for name, mean in scaling.means.items()}
    )
    labels_df = examples.sparkSession.range(2, numPartitions=1)
    prior_df = labels_df.select(*mean_cols, *named_exprs(target="double(id)"))
    train_df = examples.where("cohort = 'train'").selectExpr(
        *INPUT_COLUMNS, "double(label) AS target"
    )
    train_df = train_df.unionByName(prior_df)

    scaled_exprs = ", ".join(
        f"{sql} AS scaled_{name}" for name, sql in scaling.as_sql().items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {scaled_exprs} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"scaled_{name}" for name in INPUT_COLUMNS], outputCol="features"
        ),
        LogisticRegression(
            labelCol="target",
            probabilityCol="chances",
            regParam=REGULARIZATION_STRENGTH / train_df.count(),
            standardization=False,
            tol=1e-5,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Replace the ``INPUT_COLUMNS`` with the predicted ``probability`` of a suspicious verdict."""
    passthrough_cols = [name for name in examples.columns if name not in INPUT_COLUMNS]
    return model.transform(examples).select(
        *passthrough_cols, vector_to_array("chances")[1].alias("probability")
    )


def influence(model: PipelineModel) -> dict[str, float]:
    """Return each feature's coefficient: the change in log odds per standard deviation."""
    return dict(zip(INPUT_COLUMNS, model.stages[-1].coefficients.toArray().tolist()))


def evaluate_holdout(predictions: DataFrame) -> dict[str, dict]:
    """Compute the ROC AUC of the model and the additive risk score on the ``test`` cohort."""
    test_df = predictions.where("cohort = 'test'")
    return evaluate_auc(test_df, "label", ["probability", "risk_score"])
