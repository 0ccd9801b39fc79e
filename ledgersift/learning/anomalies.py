"""Unsupervised user anomaly scoring that also reports the top contributing feature."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.expressions import named_exprs
from ledgersift.learning.behaviour import FEATURES, Scaling
from ledgersift.learning.storage import load_json, save_json


@dataclass(frozen=True)
class AnomalyModel:
    """Scores users by how far their features exceed the mean, in standard deviations.

    The score is one-sided because unusually low activity does not indicate money laundering. Each
    z-score is passed through softplus, which tends to zero below the mean and grows linearly above
    it. The anomaly score is the L2 norm of the resulting vector.
    """

    scaling: Scaling

    @classmethod
    def fit(cls, features_df: DataFrame) -> "AnomalyModel":
        """Fit the baseline on the output of ``build_behaviour_features``; no labels are used."""
        return cls(Scaling.fit(features_df, list(FEATURES)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnomalyModel":
        """Load a saved model."""
        return cls(Scaling(**load_json(spark, path)["scaling"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that new data can be scored without refitting."""
        save_json(spark, asdict(self), path)

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``main_factor``, the name of the top contributing feature."""
        z_scores = self.scaling.as_sql()
        softplus_exprs = (
            f"greatest({z}, 0) + log1p(exp(-abs({z})))" for z in z_scores.values()
        )
        factor_exprs = (
            f"struct({z} AS z, '{name}' AS name)" for name, z in z_scores.items()
        )
        return features_df.select(
            "*",
            *named_exprs(
                anomaly_score=f"sqrt({' + '.join(f'pow({expr}, 2)' for expr in softplus_exprs)})",
                main_factor=f"greatest({', '.join(factor_exprs)}).name",
            ),
        )
