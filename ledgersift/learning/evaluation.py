"""Metrics for evaluating scores against analyst verdicts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgersift.functions.expressions import named_exprs, safe_divide
from ledgersift.operators.lanes import HotKeyStrategy


def evaluate_auc(
    df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> dict[str, dict]:
    """Compute the exact ROC AUC for each of ``score_cols``, counting ties as 0.5.

    Rows with a null label are excluded, and ``auc`` is null unless both classes are present.
    """
    stack_args = ", ".join(f"'{name}', double({name})" for name in score_cols)
    histogram = (
        df.where(f"{label_col} IS NOT NULL")
        .selectExpr(
            label_col, f"stack({len(score_cols)}, {stack_args}) AS (score, value)"
        )
        .groupBy("score", "value")
        .agg(
            *named_exprs(
                positives=f"count_if({label_col})",
                negatives=f"count_if(NOT {label_col})",
            )
        )
    )
    cumulative_df = HotKeyStrategy().running(
        histogram,
        ["score"],
        ["value"],
        few_ties=True,
        negatives_up_to=("sum", "negatives"),
    )
    concordant_pairs = "sum(positives * (negatives_up_to - negatives / 2))"
    metrics_df = cumulative_df.groupBy("score").agg(
        *named_exprs(
            n_positive="sum(positives)",
            n_negative="sum(negatives)",
            auc=safe_divide(
                concordant_pairs, "double(sum(positives)) * sum(negatives)"
            ),
        )
    )
    rows = metrics_df.selectExpr("score", "struct(* EXCEPT (score))").collect()
    return {score_col: metrics.asDict() for score_col, metrics in sorted(rows)}
