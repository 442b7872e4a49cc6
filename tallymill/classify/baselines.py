"""Single-pass baseline classifiers for benchmarking tuned models. Both take wide tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallymill.classify.features import feature_columns, filter_valid_rows, value_counts
from tallymill.operators.metrics import compute_binary_metrics


def _counts_by_label(wide_df: DataFrame) -> DataFrame:
    return value_counts(
        filter_valid_rows(wide_df), feature_columns(wide_df), by=["label"]
    )


def single_feature_metrics(wide_df: DataFrame) -> DataFrame:
    """Return n_rows, accuracy, weighted_f1 and auc per feature, predicting 1 when that feature is positive."""
    predictions_df = _counts_by_label(wide_df).withColumn(
        "prediction", (col("value") > 0).cast("int")
    )
    metrics_df = compute_binary_metrics(predictions_df, ["column_name"], count="n_rows")
    return metrics_df.select(
        col("column_name").alias("feature"), "n_rows", "accuracy", "weighted_f1", "auc"
    )


class LinearBaseline:
    """Linear classifier that weights each integer feature by its positive-class sum minus its negative-class sum.

    Weights and scores are integers, so results are exact regardless of partitioning.
    """

    def __init__(self, train: DataFrame):
        weight = F.sum(col("n_rows") * col("value") * (2 * col("label") - 1))
        weights_df = _counts_by_label(train).groupBy("column_name").agg(weight)
        self.weights = dict.fromkeys(feature_columns(train), 0) | dict(
            weights_df.collect()
        )

    def score(self, wide_df: DataFrame) -> DataFrame:
        """Return label, score and prediction for each valid row, predicting 1 when the score is positive."""
        terms = [f"`{name}` * {weight}L" for name, weight in self.weights.items()]
        while len(terms) > 1:
            # Pairwise addition keeps the expression tree shallow, which Catalyst resolves much faster.
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        scored_df = filter_valid_rows(wide_df).select(
            "label", expr(terms[0]).alias("score")
        )
        return scored_df.withColumn("prediction", (col("score") > 0).cast("int"))
