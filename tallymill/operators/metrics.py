"""Evaluation metrics as grouped aggregations, so that one query evaluates every model, fold and cohort.

Classification inputs have ``label`` and ``prediction`` or ``score``; rating inputs have ``rating`` and
``prediction``. ``by`` lists the grouping columns that identify each evaluation. Binary labels are 0 and 1.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from tallymill.functions.numbers import array_literal, sum_or_zero
from tallymill.operators.aggregates import merge_group_key
from tallymill.operators.ranking import with_running_totals

CONFUSION_COUNTS = ("tp", "fp", "fn", "tn")


def rmse(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute n_scored and the root mean squared error over all rows in each group."""
    error = col("prediction") - col("rating")
    return scored.groupBy(*by).agg(
        F.count(error).alias("n_scored"), sqrt(avg(error * error)).alias("rmse")
    )


def accuracy(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of rows whose prediction equals the label. Supports multiclass labels."""
    is_correct = col("prediction") == col("label")
    return scored.groupBy(*by).agg(avg(is_correct.cast("double")).alias("accuracy"))


def weighted_f1(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the support-weighted mean of the per-class F1 scores, for any number of classes."""
    confusion = scored.groupBy(*by, "label", "prediction").agg(F.count("*").alias("n"))
    unpivot_expr = expr(
        "stack(2, label, n, 0L, if(label = prediction, n, 0L), prediction, 0L, n, 0L)"
        " AS (class, labelled, predicted, hits)"
    )
    class_counts = (
        confusion.withColumn(
            "prediction", col("prediction").cast(scored.schema["label"].dataType)
        )
        .select(*by, unpivot_expr)
        .groupBy(*by, "class")
        .agg(*[F.sum(name).alias(name) for name in ("labelled", "predicted", "hits")])
    )
    weighted_score = _f1_times_support(col("hits"), col("labelled"), col("predicted"))
    return class_counts.groupBy(*by).agg(
        (F.sum(weighted_score) / F.sum("labelled")).alias("weighted_f1")
    )


def _f1_times_support(tp: Column, support: Column, n_predicted: Column) -> Column:
    return support * coalesce(try_divide(2 * tp, support + n_predicted), lit(0.0))


def compute_binary_metrics(
    scored: DataFrame, by: Sequence[str] = (), count: str | None = None
) -> DataFrame:
    """Compute tp, fp, fn, tn, n_rows, accuracy, weighted_f1 and auc for 0/1 predictions in one aggregation.

    ``auc`` is the ROC AUC of the hard predictions, which equals the mean recall of the two classes. It is
    null if a class is absent. ``count`` names the row count column of pre-aggregated input.
    """
    is_positive = col("label") == 1
    n_rows = col(count) if count else lit(1)
    counts = _confusion_counts(
        when(is_positive, n_rows), when(~is_positive, n_rows), col("prediction") == 1
    )
    return _with_derived_metrics(scored.groupBy(*by).agg(*counts))


def _confusion_counts(
    positives: Column, negatives: Column, predicted_positive: Column
) -> list[Column]:
    cells = [
        (condition, n)
        for condition in (predicted_positive, ~predicted_positive)
        for n in (positives, negatives)
    ]
    return [
        sum_or_zero(when(*cell)).alias(name)
        for name, cell in zip(CONFUSION_COUNTS, cells, strict=True)
    ]


def _with_derived_metrics(confusion: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_COUNTS)
    n_rows = tp + fp + fn + tn
    f1_sum = _f1_times_support(tp, tp + fn, tp + fp) + _f1_times_support(
        tn, tn + fp, tn + fn
    )
    return confusion.withColumns(
        {
            "n_rows": n_rows,
            "accuracy": try_divide(tp + tn, n_rows),
            "weighted_f1": try_divide(f1_sum, n_rows),
            "auc": (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2,
        }
    )


def compute_score_metrics(
    scored: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``compute_binary_metrics`` columns, treating scores above the threshold as positive, plus
    ``auc_score``, the exact ROC AUC of the raw scores. The input is scanned once."""
    counts = _confusion_counts(
        col("positives"), col("negatives"), col("score") > threshold
    )
    return _with_derived_metrics(
        _cumulative_label_counts(scored, "score", by)
        .groupBy(*by)
        .agg(*counts, _auc_expr("auc_score"))
    )


def area_under_roc(
    scored: DataFrame, score_col: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc``, the fraction of (positive, negative) pairs in which the positive scores higher, with ties
    counting as half. Scores are not binned. The result is null if a class is absent."""
    return (
        _cumulative_label_counts(scored, score_col, by)
        .groupBy(*by)
        .agg(_auc_expr("auc"))
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute tp, fp, tpr and fpr with each distinct score as an inclusive ``threshold``."""
    return _cumulative_label_counts(scored, "score", by).select(
        *by,
        col("score").alias("threshold"),
        col("running_positives").alias("tp"),
        col("running_negatives").alias("fp"),
        try_divide("running_positives", "total_positives").alias("tpr"),
        try_divide("running_negatives", "total_negatives").alias("fpr"),
    )


def _count_labels_per_score(
    scored: DataFrame, score_col: str, by: Sequence[str], n_rows: Column | int = 1
) -> DataFrame:
    is_positive = col("label") == 1
    return scored.groupBy(*by, score_col).agg(
        sum_or_zero(when(is_positive, n_rows)).alias("positives"),
        sum_or_zero(when(~is_positive, n_rows)).alias("negatives"),
    )


def _cumulative_label_counts(
    scored: DataFrame, score_col: str, by: Sequence[str]
) -> DataFrame:
    counts = _count_labels_per_score(scored, score_col, by)
    return with_running_totals(
        counts, [desc(score_col)], ["positives", "negatives"], by
    )


def _auc_expr(name: str) -> Column:
    # Count pairs as doubles to avoid overflow: the count can exceed 2^63 at about six billion rows.
    concordant_pairs = col("negatives") * (
        col("running_positives") - col("positives") / 2
    )
    return try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    ).alias(name)


def approx_area_under_roc(
    scored: DataFrame, by: Sequence[str] = (), tolerance: float = 0.002
) -> DataFrame:
    """Compute n_positive, n_negative and ``auc_score``, the ROC AUC within ``tolerance``, without sorting the input.

    Each subgroup of a class is summarised by m evenly spaced quantiles from a mergeable sketch. They approximate
    its distribution to within 1/(2m) from the spacing plus 1/(4m) from the sketch. The AUC error is at most
    the sum of the two classes' errors, 1.5/m.
    """
    m = math.ceil(2 / tolerance)
    quantiles = percentile_approx(
        "score", array_literal([(i + 0.5) / m for i in range(m)], "double"), 4 * m
    )
    summaries = scored.groupBy(*by, "label", merge_group_key()).agg(
        F.count("*").alias("n"), quantiles.alias("quantiles")
    )
    points = summaries.select(*by, "label", "n", explode("quantiles").alias("score"))
    # The number of quantile points is independent of the input row count, so one task can sort each group.
    score_window = Window.partitionBy(*by).orderBy(desc("score"))
    class_counts = expr(f"sum(positives) div {m} AS n_positive"), expr(
        f"sum(negatives) div {m} AS n_negative"
    )
    return (
        _count_labels_per_score(points, "score", by, n_rows=col("n"))
        .withColumn("running_positives", F.sum("positives").over(score_window))
        .groupBy(*by)
        .agg(*class_counts, _auc_expr("auc_score"))
    )
