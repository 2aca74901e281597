"""Binary classification metrics for churn risk scores. Every distinct score is used as a threshold, without binning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.exact import decimal_constant, fraction
from tillwise.models.features import LABEL
from tillwise.operators.ordering import with_running_sums, with_top_flag
from tillwise.operators.segments import ACTIVE, AT_RISK

CANDIDATE_THRESHOLDS = tuple(map(Decimal, ("0.3", "0.4", "0.5", "0.6")))


def _cumulative_counts_by_score(
    scored: DataFrame, score: str, by: Sequence[str]
) -> DataFrame:
    """Count positives and negatives at each distinct score, at or above that score (`running_`), and in total."""
    counts = (
        scored.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("positives"),
            F.count_if(F.col(LABEL) == 0).alias("negatives"),
        )
    )
    return with_running_sums(
        counts, [F.desc("threshold")], ["positives", "negatives"], by
    )


def _precision() -> Column:
    return fraction(
        "running_positives", F.col("running_positives") + F.col("running_negatives")
    )


def ranking_metrics(
    scored: DataFrame, score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC-AUC, counting tied pairs as half, and non-interpolated average precision."""
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )
    return (
        _cumulative_counts_by_score(scored, score, by)
        .groupBy(*by)
        .agg(
            F.coalesce(positives, F.lit(0)).alias("n_positive"),
            F.coalesce(negatives, F.lit(0)).alias("n_negative"),
            fraction(concordant_pairs, positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
            fraction(F.sum(F.col("positives") * _precision()), positives).alias(
                "average_precision"
            ),
        )
    )


def threshold_curve(scored: DataFrame, score: str = "score") -> DataFrame:
    """Return the ROC and precision-recall curve points with F1, flagging the top ten thresholds by F1."""
    tp = F.col("running_positives")
    fp = F.col("running_negatives")
    curve_df = _cumulative_counts_by_score(scored, score, ()).select(
        "threshold",
        tp.alias("true_positives"),
        fp.alias("false_positives"),
        _precision().alias("precision_value"),
        fraction(tp, "total_positives").alias("recall"),
        fraction(fp, "total_negatives").alias("false_positive_rate"),
        F.when(tp > 0, fraction(2 * tp, tp + fp + F.col("total_positives"))).alias(
            "f1"
        ),
    )
    flagged_df = with_top_flag(
        curve_df,
        [F.desc_nulls_last("f1"), F.desc("threshold")],
        10,
        "threshold",
        "is_best_ten",
    )
    return flagged_df.withColumn(
        "is_best_ten", F.col("is_best_ten") & F.col("f1").isNotNull()
    )


def classification_report(
    scored: DataFrame,
    score: str = "score",
    thresholds: Sequence[Decimal] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Report per-class counts, precision, recall and F1, macro and weighted averages, and accuracy per threshold."""
    is_positive = F.col(LABEL) == 1
    confusion_structs = [
        F.struct(
            decimal_constant(threshold).alias("threshold"),
            F.count_if(is_positive & (F.col(score) >= threshold)).alias("hits"),
            F.count_if(is_positive & (F.col(score) < threshold)).alias("misses"),
            F.count_if(~is_positive & (F.col(score) >= threshold)).alias(
                "false_alarms"
            ),
            F.count_if(~is_positive & (F.col(score) < threshold)).alias("all_clears"),
        )
        for threshold in thresholds
    ]
    confusion_df = scored.agg(F.array(*confusion_structs).alias("matrices")).select(
        F.inline("matrices")
    )

    tp, fn, fp, tn = map(F.col, ("hits", "misses", "false_alarms", "all_clears"))
    at_risk = _class_metrics(tp, fn, fp)
    active = _class_metrics(tn, fp, fn)
    rows = {
        AT_RISK: at_risk,
        ACTIVE: active,
        "macro avg": _weighted_average_metrics(at_risk, active, F.lit(1), F.lit(1)),
        "weighted avg": _weighted_average_metrics(
            at_risk, active, at_risk["support"], active["support"]
        ),
    }
    return confusion_df.select(
        "threshold",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(name).alias("report_row"), *alias_columns(row))
                    for name, row in rows.items()
                ]
            )
        ),
        _ratio_or_zero(tp + tn, at_risk["support"] + active["support"]).alias(
            "accuracy"
        ),
    )


def _ratio_or_zero(part: Column, total: Column) -> Column:
    return F.coalesce(fraction(part, total), F.lit(0.0))


def _class_metrics(tp: Column, fn: Column, fp: Column) -> dict[str, Column]:
    support, n_predicted = tp + fn, tp + fp
    return {
        "support": support,
        "n_predicted": n_predicted,
        "n_correct": tp,
        "precision_value": _ratio_or_zero(tp, n_predicted),
        "recall": _ratio_or_zero(tp, support),
        "f1": _ratio_or_zero(2 * tp, support + n_predicted),
    }


def _weighted_average_metrics(
    first: dict[str, Column],
    second: dict[str, Column],
    first_weight: Column,
    second_weight: Column,
) -> dict[str, Column]:
    counts = {
        name: first[name] + second[name]
        for name in ("support", "n_predicted", "n_correct")
    }
    return counts | {
        name: _ratio_or_zero(
            first[name] * first_weight + second[name] * second_weight,
            first_weight + second_weight,
        )
        for name in ("precision_value", "recall", "f1")
    }
