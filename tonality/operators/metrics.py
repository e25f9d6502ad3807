"""Classification metrics from one ``groupBy(label, prediction).count()``.

Every metric is computed from the confusion counts, a table with at most K x K rows, with
DataFrame expressions; nothing is collected. Binary metrics use class 1 as the positive class and
give 0 when a denominator is 0. The report covers the union of true and predicted labels and
weights its summary row by true support. (MLlib's evaluator differs: its ``f1`` is weighted F1 and
its default metric label is 0.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """``(label, prediction, n)`` for each pair that occurs."""
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def _binary_sums(df: DataFrame, label: str, prediction: str) -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    invalid = ~y.isin(0, 1) | ~p.isin(0, 1) | y.isNull() | p.isNull()
    guard = F.when(invalid, F.raise_error(F.lit(
        "binary metrics need labels and predictions in {0, 1}")))

    def count_if(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("long")

    # The guard is folded into tp (it counts no rows) so that column pruning cannot drop it.
    return df.select(y.alias("y"), p.alias("p"), guard.alias("_g")).agg(
        (count_if((F.col("y") == 1) & (F.col("p") == 1)) + F.count(F.col("_g"))).alias("tp"),
        count_if((F.col("y") == 0) & (F.col("p") == 1)).alias("fp"),
        count_if((F.col("y") == 1) & (F.col("p") == 0)).alias("fn"),
        count_if((F.col("y") == 0) & (F.col("p") == 0)).alias("tn"),
    )


def binary_confusion(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """The four cells of the binary confusion matrix, empty cells included as ``n = 0``."""
    sums = _binary_sums(df, label, prediction)
    cells = F.array(
        F.struct(F.lit(0).alias("label"), F.lit(0).alias("prediction"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("label"), F.lit(1).alias("prediction"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(0).alias("prediction"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("label"), F.lit(1).alias("prediction"), F.col("tp").alias("n")),
    )
    return sums.select(F.inline(cells))


def evaluate_binary(df: DataFrame, label: str = "label",
                    prediction: str = "prediction") -> DataFrame:
    """One row: accuracy and class-1 precision, recall and F1. Other labels raise an error."""
    s = _binary_sums(df, label, prediction)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return s.select(
        _ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows whose prediction equals the label (0 for no rows); any labels."""
    hit = F.when(F.col(label) == F.col(prediction), F.lit(1)).otherwise(F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("_n"), F.sum(hit).alias("_hit")).select(
        _ratio(F.coalesce(F.col("_hit"), F.lit(0)), F.col("_n")).alias("accuracy"))


def per_class(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(class, tp, support, predicted, precision, recall, f1)`` for each label or prediction."""
    counts = confusion_counts(df, label, prediction)
    sides = F.array(
        F.struct(F.col("label").alias("k"), F.col("n").alias("support"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("n"))
                 .otherwise(F.lit(0)).cast("long").alias("tp")),
        F.struct(F.col("prediction").alias("k"), F.lit(0).cast("long").alias("support"),
                 F.col("n").alias("predicted"), F.lit(0).cast("long").alias("tp")),
    )
    per = counts.select(F.inline(sides)).groupBy("k").agg(
        F.sum("tp").alias("tp"), F.sum("support").alias("support"),
        F.sum("predicted").alias("predicted"))
    tp, sup, pred = F.col("tp"), F.col("support"), F.col("predicted")
    return per.select(
        F.col("k").alias("class"), "tp", "support", "predicted",
        _ratio(tp, pred).alias("precision"),
        _ratio(tp, sup).alias("recall"),
        _ratio(2 * tp, sup + pred).alias("f1"),
    )


def macro_f1(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: unweighted mean of per-class F1 over the classes that occur."""
    return per_class(df, label, prediction).agg(
        F.coalesce(F.avg("f1"), F.lit(0.0)).alias("macro_f1"))


def classification_report(df: DataFrame, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Rows per class ('0', '1', ...), then 'accuracy', 'macro avg' and 'weighted avg'.

    Columns ``row, precision, recall, f1, support``; the accuracy row has null precision and recall
    and ``f1`` = accuracy; summary supports are the number of rows.
    """
    classes = per_class(df, label, prediction)
    total = F.sum("support")
    summary = classes.agg(
        total.alias("_n"),
        F.sum("tp").alias("_tp"),
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    n = F.col("_n")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("row"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"),
                 _ratio(F.col("_tp"), n).alias("f1"), n.alias("support"), F.lit(1).alias("_o")),
        F.struct(F.lit("macro avg").alias("row"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1"), n.alias("support"),
                 F.lit(2).alias("_o")),
        F.struct(F.lit("weighted avg").alias("row"), _ratio(F.col("_wp"), n).alias("precision"),
                 _ratio(F.col("_wr"), n).alias("recall"), _ratio(F.col("_wf"), n).alias("f1"),
                 n.alias("support"), F.lit(3).alias("_o")),
    )
    summary_rows = summary.where(F.col("_n").isNotNull()).select(F.inline(rows))
    class_rows = classes.select(
        F.col("class").cast("string").alias("row"), "precision", "recall", "f1",
        F.col("support").cast("long").alias("support"), F.lit(0).alias("_o"),
        F.col("class").alias("_k"))
    return (
        class_rows.unionByName(summary_rows.withColumn("_k", F.lit(None).cast(
            class_rows.schema["_k"].dataType)))
        .orderBy("_o", "_k").drop("_o", "_k")
    )


def majority_class(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n_rows, majority_label, n_majority, share``; a tie goes to the smaller label."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(
        F.sum("n").alias("n_rows"),
        F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias("majority_label"),
        F.max("n").alias("n_majority"),
    ).select(
        F.col("n_rows").cast("long"), "majority_label", F.col("n_majority").cast("long"),
        _ratio(F.col("n_majority"), F.col("n_rows")).alias("share"),
    )
