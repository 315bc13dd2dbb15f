"""Classification metric expressions over confusion counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den.cast("double")))


def harmonic_mean(a: Column, b: Column) -> Column:
    """2ab / (a + b); NULL when either is NULL or the sum is 0."""
    return ratio(F.lit(2.0) * a * b, a + b)


def round4(x: Column) -> Column:
    return F.round(x, 4)


def zero_if_null(x: Column) -> Column:
    return F.coalesce(x, F.lit(0.0))


def grade(x: Column) -> Column:
    """high above 0.8, moderate above 0.5, else low."""
    return (F.when(x > 0.8, F.lit("high")).when(x > 0.5, F.lit("moderate"))
            .otherwise(F.lit("low")))


def confusion_counts(label: Column, predicted: Column) -> list[Column]:
    """tp, fp, fn, tn as aggregate columns.  Rows whose label is not 0 or 1,
    or whose prediction is NULL, fall in no cell."""
    pos, neg = label == 1, label == 0
    yes, no = predicted == 1, predicted == 0
    return [F.count_if(pos & yes).alias("tp"), F.count_if(neg & yes).alias("fp"),
            F.count_if(pos & no).alias("fn"), F.count_if(neg & no).alias("tn")]


def metric_columns(zero_on_undefined: bool = False,
                   names: tuple[str, ...] = ("precision", "recall", "f1", "accuracy",
                                             "specificity")) -> dict[str, Column]:
    """Rounded metrics from columns tp, fp, fn, tn; NULL (or 0) where a
    denominator is 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    values = {
        "precision": precision,
        "recall": recall,
        "f1": harmonic_mean(precision, recall),
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "specificity": ratio(tn, tn + fp),
    }
    out = {}
    for name in names:
        v = round4(values[name])
        out[name] = zero_if_null(v) if zero_on_undefined else v
    return out
