import pytest
from pyspark.sql import functions as F

from cardsentry.functions import metrics as m


def report(spark, tp, fp, fn, tn):
    df = spark.createDataFrame([(tp, fp, fn, tn)], "tp long, fp long, fn long, tn long")
    cols = m.metric_columns(zero_on_undefined=True)
    return df.select(*[v.alias(k) for k, v in cols.items()]).first()


def test_report_follows_the_counts(spark):
    tp, fp, fn, tn = 7, 3, 14, 176
    r = report(spark, tp, fp, fn, tn)
    assert (r.precision, r.recall) == (round(tp / (tp + fp), 4), round(tp / (tp + fn), 4))
    assert r.f1 == round(2 * tp / (2 * tp + fp + fn), 4)
    assert (r.accuracy, r.specificity) == (round((tp + tn) / 200, 4), round(tn / (tn + fp), 4))


def test_report_of_a_model_that_flags_nothing(spark):
    r = report(spark, 0, 0, 9, 91)
    assert (r.precision, r.recall, r.f1, r.accuracy, r.specificity) == (0, 0, 0, 0.91, 1)


def test_null_on_zero_denominator(spark):
    df = spark.createDataFrame([(0, 0, 0, 5)], "tp long, fp long, fn long, tn long")
    r = df.select(*[v.alias(k) for k, v in m.metric_columns().items()]).first()
    assert r.precision is None and r.recall is None and r.f1 is None
    assert r.specificity == 1.0


@pytest.mark.parametrize("label,pred,cell", [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn"),
                                             (2, 1, None), (None, 1, None), (1, None, None)])
def test_confusion_cells(spark, label, pred, cell):
    df = spark.createDataFrame([(label, pred)], "y int, p int")
    r = df.agg(*m.confusion_counts(F.col("y"), F.col("p"))).first().asDict()
    assert r == {c: int(c == cell) for c in ("tp", "fp", "fn", "tn")}
