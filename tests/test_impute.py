from pyspark.sql import functions as F

from tidewater.plans import impute as imp
from tidewater.sources.tables import Warehouse


def test_held_out_accuracy_not_below_majority(spark, sf01):
    rows = imp.training_rows(Warehouse(spark, sf01).assessments)
    train, held = rows.randomSplit([0.8, 0.2], seed=11)
    model = imp.fit(train)
    scored = model.transform(held)
    accuracy = scored.select(F.avg((F.col("predicted_status") == F.col("label_code")).cast("double"))).first()[0]
    majority = held.groupBy("label_code").count().agg(F.max("count")).first()[0] / held.count()
    assert accuracy >= majority - 0.05


def test_every_missing_status_gets_a_valid_code(spark, odd):
    wh = Warehouse(spark, odd)
    out = imp.impute(wh.assessments)
    assert out.count() == wh.assessments.where(F.col("status").isNull()).count()
    assert out.where(~F.col("predicted_status").isin(imp.STATUS_CODES)).count() == 0
