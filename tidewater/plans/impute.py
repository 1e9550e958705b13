"""Predicting a status code for assessments that lack one.

A random forest (Spark ML, trained across the cluster) learns the status
code from bbmsy, ffmsy, tier and species group on assessments whose status is
one of the six valid codes (case ignored).  Missing measures become -1 with
an indicator, so rows that carry only one of the two measures still train
and predict.  Rows with a NULL status get a predicted code.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import Warehouse

STATUS_CODES = ["U", "F", "O", "U-F", "F-O", "U-F-O"]
FEATURES = ["bbmsy_v", "bbmsy_missing", "ffmsy_v", "ffmsy_missing", "tier_v", "group_v"]


def features(assessments: DataFrame) -> DataFrame:
    return assessments.select(
        "*",
        F.coalesce("bbmsy", F.lit(-1.0)).alias("bbmsy_v"), F.col("bbmsy").isNull().cast("double").alias("bbmsy_missing"),
        F.coalesce("ffmsy", F.lit(-1.0)).alias("ffmsy_v"), F.col("ffmsy").isNull().cast("double").alias("ffmsy_missing"),
        F.coalesce(F.col("tier").cast("double"), F.lit(0.0)).alias("tier_v"),
        F.coalesce(F.col("stock_group").cast("double"), F.lit(-1.0)).alias("group_v"),
        F.upper("status").alias("label_code"))


def training_rows(assessments: DataFrame) -> DataFrame:
    return features(assessments).where(F.col("label_code").isin(STATUS_CODES))


def fit(train: DataFrame, seed: int = 7, trees: int = 30, depth: int = 6):
    indexer = StringIndexer(inputCol="label_code", outputCol="label", handleInvalid="skip").fit(train)
    stages = [indexer,
              VectorAssembler(inputCols=FEATURES, outputCol="features"),
              RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed),
              IndexToString(inputCol="prediction", outputCol="predicted_status", labels=indexer.labels)]
    return Pipeline(stages=stages).fit(train)


def impute(assessments: DataFrame, seed: int = 7) -> DataFrame:
    """Assessments without a status, with a predicted status code."""
    model = fit(training_rows(assessments), seed)
    missing = features(assessments).where(F.col("status").isNull()).withColumn("label_code", F.lit("U"))
    scored = model.transform(missing)
    return scored.select("assessment_set", "area_id", "stock_id", "current_year", "tier", "stock_group",
                         "bbmsy", "ffmsy", "predicted_status")


def impute_missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted status codes for assessments that have none."""
    return impute(Warehouse(spark, data_dir).assessments)
