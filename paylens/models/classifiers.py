"""Payment classifiers: the fraud verdict and the chance of refusal.

Both are logistic regressions over the payment features with the payment
method one-hot encoded.  The fraud classifier trains on payments from older
landing files and scores newer ones, as it would in production, where the
verdict of a new payment is what is not yet known."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import schemas as S
from paylens import workspace
from paylens.models.features import NUMERIC_FEATURES, payment_features

TRAIN_BEFORE = dt.date(2026, 1, 1)

# The optimiser stops when a pass improves its objective by less than TOLERANCE
# (relative), at the latest after MAX_PASSES.
TOLERANCE = 1e-6
MAX_PASSES = 100


def _pipeline(label: str, numeric: list[str]) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="method", outputCol="method_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["method_ix"], outputCols=["method_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=numeric + ["method_vec"], outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=MAX_PASSES, tol=TOLERANCE, regParam=0.001),
        ]
    )


def _fit_and_score(pipeline: Pipeline, feats: DataFrame, train_where, label, score_where, columns) -> DataFrame:
    """Fit on the training rows and score the scoring rows of ``feats``.

    The features are persisted once (memory, spilling to disk), so the
    indexer, the scaler, every optimiser pass and the scoring pass read them
    without recomputing the feature joins.  The scores are written to a table
    in the shared checkpoint folder and read back; the persisted features are
    then released, and the result no longer depends on them."""
    spark = feats.sparkSession
    feats = feats.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = pipeline.fit(feats.where(train_where).withColumn("label", label))
        scored = model.transform(feats.where(score_where)).select(*columns)
        out_dir = workspace.fresh_folder(spark, "model-scores")
        scored.write.parquet(out_dir)
    finally:
        feats.unpersist()
    return spark.read.parquet(out_dir)


def fraud_verdict_classifier(orders: DataFrame, payments: DataFrame, train_before: dt.date = TRAIN_BEFORE) -> DataFrame:
    """Fraud probability for every payment landing on or after
    ``train_before``, from a model trained on labelled earlier payments.
    The verdict itself is never a feature."""
    feats = payment_features(orders, payments)
    return _fit_and_score(
        _pipeline("label", NUMERIC_FEATURES),
        feats,
        (F.col("file_day") < F.lit(train_before)) & F.col("fraud_label").isNotNull(),
        F.col("fraud_label").cast("double"),
        F.col("file_day") >= F.lit(train_before),
        [
            S.SOURCE_FILE,
            S.PAYMENT_ORDER_ID,
            S.PROCESSED_AT,
            vector_to_array("probability")[1].alias("fraud_probability"),
        ],
    )


REFUSAL_FEATURES = [c for c in NUMERIC_FEATURES if c not in ("status_refused", "status_unknown")] + ["verdict_fraud"]


def refusal_probability_model(
    orders: DataFrame, payments: DataFrame, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Chance that a payment attempt is refused, learned from attempts with a
    known outcome in earlier landing files and applied to every attempt of
    later files, with its actual outcome where known."""
    feats = payment_features(orders, payments).withColumn(
        "verdict_fraud", F.coalesce(F.col("fraud_label"), F.lit(False)).cast("double")
    )
    return _fit_and_score(
        _pipeline("label", REFUSAL_FEATURES),
        feats,
        (F.col("file_day") < F.lit(train_before)) & F.col("status").isNotNull(),
        (~F.col("status")).cast("double"),
        F.col("file_day") >= F.lit(train_before),
        [
            S.SOURCE_FILE,
            S.PAYMENT_ORDER_ID,
            S.PROCESSED_AT,
            "method",
            vector_to_array("probability")[1].alias("refusal_probability"),
            (~F.col("status")).alias("refused"),
        ],
    )
