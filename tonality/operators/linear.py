"""Logistic regression with MLlib on hashed TF-IDF features.

``HashingTF -> IDF -> LogisticRegression(maxIter=20, regParam=0.01)`` with standardisation: mean
log-loss plus ``0.01 / 2 * sum((s_j w_j)^2)`` and a free intercept. It may stop before converging, so
its coefficients depend on the solver. ``exact_logreg`` has a model that is solved to its optimum.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.operators.features import NUM_BUCKETS


def hashed_logreg_pipeline(tokens: str = "tokens", label: str = "label",
                           num_buckets: int = NUM_BUCKETS, max_iter: int = 20,
                           reg_param: float = 0.01) -> Pipeline:
    """HashingTF -> IDF -> LogisticRegression over an array-of-tokens column."""
    return Pipeline(stages=[
        HashingTF(inputCol=tokens, outputCol="raw_features", numFeatures=num_buckets),
        IDF(inputCol="raw_features", outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=reg_param, featuresCol="features",
                           labelCol=label, standardization=True),
    ])


def fit_hashed_logreg(train: DataFrame, tokens: str = "tokens", label: str = "label",
                      num_buckets: int = NUM_BUCKETS, max_iter: int = 20,
                      reg_param: float = 0.01) -> PipelineModel:
    """Fit the hashed pipeline; labels must be 0.0 or 1.0 (others raise an error)."""
    bad = F.col(label).isNull() | ~F.col(label).isin(0.0, 1.0)
    guarded = train.select(
        F.coalesce(F.col(tokens), F.array().cast("array<string>")).alias(tokens),
        F.when(bad, F.raise_error(F.lit("labels must be 0.0 or 1.0"))).otherwise(
            F.col(label).cast("double")).alias(label),
    ).persist(StorageLevel.MEMORY_AND_DISK)      # the stages read it once each
    model = hashed_logreg_pipeline(tokens, label, num_buckets, max_iter, reg_param).fit(guarded)
    guarded.unpersist()
    return model


def hashed_logreg_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(bucket, coefficient)``: one row per bucket and a null-bucket row for the intercept.

    The coefficient vector has one entry per bucket, a fixed bound set by ``numFeatures``.
    """
    lr = model.stages[-1]
    rows = [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray().tolist())]
    rows.append((None, float(lr.intercept)))
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def apply_hashed_logreg(model: PipelineModel, docs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Score rows: adds ``probability`` (class 1) and ``prediction``; null tokens mean no tokens."""
    prepared = docs.withColumn(tokens, F.coalesce(F.col(tokens), F.array().cast("array<string>")))
    scored = model.transform(prepared)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "raw_features", "features", "rawPrediction")
