"""Cross-validated settings of the hashed logistic regression, and the model kept for later scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame

from tonality.operators.linear import hashed_logreg_pipeline


def tune_hashed_logreg(train: DataFrame, settings: Sequence[tuple[int, float]], folds: int,
                       at_once: int = 4) -> CrossValidatorModel:
    """Fit each setting (buckets, regularisation) on all folds but one, and the best one on all
    rows.

    ``train``: ``tokens`` (no nulls), ``label`` (0.0 or 1.0) and ``fold`` from 0. Settings are
    judged by their mean accuracy on the folds left out; of equally good ones the first wins.
    ``avgMetrics`` lists the accuracies.

    Hashing learns nothing, so it comes before the folds. These are cached with the hashed counts, which
    all fits on a fold then share.
    """
    hashing, idf, model = hashed_logreg_pipeline().getStages()
    hashed = train
    for buckets in sorted({buckets for buckets, _ in settings}):
        hashed = hashing.copy({hashing.numFeatures: buckets, hashing.outputCol: f"counts_{buckets}"}).transform(hashed)
    grid = [{idf.inputCol: f"counts_{buckets}", model.regParam: strength} for buckets, strength in settings]
    tuned = CrossValidator(
        estimator=Pipeline(stages=[idf, model]), estimatorParamMaps=grid, numFolds=folds, foldCol="fold",
        parallelism=at_once, evaluator=MulticlassClassificationEvaluator(metricName="accuracy")
    ).fit(hashed.drop(hashing.getInputCol()))
    buckets, _ = settings[max(range(len(settings)), key=tuned.avgMetrics.__getitem__)]
    weights, classifier = tuned.bestModel.stages
    tuned.bestModel = PipelineModel([hashing.copy({hashing.numFeatures: buckets}),
                                     weights.setInputCol(hashing.getOutputCol()), classifier])
    return tuned
