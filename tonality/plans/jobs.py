"""End-to-end sentiment jobs: the hashed logistic regression job, the word TF-IDF classifier,
the 1-2-gram Naive Bayes job with its accuracy gate, and model comparisons on one shared split."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonality.functions import text as T
from tonality.functions.labels import has_text, label_floor, label_rescale
from tonality.operators import bayes, linear, metrics
from tonality.operators.classifier import TextClassifier, TfidfVectorizer
from tonality.operators.split import exact_split, random_split
from tonality.plans.inputs import (
    binary_floor_rows_with_text,
    documents,
    floor_rows_with_text,
    rescaled_binary_rows,
    reviews,
    stop_words,
)


class AccuracyGateError(AssertionError):
    """Raised when a job's test accuracy is not above its required floor."""


def _shared_split(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    return exact_split(rows, fraction, seed).persist(StorageLevel.MEMORY_AND_DISK)


def _test_predictions(test_rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per test row (repeats included): ``label, prediction`` from per-id predictions."""
    return test_rows.select("review_id", "label").join(
        predictions.select("review_id", "prediction"), "review_id")


# ----------------------------------------------------------------------------------------------
# Hashed TF-IDF logistic regression
# ----------------------------------------------------------------------------------------------

def hashed_logreg_job(labelled: DataFrame, stop_word_list: list[str], fraction: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """Rescale labels, drop missing, reject non-binary labels, split, fit on train, test accuracy.

    ``labelled`` has ``review_id, text, sentiment`` (for example from ``read_labelled_csv``).
    Returns one row: ``n_rows, n_dropped, n_rejected, n_usable, n_train, n_test, accuracy``.
    """
    rows = labelled.select("review_id", "text", "sentiment",
                           label_rescale("sentiment").alias("label"))
    kept = rows.dropna(subset=["text", "label"])
    usable = kept.where(F.col("label").isin(0.0, 1.0))
    split = random_split(usable, fraction, seed, cols=["review_id", "text", "sentiment"]).select(
        "split", "label", T.remove_stop_words(T.tokenize_whitespace("text"), stop_word_list)
        .alias("tokens")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    counts = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("text").isNull() | F.col("label").isNull()).cast("long")).alias("n_dropped"),
        F.sum((F.col("text").isNotNull() & F.col("label").isNotNull()
               & ~F.col("label").isin(0.0, 1.0)).cast("long")).alias("n_rejected"),
    ).first()
    sizes = {r["split"]: int(r["n"]) for r in split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    model = linear.fit_hashed_logreg(split.where(F.col("split") == "train"))
    scored = linear.apply_hashed_logreg(model, split.where(F.col("split") == "test"))
    acc = metrics.accuracy(scored, "label", "prediction").first()["accuracy"]
    split.unpersist()
    n_rows, n_dropped, n_rejected = (int(counts[k] or 0) for k in
                                     ("n_rows", "n_dropped", "n_rejected"))
    spark = labelled.sparkSession
    return spark.createDataFrame(
        [(n_rows, n_dropped, n_rejected, n_rows - n_dropped - n_rejected,
          sizes.get("train", 0), sizes.get("test", 0), float(acc))],
        "n_rows long, n_dropped long, n_rejected long, n_usable long, n_train long, "
        "n_test long, accuracy double")


def threshold_sweep(spark: SparkSession, root: str, fraction: float = 0.2,
                    seed: int = 42) -> DataFrame:
    """Confusion counts, precision and recall of the hashed logistic regression on test reviews,
    at probability thresholds 0.1 to 0.9. A review is predicted positive above the threshold."""
    usable = rescaled_binary_rows(reviews(spark, root))
    split = random_split(usable, fraction, seed, cols=["review_id", "text"]).select(
        "split", "label", T.remove_stop_words(T.tokenize_whitespace("text"), stop_words(spark, root))
        .alias("tokens")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    model = linear.fit_hashed_logreg(split.where(F.col("split") == "train"))
    scored = linear.apply_hashed_logreg(model, split.where(F.col("split") == "test"))
    # Thresholds passed by each row, counted per label: at most twenty rows.
    tenths = range(1, 10)
    passed = sum((F.col("probability") > k / 10).cast("int") for k in tenths)
    counts = scored.groupBy("label", passed.alias("passed")).count().collect()
    split.unpersist()
    rows = []
    for k in tenths:
        tp, fp, fn, tn = (sum(r["count"] for r in counts if r["label"] == label
                              and (r["passed"] >= k) == above)
                          for above, label in ((True, 1), (True, 0), (False, 1), (False, 0)))
        rows.append((k / 10, tp, fp, fn, tn, tp / (tp + fp) if tp + fp else 0.0,
                     tp / (tp + fn) if tp + fn else 0.0))
    return spark.createDataFrame(rows, "threshold double, tp long, fp long, fn long, tn long, "
                                       "precision double, recall double")


# ----------------------------------------------------------------------------------------------
# Word TF-IDF classifier
# ----------------------------------------------------------------------------------------------

def classifier_job(rows: DataFrame, vectorizer=None, fraction: float = 0.2,
                   seed: int = 42) -> DataFrame:
    """Exact seeded split, fit the classifier on train, predict test with frozen features.

    ``rows``: ``review_id, text, label`` (0 or 1), repeats included. One row: ``n_train, n_test,
    accuracy, precision, recall, f1_score``.
    """
    split = _shared_split(rows, fraction, seed)
    train = documents(split.where(F.col("split") == "train"))
    test_rows = split.where(F.col("split") == "test")
    test_docs = documents(test_rows)
    model = TextClassifier(vectorizer).fit(train, "review_id", "text", "label", copies="copies")
    predicted = _test_predictions(test_rows, model.predict(test_docs)).persist()
    figures = model.evaluate(predicted).first()
    n_train = split.where(F.col("split") == "train").count()
    n_test = predicted.count()
    predicted.unpersist()
    model.unpersist()
    split.unpersist()
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(n_train, n_test, figures["accuracy"], figures["precision"], figures["recall"],
          figures["f1_score"])],
        "n_train long, n_test long, accuracy double, precision double, recall double, "
        "f1_score double")


def text_classifier_logreg(spark: SparkSession, root: str) -> DataFrame:
    """Word TF-IDF and exact L2 logistic regression on an exact 80/20 split of usable reviews."""
    return classifier_job(binary_floor_rows_with_text(reviews(spark, root)))


def text_classifier_custom_vectorizer(spark: SparkSession, root: str) -> DataFrame:
    """The same classifier with a caller-supplied vectoriser: stop-filtered 1-2-gram TF-IDF."""
    words = stop_words(spark, root)
    vectorizer = TfidfVectorizer(
        terms=lambda text: T.ngram_terms(T.remove_stop_words(T.tokenize_words(text), words)))
    return classifier_job(binary_floor_rows_with_text(reviews(spark, root)), vectorizer)


# ----------------------------------------------------------------------------------------------
# 1-2-gram Naive Bayes
# ----------------------------------------------------------------------------------------------

def _ngram_terms(words: list[str]):
    return T.ngram_terms(T.remove_stop_words(T.tokenize_words("text"), words))


def _fit_score_bayes(train: DataFrame, test_rows: DataFrame,
                     words: list[str]) -> tuple[DataFrame, bayes.NaiveBayesModel]:
    """Test predictions (lazy, reading the model's cached table) and the model to release."""
    terms = _ngram_terms(words)
    model = bayes.fit_naive_bayes(documents(train), "review_id", "label", terms, copies="copies")
    scored = model.score(documents(test_rows), "review_id", terms)
    return _test_predictions(test_rows, scored), model


def ngram_naive_bayes_job(labelled: DataFrame, stop_word_list: list[str], fraction: float = 0.2,
                          seed: int = 42, min_accuracy: float = 0.5) -> DataFrame:
    """Floor labels, drop missing, exact split, 1-2-gram TF-IDF Naive Bayes, report and gate.

    ``labelled``: ``review_id, text, sentiment`` with NA markers already null (as
    ``read_quoted_csv`` returns them). Returns the classification report of the test rows with
    ``passed``; raises ``AccuracyGateError`` unless accuracy > ``min_accuracy``.
    """
    rows = (
        labelled.select("review_id", "text", label_floor("sentiment").alias("label"))
        .dropna(subset=["text", "label"])
    )
    split = _shared_split(rows, fraction, seed)
    predicted, model = _fit_score_bayes(split.where(F.col("split") == "train"),
                                        split.where(F.col("split") == "test"), stop_word_list)
    report = metrics.classification_report(predicted)
    rows = report.collect()   # one row per class plus three summary rows
    model.unpersist()
    split.unpersist()
    accuracy = next((float(r["f1"]) for r in rows if r["row"] == "accuracy"), 0.0)
    if not accuracy > min_accuracy:
        raise AccuracyGateError(f"test accuracy {accuracy:.4f} is not above {min_accuracy}")
    return labelled.sparkSession.createDataFrame(
        [(*r, True) for r in rows],
        "row string, precision double, recall double, f1 double, support long, passed boolean")


def negation_ablation(spark: SparkSession, root: str, fraction: float = 0.2,
                      seed: int = 42) -> DataFrame:
    """1-2-gram Naive Bayes with negation words removed versus kept, on one shared split."""
    rows = floor_rows_with_text(reviews(spark, root))
    split = _shared_split(rows, fraction, seed)
    train = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    n_train, n_test = train.count(), test_rows.count()
    out, models = [], []
    for variant, keep in (("remove_negations", False), ("keep_negations", True)):
        words = stop_words(spark, root, keep_negations=keep)
        predicted, model = _fit_score_bayes(train, test_rows, words)
        models.append(model)
        hit = (F.col("label") == F.col("prediction")).cast("double")
        out.append(predicted.agg(
            F.lit(variant).alias("variant"),
            F.lit(n_train).cast("long").alias("n_train"),
            F.lit(n_test).cast("long").alias("n_test"),
            F.coalesce(F.avg(hit), F.lit(0.0)).alias("accuracy"),
            F.coalesce(F.avg(F.when(F.col("label") == 0, hit)), F.lit(0.0)).alias("recall_0"),
            F.coalesce(F.avg(F.when(F.col("label") == 1, hit)), F.lit(0.0)).alias("recall_1"),
        ))
    result = out[0].unionByName(out[1]).persist()
    result.count()
    for model in models:
        model.unpersist()
    split.unpersist()
    return result


# ----------------------------------------------------------------------------------------------
# Model comparison
# ----------------------------------------------------------------------------------------------

def _summary(model_name: str, predicted: DataFrame) -> tuple:
    """One result tuple; the metrics come from the (at most 2 x 2) confusion counts."""
    predicted = predicted.persist()
    figures = metrics.evaluate_binary(predicted).first()
    macro = metrics.macro_f1(predicted).first()["macro_f1"]
    n_test = predicted.count()
    predicted.unpersist()
    return (model_name, n_test, figures["accuracy"], figures["precision"], figures["recall"],
            figures["f1_score"], float(macro))


def model_comparison(spark: SparkSession, root: str, fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Hashed logistic regression, word TF-IDF logistic regression and 1-2-gram Naive Bayes,
    trained on the same train rows and evaluated on the same test rows."""
    words = stop_words(spark, root)
    rows = reviews(spark, root).select(
        "review_id", "text", label_floor("sentiment").alias("label")
    ).where(has_text("text") & F.col("label").isin(0, 1))
    split = _shared_split(rows, fraction, seed)
    train = split.where(F.col("split") == "train")
    test_rows = split.where(F.col("split") == "test")
    test_docs = documents(test_rows)

    hashed_train = train.select(
        T.remove_stop_words(T.tokenize_whitespace("text"), words).alias("tokens"),
        F.col("label").cast("double").alias("label"))
    hashed = linear.fit_hashed_logreg(hashed_train)
    hashed_scored = linear.apply_hashed_logreg(hashed, test_docs.select(
        "review_id", T.remove_stop_words(T.tokenize_whitespace("text"), words).alias("tokens")))
    hashed_pred = _test_predictions(
        test_rows, hashed_scored.withColumn("prediction", F.col("prediction").cast("int")))

    clf = TextClassifier().fit(documents(train), "review_id", "text", "label", copies="copies")
    word_pred = _test_predictions(test_rows, clf.predict(test_docs))

    bayes_pred, bayes_model = _fit_score_bayes(train, test_rows, words)

    rows_out = [_summary("hashed_logreg", hashed_pred), _summary("tfidf_logreg", word_pred),
                _summary("ngram_naive_bayes", bayes_pred)]
    clf.unpersist()
    bayes_model.unpersist()
    split.unpersist()
    return spark.createDataFrame(
        rows_out, "model string, n_test long, accuracy double, precision double, recall double, "
        "f1_score double, macro_f1 double")
