"""Mixing documents so that each domain makes up a target share of the training tokens.

A document may belong to several domains at once. A Naive Bayes classifier over hashed words, fitted
on labelled documents, gives every document a probability for each domain. Its rate, how often it
should be used, is then fitted by projected gradient steps so that the expected tokens of every
domain meet their target. Each step is one small aggregation over all documents, and only one
number per domain comes back.
"""

from __future__ import annotations

import logging
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import settle

logger = logging.getLogger(__name__)

BUCKETS = 1 << 15
# The words of a text depend on each other: their evidence counts as that of this many at most.
EVIDENCE_WORDS = 3
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TOLERANCE, MAX_STEPS = 1e-4, 60
# How much a mixture with a least rate exceeds the smallest size that could meet the targets. At that
# size, documents between two domains leave no rates that do.
ROOM = 1.01
# How often a document is used at most: beyond some repeats, a model learns little from more.
MOST = 16.0


def _buckets(df: DataFrame, text_col: str, *keep: str) -> DataFrame:
    word = F.explode(F.array_remove(F.split(F.lower(text_col), GAP), "")).alias("_word")
    return df.select(*keep, word).select(
        *keep, F.pmod(F.xxhash64("_word"), F.lit(BUCKETS)).alias("_bucket"))


def fit_domains(labelled: DataFrame, domains: list[str], domain_col: str,
                text_col: str = "text") -> tuple[DataFrame, list[float]]:
    """Log likelihoods per word bucket (``_ll0``, ``_ll1``, ...), and the domains' log priors.

    Rows with another or no domain are left out. All likelihoods are equal without such rows.
    """
    rows = labelled.where(F.col(domain_col).isin(domains)).withColumnRenamed(domain_col, "_domain")
    counts = rows.groupBy("_domain").count().collect()      # one row per domain
    prior = {r["_domain"]: r["count"] + 1 for r in counts}
    prior = [log(prior.get(d, 1) / (sum(prior.values()) or 1)) for d in domains]
    per_bucket = settle(
        _buckets(rows, text_col, "_domain").groupBy("_bucket", "_domain").count()
        .groupBy("_bucket").agg(*[F.sum(F.when(F.col("_domain") == d, F.col("count")).otherwise(0))
                                  .alias(f"_n{k}") for k, d in enumerate(domains)]))
    totals = per_bucket.agg(*[F.sum(f"_n{k}") for k in range(len(domains))]).first()
    smooth = lambda k: F.log((F.coalesce(f"_n{k}", F.lit(0)) + 0.1)
                             / ((totals[k] or 0) + 0.1 * BUCKETS)).alias(f"_ll{k}")
    buckets = labelled.sparkSession.range(BUCKETS).withColumnRenamed("id", "_bucket")
    return settle(buckets.join(per_bucket, "_bucket", "left")
                  .select("_bucket", *map(smooth, range(len(domains))))), prior


def domain_posteriors(docs: DataFrame, model: tuple[DataFrame, list[float]],
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per distinct id: ``n_words`` and ``posterior``, an array in the order of the domains.

    Texts without words (null, empty) get the priors. Rows with equal ids count as one text.
    """
    table, prior = model
    sums = [F.sum(f"_ll{k}").alias(f"_ll{k}") for k in range(len(prior))]
    scored = (_buckets(docs, text_col, id_col).join(F.broadcast(table), "_bucket")
              .groupBy(id_col).agg(F.count("*").alias("n_words"), *sums))
    n = F.coalesce("n_words", F.lit(0))
    weight = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(n, F.lit(1)))
    logit = [F.coalesce(F.col(f"_ll{k}") * weight, F.lit(0.0)) + p for k, p in enumerate(prior)]
    best = F.greatest(*logit) if len(logit) > 1 else logit[0]
    raised = F.transform(F.array(*logit), lambda x: F.exp(x - F.col("_best")))
    return (docs.select(id_col).distinct().join(scored, id_col, "left")
            .withColumn("_best", best).withColumn("_raised", raised)
            .select(id_col, n.alias("n_words"), F.transform("_raised", lambda x: x / F.aggregate(
                "_raised", F.lit(0.0), lambda a, b: a + b)).alias("posterior")))


def _rate(steps: list[list[float]], least: float, most: float) -> Column:
    """The rate after all gradient steps so far, each projected onto ``least`` to ``most``."""
    if not steps:
        return F.lit(max(1.0, least))
    terms = lambda step: reduce(add, [F.get("posterior", F.lit(k)) * F.get(step, F.lit(k))
                                      for k in range(len(steps[0]))])
    history = F.array(*[F.array(*map(F.lit, step)) for step in steps])
    return F.aggregate(history, F.lit(max(1.0, least)),
                       lambda rate, step: F.least(F.lit(float(most)), F.greatest(
                           F.lit(float(least)), rate - terms(step))))


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0,
              most: float = MOST) -> DataFrame:
    """Add ``rate`` to the settled result of ``domain_posteriors``.

    Minimises the squared errors of the domains' expected tokens, relative to their present size,
    over rates from ``least`` to ``most``. The mixture is as large as the input, or just large
    enough (see ``ROOM``) that ``least`` doesn't stand against the targets. Domains without expected
    tokens are left out. Targets that the limits keep out of reach are missed by as little as
    MAX_STEPS steps allow, and logged; ``domain_shares`` lists them all.
    """
    words = lambda k, rate: F.sum(F.col("n_words") * F.get("posterior", F.lit(k)) * rate)
    expected = lambda rate: [x or 0.0 for x in members.agg(
        *[words(k, rate) for k in range(len(targets))]).first()]
    now = expected(F.lit(1.0))
    goal = [t if n > 0 else 0.0 for t, n in zip(targets, now, strict=True)]
    size = sum(now) / (sum(goal) or 1)
    if least:
        size = max([size, *(ROOM * least * n / g for n, g in zip(now, goal, strict=True) if g)])
    steps: list[list[float]] = []
    got = expected(_rate(steps, least, most)) if least > 1 else now
    while len(steps) < MAX_STEPS:
        error = [(x - g * size) / n if n else 0.0 for x, g, n in zip(got, goal, now, strict=True)]
        if max(map(abs, error), default=0) < TOLERANCE:
            break
        steps.append(error)
        got = expected(_rate(steps, least, most))
    else:
        logger.warning("expected tokens per domain are %s, targets are %s",
                       [round(x) for x in got], [round(g * size) for g in goal])
    return members.withColumn("rate", _rate(steps, least, most))


def domain_shares(mixed: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``domain``, ``target`` and ``share``: what each domain has of the mixture's expected tokens."""
    tokens = [F.sum(F.col("n_words") * F.col("rate") * F.get("posterior", F.lit(k)))
              for k in range(len(targets))]
    shares = F.array(*[F.try_divide(t, reduce(add, tokens)) for t in tokens])
    names, goals = (F.array(*map(F.lit, x)) for x in (targets, targets.values()))
    return mixed.agg(shares.alias("share")).select(F.inline(F.arrays_zip(
        names.alias("domain"), goals.alias("target"), "share")))


def mix_documents(docs: DataFrame, labelled: DataFrame, domain_col: str, targets: dict[str, float],
                  least: float = 0.0, most: float = MOST, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Per distinct id: ``n_words``, ``posterior``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down by a fixed hash of the id, so that copies add up to
    the rates. With ``least`` 1 or more, every document is used at least once; none is used more
    than ``most`` times.
    """
    model = fit_domains(labelled, list(targets), domain_col, text_col)
    members = settle(domain_posteriors(docs, model, id_col, text_col))
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col(id_col)), F.lit(1 << 20)) / (1 << 20)
    return (fit_rates(members, list(targets.values()), least, most)
            .withColumn("copies", F.floor(F.col("rate") + chance).cast("int")))
