"""Spark-native sentiment classification for labelled review text.

The library is a set of DataFrame-in, DataFrame-out building blocks:

* ``tonality.functions``  Column expressions: label parsing, tokenisers, stop words, n-grams.
* ``tonality.sources``    CSV readers for labelled exports and a gzip corpus writer.
* ``tonality.operators``  splits, TF-IDF features, Naive Bayes, logistic regression, metrics,
                          data-quality checks and approximate corpus statistics.
* ``tonality.plans``      end-to-end jobs over the review tables, one function per job.
* ``tonality.streaming``  Structured Streaming ingestion and scoring with exactly-once sinks.
"""

__version__ = "0.1.0"
