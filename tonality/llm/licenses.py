"""License notices in text: exact phrases, and blocks that hold most of a known notice's words.

The second part is an exact set-similarity join of text blocks with notice templates. Blocks are
lines, and stretches of about a notice's length wherever lines break, as notices are often wrapped.
Tokens are ordered from rare to frequent over the whole corpus. A block can only hold the needed
share of a template if it has one of the template's few rarest tokens (its prefix), so only those
blocks are joined; length and position bounds drop more before the overlap is counted exactly.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonality.llm.common import rows_with_ids, settle

# ASCII letters and digits, and everything beyond ASCII; a gap is any run of the rest.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Notices as projects print them: a label and the wording.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
]
CONTAINMENT = 0.9


def _pattern(phrase: str) -> str:
    return GAP.join(phrase.split())


def _bounded(pattern: str) -> str:
    word = WORD.rstrip("+")
    return f"(?i)(?<!{word})(?:{pattern})(?!{word})"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, GAP), "")


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def read_documents(df: DataFrame, tokens: list[str], id_col: str = "doc_id",
                   text_col: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """One pass over the texts: where phrases stand, and which of ``tokens`` each text has.

    Phrases stand where their words do consecutively; positions count words from 0. Columns: id,
    ``n_words``, ``n_base`` (all places), ``first_word`` and ``last_word`` (null without a place),
    ``base`` (labels, an array) and ``tokens`` (an array). Null texts have no words.
    """
    either = _bounded("|".join(map(_pattern, phrases.values())))
    count = lambda part: F.size(_words(part)).cast("long")
    # A phrase needs its longest word, which is much cheaper to look for.
    needed = {max(p.split(), key=lambda w: (len(w), w)) for p in phrases.values()}
    text, lowered, some = F.col("_text"), F.lower("_text"), F.col("_some")
    possible = lowered.contains(needed.pop())
    for word in needed:
        possible |= lowered.contains(word)
    labels = [F.when(text.rlike(_bounded(_pattern(p))), F.lit(label))
              for label, p in phrases.items()]
    return (
        df.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text"))
        .select(id_col, "_text", _words(lowered).alias("_words"),
                (possible & text.rlike(either)).alias("_some"))
        .select(id_col, F.size("_words").cast("long").alias("n_words"),
                F.when(some, F.regexp_count("_text", F.lit(either))).otherwise(0).cast("long")
                .alias("n_base"),
                F.when(some, count(F.regexp_extract("_text", "(?s)^(.*?)" + either, 1)))
                .alias("first_word"),
                F.when(some, count(F.regexp_extract("_text", "(?s)^(.*)" + either, 1)))
                .alias("last_word"),
                F.when(some, F.array_compact(F.array(*labels))).otherwise(_strings([]))
                .alias("base"),
                F.array_intersect("_words", _strings(tokens)).alias("tokens")))


def notice_blocks(df: DataFrame, read: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  containment: float = CONTAINMENT, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Every line or stretch that holds at least ``containment`` of a template's distinct words.

    A stretch is a run of consecutive words over any line breaks. It has the template's length
    divided by ``containment``, which leaves room for comment marks that are words.

    ``read`` is the settled result of ``read_documents`` with ``template_tokens(templates)``.
    Columns: id, ``line`` (from 0, null for a stretch), ``label``, ``share`` (of the template's
    words) and ``block`` (the line, or the stretch's words in lower case). A block that meets
    several templates gives a row for each, but for those whose words another one includes. A notice can be found as a line and as a stretch.
    """
    spark = df.sparkSession
    # At most one row per word of the templates.
    frequency = {r.token: r["count"] for r in read.select(F.explode("tokens").alias("token"))
                 .groupBy("token").count().collect()}
    order = sorted(template_tokens(templates), key=lambda t: (frequency.get(t, 0), t))
    rank = {t: i for i, t in enumerate(order)}
    prefixes, reach = [], 1
    # The notices whose words include all those of another, such as a license with more conditions.
    sets = [{*template_tokens([t])} for t in templates]
    for label, notice in templates:
        own = {*template_tokens([(label, notice)])}
        fuller = [(sorted(s), ceil(containment * len(s) - 1e-9)) for s in sets if s > own]
        tokens = template_tokens([(label, notice)])
        ranks = sorted({rank[t] for t in tokens})
        need = ceil(containment * len(ranks) - 1e-9)
        length = ceil(len(_notice_words(notice)) / containment)
        reach = max(reach, length)
        prefixes += [(order[r], label, ranks, place, need, tokens, length, fuller)
                     for place, r in enumerate(ranks[:len(ranks) - need + 1])]
    rare = _strings(sorted({p[0] for p in prefixes}))
    prefix = F.broadcast(spark.createDataFrame(
        prefixes, "token string, label string, ranks array<int>, place int, need int, "
                  "notice array<string>, length int, "
                  "fuller array<struct<words:array<string>,need:int>>"))
    # A block that meets a fuller notice too is that notice.
    plain = lambda words: ~F.exists("fuller", lambda other: F.size(
        F.array_intersect(words, other["words"])) >= other["need"])
    rank_of = F.create_map(*[F.lit(x) for item in rank.items() for x in item])
    known = F.array_sort(F.array_compact(
        F.transform("words", lambda token: F.element_at(rank_of, token))))
    after_in_notice = F.size("ranks") - F.col("place")
    after_in_block = F.size("known") - F.array_position("known", F.get("ranks", "place")) + 1
    possible = settle(read.where(F.arrays_overlap("tokens", rare)).select(id_col))
    texts = rows_with_ids(df.select(F.col(id_col), F.col(text_col)), possible, id_col)
    lines = (
        texts.select(id_col, F.posexplode(F.split(text_col, "\n")).alias("line", "block"))
        .withColumn("words", F.array_distinct(_words(F.lower("block"))))
        .where(F.arrays_overlap("words", rare))
        .withColumn("token", F.explode(F.array_intersect("words", rare)))
        .join(prefix, "token")
        .where(F.size("words") >= F.col("need"))
        .withColumn("known", known)
        # Of the prefix tokens a block shares with a notice, the rarest reports the pair. The
        # overlap can't exceed what follows that token in either order.
        .where(F.get(F.array_intersect("ranks", "known"), F.lit(0)) == F.get("ranks", "place"))
        .where(F.least(after_in_notice, after_in_block) >= F.col("need"))
        .withColumn("common", F.size(F.array_intersect("known", "ranks")))
        .where((F.col("common") >= F.col("need")) & plain(F.col("words")))
        .select(id_col, "line", "label", (F.col("common") / F.size("ranks")).alias("share"),
                "block"))

    # Each prefix token with the words around it that a stretch can reach.
    nearby = lambda word, i: F.when(F.array_contains(rare, word), F.struct(
        word.alias("token"), F.least(i + 1, F.lit(reach)).alias("at"),
        F.slice("words", F.greatest(i + 2 - reach, F.lit(1)), F.lit(2 * reach - 1)).alias("near")))
    shared = lambda words: F.size(F.array_intersect(words, "notice"))
    stretch = lambda start: F.slice("near", start, F.col("length"))
    starts = F.sequence(F.greatest(F.col("at") - F.col("length") + 1, F.lit(1)), "at")
    stretches = (
        # Exploding an array of one keeps the words from being split again for each of them.
        texts.select(id_col, F.explode(F.array(_words(F.lower(text_col)))).alias("words"))
        .select(id_col, F.inline(F.array_compact(F.transform("words", nearby))))
        .join(prefix, "token")
        .where(shared("near") >= F.col("need"))
        .withColumn("best", F.array_max(F.transform(starts, lambda start: F.struct(
            shared(stretch(start)).alias("common"), start.alias("start")))))
        .where((F.col("best.common") >= F.col("need")) & plain(stretch(F.col("best.start"))))
        .select(id_col, F.lit(None).cast("int").alias("line"), "label",
                (F.col("best.common") / F.size("notice")).alias("share"),
                F.array_join(stretch(F.col("best.start")), " ").alias("block")))
    return lines.union(stretches)


def _notice_words(notice: str) -> list[str]:
    return re.findall("[0-9a-z]+", notice.lower())


def template_tokens(templates: list[tuple[str, str]] = TEMPLATES) -> list[str]:
    """The distinct words of all notices (the notices are plain ASCII)."""
    return sorted({w for _, notice in templates for w in _notice_words(notice)})


def scan_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Phrases and notices together: a row per input row with phrase places, labels and score.

    Columns: id, ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``,
    ``labels`` (arrays) and ``score``: 1 where a phrase stands, else the largest share of a
    notice found, else 0. Expects unique ids. Null and empty texts have no words or labels.
    """
    read = settle(read_documents(df, template_tokens(), id_col, text_col))
    notices = (notice_blocks(df, read, id_col=id_col, text_col=text_col).groupBy(id_col)
               .agg(F.collect_set("label").alias("notices"), F.max("share").alias("share")))
    return (
        read.join(notices, id_col, "left")
        .select(id_col, "n_words", "n_base", "first_word", "last_word",
                F.array_sort("base").alias("base_labels"),
                F.array_sort(F.array_union("base", F.coalesce("notices", _strings([]))))
                .alias("labels"),
                F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
                .alias("score")))
