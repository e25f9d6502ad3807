"""Corpus operators against brute force and round trips, on small made-up texts.

The rows include nulls, empty and blank texts, repeats, a long text and extra columns whose names
clash with result columns.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tonality.llm import decontaminate
from tonality.llm import repeated_keys as repeated
from tonality.llm.bytetext import chunks
from tonality.llm.components import connected_components
from tonality.llm.decontaminate import drop_contaminated, find_contamination, load_items
from tonality.llm.exact_dedup import exact_duplicates, golomb_decode, golomb_encode
from tonality.llm.jaccard_join import Similarity, drop_similar, similar_groups
from tonality.llm.licenses import scan_licenses
from tonality.llm.mixing import domain_shares, mix_documents
from tonality.llm.repeats import first_owners, remove_spans, repeated_spans
from tonality.llm.shards import first_rank, hilbert_position, hilbert_shards
from tonality.llm.token_files import TextEncoder, read_token_files, write_token_files
from tonality.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tonality.llm.url_filter import GlobAutomaton, UrlRule, judge_urls

SCHEMA = "doc_id long, text string, lang string, score string, host string, n_words string"
WORDS = [a + b for a, b in product("ba de fi go lu mé".split(), "n r s t".split())]


def _texts(seed: int = 5) -> list[str | None]:
    rnd = random.Random(seed)
    line = lambda n: " ".join(rnd.choice(WORDS) for _ in range(n))
    texts = [line(rnd.randint(1, 90)) for _ in range(40)]
    for t in texts[:12]:                                   # near copies and shared passages
        parts = t.split()
        parts[len(parts) // 2] = "changed"
        texts += [" ".join(parts), line(20) + " " + t + " " + line(5)]
    return [*texts, *texts[:5], None, None, "", " \n\t", "x", "\x0bx ", line(9000), texts[0].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, ["en", "fr", None][i % 3], "s", "h", "n") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def rows(docs):
    return {r.doc_id: r.text for r in docs.orderBy("doc_id").collect()}


def _lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def _by_id(df, key: str = "doc_id") -> dict:
    got = df.collect()
    out = {r[key]: r for r in got}
    assert len(out) == len(got)
    return out


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_duplicates(none).count() == 0
    assert similar_groups(none).count() == 0
    assert scan_licenses(none).count() == 0
    assert hilbert_shards(none, ["lang"], 4).count() == 0
    assert repeated_spans(none).count() == 0
    assert mix_documents(none, none, "lang", {"en": 1.0}).count() == 0
    assert score_toxicity(none, None).count() == 0
    assert judge_urls(none.withColumnRenamed("text", "url"), [], id_col="doc_id").count() == 0
    assert find_contamination(docs, load_items(docs, items)).where("n_hit > 0").count() == 0


def test_globs_match_like_regular_expressions():
    patterns = ["a*", "*a", "**b", "a?b**", "*/a/*", "ab", "**", "?", "*a*b*" * 12]
    rnd = random.Random(1)
    urls = ["".join(rnd.choice("ab/") for _ in range(rnd.randint(0, 9))) for _ in range(300)]
    automaton = GlobAutomaton(patterns)
    (chunk,) = chunks(pa.array(urls))
    hits = automaton.match(chunk.data, chunk.offsets)
    for k, p in enumerate(patterns):
        regex = re.sub(r"\*\*|\*|\?", lambda m: {"**": ".*", "*": "[^/]*", "?": "[^/]"}[m[0]], p)
        assert hits[:, k].tolist() == [bool(re.fullmatch(regex, u)) for u in urls], p


def test_longest_url_rule_decides(spark):
    rules = [UrlRule("allow", "com"), UrlRule("block", "example.com", "/en/"),
             UrlRule("allow", "www.example.com", "/en/")]
    cases = {"http://EXAMPLE.com/en/a": ("example.com/en/", "block"),
             "http://m.example.com/en/?q": ("example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://badexample.com/en/": ("com/", "allow"), "http://a.com": (None, "allow"),
             "http://a.org/x.example.com/en/": (None, "allow"), "http://spam-x.org/": (None, "block"),
             "no scheme": (None, "block"), "": (None, "block"), None: (None, "block")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = _by_id(judge_urls(pages, rules, ["*spam-**"]), "page_id")
    assert [(got[i].rule, got[i].verdict) for i in range(len(cases))] == list(cases.values())


def test_license_phrases_and_notices(spark):
    texts = ["See the MIT\nLicense, or the mit license.", "emit license", None, "",
             "a b\nLicensed under the Apache License, Version 2.0.\nc", "Licensed under CC BY-NC 4.0",
             "GNU General  Public License é mit licensé", "😀😀😀😀 x mit license y MIT license"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(scan_licenses(df))
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for _, r in sorted(got.items())] == [
        (8, 2, 2, 6), (2, 0, None, None), (0, 0, None, None), (0, 0, None, None),
        (11, 1, 5, 5), (7, 0, None, None), (7, 1, 1, 1),
        (7, 2, 2, 5)]
    assert got[0].labels == ["mit"] and got[4].labels == ["apache"] and got[6].labels == ["gpl"]
    assert got[5].labels == ["cc-by-nc"] and got[5].base_labels == [] and got[5].score == 1.0


def test_the_fuller_notice_counts(spark):
    texts = {"Licensed under CC BY-SA 4.0": ["cc-by-sa"], "licensed under\nCC BY-NC\n4.0 x": ["cc-by-nc"],
             "Licensed under CC BY 4.0": ["cc-by"], "a\nLicensed under\nCC BY 4.0": ["cc-by"],
             "Licensed under CC BY 4.0\n" + "x " * 30 + "\nLicensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
             "Licensed under CC BY-SA 4.0 " * 20_000: ["cc-by-sa"]}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(df).orderBy("doc_id").collect()] == list(texts.values())


def test_notices_wrapped_over_lines(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n{}modification, are "
           "permitted provided that the following conditions\n{}are met:\n")
    mit = ("Permission is hereby granted, free of charge, to any person\n\nobtaining a copy of this "
           "software and\n\nassociated documentation files (the")
    apart = " ".join(WORDS * 2)
    texts = {bsd.format("", ""): ["bsd"], f"{apart}\n# {bsd.format('# ', '# ')}{apart}": ["bsd"],
             "dnl " + bsd.format("dnl ", "dnl "): ["bsd"], f"{apart} {mit}": ["mit"],
             f"{mit}\n{apart}\n{bsd.format('', '')}": ["bsd", "mit"],
             "Licensed under\nCC BY 4.0": ["cc-by"], f"Licensed under\n{apart}\nCC BY 4.0": [],
             bsd.format(apart, ""): [], bsd.split("{}")[0]: []}
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = _by_id(scan_licenses(df))
    assert [got[i].labels for i in range(len(texts))] == list(texts.values())
    assert [got[i].score for i in range(len(texts))] == [float(bool(x)) for x in texts.values()]


def test_golomb_codes_round_trip():
    rng = np.random.default_rng(2)
    for size, top in ((1, 1), (1, 1 << 50), (500, 600), (1000, 1 << 60)):
        values = np.unique(rng.integers(0, top, size))
        assert (golomb_decode(golomb_encode(values)) == values).all()


def test_exact_duplicates(docs, rows):
    plain = {i: re.sub(r"[ \t-\r]", "", t or "") for i, t in rows.items()}
    got = _by_id(exact_duplicates(docs))
    for i, p in plain.items():
        group = [j for j, q in plain.items() if q == p]
        keep = min(group, key=lambda j: (-len(rows[j] or ""), j))
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(group), keep == i)
        assert got[i].text_sha256 == hashlib.sha256(p.encode()).hexdigest()


def test_token_files_round_trip(docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, f"file://{tmp_path}/tokens", path, 2, by_word=True)
    got, whole, start = _by_id(read_token_files(files)), TextEncoder(path, by_word=False), 0
    for i, t in rows.items():
        ids = whole(pa.array([t or ""]))[0] + b"\2\0\0\0"
        assert (bytes(got[i].ids), got[i].start) == (ids, start)
        start += len(ids) // 4


def test_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's DON'T a.b., x... é. É, ΟΔΟΣ İs <|endoftext|> áb ́x\ttab\x0bq y　z \x85 1,0.5", "., ,.", ""]
    odd = pa.array([*odd, "a <|ENDOFTEXT|> b", "x<|endofText|>y", " é. ", "\x0b\x0c", "..", "a.. 9, \u0660. \xa0."], pa.large_string())
    assert TextEncoder(path, by_word=True)(odd) == TextEncoder(path, by_word=False)(odd)


def test_repeated_strings_against_brute_force(docs, rows):
    spans = repeated_spans(docs)
    got, seen = _by_id(remove_spans(docs, spans)), set()
    for i, t in rows.items():
        data = (t or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(strings):
            if s in seen:
                gone[k:k + 50] = True
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert (bytes(got[i].kept), got[i].n_removed) == (kept, gone.sum()), i


def test_an_id_with_two_texts(spark):
    line = "a passage that is longer than fifty bytes, and then some more"
    df = spark.createDataFrame([(1, line), (2, line), (2, "short"), (3, f"x {line} y {line}")],
                               "doc_id long, text string")
    spans = repeated_spans(df)
    assert {r.doc_id for r in spans.collect()} == {2, 3}
    got = remove_spans(df.where("doc_id <> 2"), spans).orderBy("doc_id").collect()
    assert [(r.n_spans, bytes(r.kept)) for r in got] == [(0, line.encode()), (2, b"x  y ")]


def test_smallest_owner_of_every_string():
    rnd = random.Random(3)
    for length in (3, 5, 9):
        texts = [bytes(rnd.choice(b"ab") for _ in range(rnd.randint(length, 30))) for _ in range(9)]
        owners = np.array(rnd.sample(range(99), 9))
        for text, found in zip(texts, first_owners(texts, owners, length), strict=True):
            assert found.tolist() == [
                min(o for o, t in zip(owners, texts, strict=True) if text[k:k + length] in t)
                for k in range(len(text) - length + 1)]


def test_hilbert_neighbours_are_adjacent():
    order = sorted(product(range(8), repeat=3), key=lambda c: hilbert_position(c, 3))
    steps = [sum(abs(a - b) for a, b in zip(x, y, strict=True)) for x, y in zip(order, order[1:])]
    assert set(steps) == {1}


def test_shards_are_even_and_gapless(docs, rows):
    got = hilbert_shards(docs, ["lang", "text"], 7).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == len(rows) and len(slots) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_shards_of_many_rows(spark):
    rank = spark.range(39, 40).select(F.col("id").cast("int").alias("shard")).select(
        first_rank("shard", 60_000_000_000, 40))
    assert rank.first()[0] == 58_500_000_000


def test_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(repeated, "BLOCK_KEYS", 50)
    monkeypatch.setattr(repeated, "OWNER_KEYS", 200)
    rng = np.random.default_rng(5)
    keys = rng.integers(-1 << 63, 1 << 63, 2000)
    rows = [(i, [int(k) for k in {*rng.choice(keys, int(rng.integers(2, 30)))}] if i % 9 else [])
            for i in range(120)]
    table = spark.createDataFrame([*rows, (999, None)], "id long, keys array<long>").repartition(3)
    keys_of = lambda column: (np.array(own or [], np.int64).view(np.uint64) for own in column.to_pylist())
    got = {tuple(r) for r in repeated.repeated_keys(table, keys_of, 2000).collect()}
    times = Counter(k for _, own in rows for k in own)
    bits = (2000).bit_length() + repeated.SPARE_BITS
    assert got == {(i, (k % (1 << 64) >> 64 - bits << 6) | k & 63)
                   for i, own in rows for k in own if times[k] > 1}
    assert repeated.repeated_keys(table.limit(0), keys_of, 0).count() == 0


@pytest.mark.parametrize("kind", [Similarity(3, 90), Similarity(5, 80), Similarity(1, 60)])
def test_similar_groups_against_all_pairs(docs, rows, kind):
    def grams(text):
        words = re.findall(r"[^ \t-\r]+", _lower(text))
        size = min(kind.size, max(len(words), 1))
        return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}

    sets = {i: grams(t) for i, t in rows.items()}
    group = {i: i for i in sets}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= kind.percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = _by_id(similar_groups(docs, kind))
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {
        i: (len(sets[i]), group[i]) for i in sets}
    kept = drop_similar(docs, kind)
    assert kept.columns == docs.columns and kept.count() == len(set(group.values()))


def test_large_region_is_split_without_losing_links(spark, monkeypatch):
    from tonality.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 16)
    rnd, base = random.Random(4), [f"w{k}" for k in range(60)]
    texts = [" ".join(w if rnd.random() > 0.04 else f"{w}x{i}" for w in base) for i in range(90)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    split = _by_id(similar_groups(df, Similarity(1, 90)))
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 1024)
    assert split == _by_id(similar_groups(df, Similarity(1, 90)))


def test_large_region_behind_partial_copies(spark, monkeypatch):
    """Partial copies have the smallest ids, but leave out parts that the full copies meet in."""
    from tonality.llm import jaccard_join

    rnd, base = random.Random(7), [f"w{k}" for k in range(200)]
    texts = [" ".join(w if rnd.random() > changed else f"{w}x{i}" for w in base)
             for i, changed in enumerate([0.35] * 600 + [0.03] * 100)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(jaccard_join, "REGION_ROWS", 16)
    got = _by_id(similar_groups(df, Similarity(1, 90)))
    sets, group = [set(t.split()) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 90 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) == 607 and [got[i].component_id for i in range(len(texts))] == group


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(90, 80), (7, 7)],
                                  "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


@pytest.mark.parametrize("block_bytes", [1 << 25, 100])
def test_benchmark_passages_against_brute_force(spark, monkeypatch, docs, rows, block_bytes):
    monkeypatch.setattr(decontaminate, "ITEM_BLOCK_BYTES", block_bytes)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t))
    long = [i for i, t in rows.items() if len(words(t)) > 30]
    items = {1: rows[long[0]], 2: " ".join(words(rows[long[1]])[4:10]).upper(), 10: "no such words",
             3: None, 4: "", 5: rows[long[0]], None: rows[long[0]], **dict.fromkeys(range(20, 30), rows[long[2]])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = load_items(docs, table)
    got = _by_id(find_contamination(docs, windows))
    for i, t in rows.items():
        own, hit, found = words(t), set(), set()
        for item, text in items.items():
            w = words(text)
            size = min(10, len(w))
            cuts = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if w else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in cuts:
                    hit.update(range(k, k + size))
                    found.add(item and str(item))
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (
            len(own), len(hit), sorted(found, key=lambda v: (v is not None, v)))
    clean = {r.doc_id for r in drop_contaminated(docs, windows).collect()}
    assert clean == {i for i in rows if not got[i].n_hit}


def test_mixture_meets_its_targets(spark):
    rnd = random.Random(6)
    vocabulary = {"en": WORDS[:12], "fr": WORDS[12:]}
    rows = [(i, " ".join(rnd.choice(vocabulary[lang]) for _ in range(40)), lang)
            for i in range(200) for lang in [["en", "fr"][i % 4 == 0]]] + [(900, None, None), (901, "", "en")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for least in (0.0, 1.0):
        got = mix_documents(df, df.where("doc_id < 100"), "lang", {"en": 0.5, "fr": 0.5}, least).collect()
        tokens = [sum(r.n_words * r.posterior[k] * r.rate for r in got) for k in (0, 1)]
        assert len(got) == len(rows) and abs(tokens[0] / sum(tokens) - 0.5) < 1e-3
        assert min(r.rate for r in got) >= least and min(r.copies for r in got) >= least


def test_a_rare_domain_is_not_repeated_without_end(spark):
    rows = [(i, " ".join(WORDS[:12] if i else WORDS[12:]), "en" if i else "fr") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    targets = {"en": 0.5, "fr": 0.5}
    mixed = mix_documents(df, df, "lang", targets, least=1.0, most=5.0)
    assert mixed.agg(F.max("copies")).first()[0] == 5
    shares = {r.domain: r.share for r in domain_shares(mixed, targets).collect()}
    assert shares["fr"] < 0.1 and abs(sum(shares.values()) - 1) < 1e-9


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults, mixed into made-up words.
    rnd, insults = random.Random(8), ["grumblewit", "sloppox", "dunderfig"]
    rows = []
    for i in range(360):
        text = [rnd.choice(WORDS) for _ in range(rnd.randint(20, 120))]
        if i % 3 == 0:
            for _ in range(3):
                text.insert(rnd.randrange(len(text)), rnd.choice(insults))
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    respelled = [" ".join([*t.split()[:40], "slopqox grumblawit dunderpig", *t.split()[40:]])
                 for i, t, y in rows[240:] if not y]
    rare = [*enumerate(respelled, 1000), (990, "x" * 3_000_000), (991, "be far " * 200_000)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1), *[(*r, None) for r in rare]],
                                 "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 240"))
    got = _by_id(score_toxicity(docs, model))
    right = [(got[i].score >= 0.7) == bool(y) for i, _, y in rows[240:]]
    assert np.mean(right) > 0.9 and got[900].score == got[901].score == 0
    assert np.mean([got[i].score >= 0.7 for i in range(1000, 1000 + len(respelled))]) > 0.9
    assert drop_toxic(docs, model, 0.7).columns == docs.columns
    assert train_toxicity(docs, docs.where("toxic = 1")) is None
