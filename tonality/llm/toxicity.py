"""Toxicity scores from a small recurrent network over overlapping windows of words.

Every word enters as the sum of a learned vector for the word itself and of one read from its
characters: filters look at each character with its neighbours, and the strongest answer of each
filter counts. So unseen forms and respellings of a known insult can still count. A bidirectional
gated recurrent network reads each window, attention pools its states, and a document scores as its
worst window. Labels belong to whole documents, so each training round first finds every document's
worst window with the weights so far and then learns from those windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonality.llm.bytetext import ALPHANUMERIC, LOWER, Chunk, SpanHasher, chunks, ranges, words

WINDOW, STRIDE = 48, 32
INPUT, HIDDEN, ROWS = 12, 12, 1 << 15
# Labelled documents used for training, of each class at most.
TRAINING_ROWS = 1500
ROUNDS, BATCH, RATE = 14, 128, 0.01
LEAST_DRAWN = 500
# Rounds that start with a new search for each document's worst window.
SEARCH_ROUNDS = (2, 4, 7, 10)
# Text that is scored at once, which bounds the memory of its words' vectors.
SCORED_BYTES = 1 << 19
# A vector is learned only for words of this many training documents.
LEAST_DOCUMENTS = 3
# Filters over characters (UTF-8 bytes), and how many neighbours they see on each side.
FILTERS, BESIDE = 24, 2
# Share of the words that are known by their characters alone while training.
UNKNOWN = 0.5
# Characters that are read at once.
LETTER_BLOCK = 1 << 14


@dataclass
class Spellings:
    """Distinct words as characters: word i is ``letters[starts[i]:ends[i]]``, between zeros."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def places(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all characters of the chosen words, and each one's word in ``chosen``."""
        return ranges(self.starts[chosen], self.ends[chosen])


def _features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, Spellings, np.ndarray]:
    """Of every word in a chunk, its row in the vector table and its number among the spellings;
    the spellings; and the first word of each text."""
    data = LOWER[chunk.data]
    found = words(chunk, data, ALPHANUMERIC)
    hashes, at, number = np.unique(SpanHasher(data)(found.starts, found.ends), return_index=True,
                                   return_inverse=True)
    rows = ((hashes >> np.uint64(20)) % np.uint64(ROWS)).astype(np.int64)[number]
    size = found.ends[at] - found.starts[at]
    ends = np.cumsum(size + BESIDE)
    letters = np.zeros(BESIDE + ends[-1] if len(at) else 0, np.uint8)
    source, owner = ranges(found.starts[at], found.ends[at])
    letters[np.arange(len(source)) + BESIDE * (owner + 1)] = data[source]
    return rows, number, Spellings(letters, ends - size, ends), found.first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window; texts without words have none."""
    count = np.diff(first)
    many = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(count)), many)
    number = np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)
    start = first[text] + number * STRIDE
    return text, start, np.minimum(WINDOW, first[text + 1] - start)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ToxicityModel:
    """The network's weights, its scores and its gradients."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {"table": 0.1 * rng.standard_normal(
            (ROWS, INPUT)).astype(np.float32),
            "letters": rng.normal(0, 0.1, ((2 * BESIDE + 1) * 256, FILTERS)).astype(np.float32),
            "spelling": 0.2 * normal(FILTERS, INPUT)}
        for side in "fb":
            self.weights |= {f"x{side}": normal(INPUT, 3 * HIDDEN), f"h{side}":
                             normal(HIDDEN, 3 * HIDDEN), f"c{side}": np.zeros(3 * HIDDEN, np.float32)}
        self.weights |= {"attend": normal(2 * HIDDEN, HIDDEN), "focus": normal(HIDDEN),
                         "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, mask: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States (time, window, unit) of one direction; ``keep`` collects what gradients need."""
        w, n = self.weights, HIDDEN
        gates_x = x @ w[f"x{side}"] + w[f"c{side}"]
        state, states = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            from_state = state @ w[f"h{side}"]
            gates = _sigmoid(gates_x[t, :, :2 * n] + from_state[:, :2 * n])
            update, reset = gates[:, :n] * mask[t], gates[:, n:]
            new = np.tanh(gates_x[t, :, 2 * n:] + reset * from_state[:, 2 * n:])
            if keep is not None:
                keep.append((t, state, update, reset, new, from_state[:, 2 * n:]))
            state = state + update * (new - state)
            states[t] = state
        return states

    def _forward(self, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w = self.weights
        kept = {side: None if keep is None else [] for side in "fb"}
        states = np.concatenate([self._read(x, mask, side, kept[side]) for side in "fb"], axis=2)
        seen = np.tanh(states @ w["attend"])
        raw = seen @ w["focus"] + (mask[:, :, 0] - 1) * 1e4
        share = np.exp(raw - raw.max(0))
        share /= share.sum(0)
        pooled = np.einsum("tb,tbh->bh", share, states)
        if keep is not None:
            keep.update(kept, states=states, seen=seen, share=share, pooled=pooled)
        return pooled @ w["out"] + w["bias"]

    def _answers(self, letters: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What each filter says at some places."""
        return sum(self.weights["letters"][k * 256 + letters[place + k - BESIDE].astype(np.int64)]
                   for k in range(2 * BESIDE + 1))

    def _spell(self, spellings: Spellings, chosen: np.ndarray) -> np.ndarray:
        """The strongest answer of each filter in each of the chosen words, from -1 to 1."""
        place, owner = spellings.places(chosen)
        strongest = np.full((len(chosen), FILTERS), -np.inf, np.float32)
        for lo in range(0, len(place), LETTER_BLOCK):
            word = owner[lo:lo + LETTER_BLOCK]
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            answers = np.maximum.reduceat(
                self._answers(spellings.letters, place[lo:lo + LETTER_BLOCK]), begins)
            strongest[word[begins]] = np.maximum(strongest[word[begins]], answers)
        return np.tanh(strongest)

    def _spelling_gradients(self, spellings: Spellings, chosen: np.ndarray, strongest: np.ndarray,
                            to_word: np.ndarray) -> dict:
        """Gradients of the filters, from those of the chosen words' vectors."""
        place, owner = spellings.places(chosen)
        at, filter_ = np.nonzero(np.tanh(self._answers(spellings.letters, place)) == strongest[owner])
        slope = (to_word @ self.weights["spelling"].T * (1 - strongest ** 2))[owner[at], filter_]
        grad = [np.bincount(spellings.letters[place[at] + k - BESIDE].astype(np.int64) * FILTERS
                            + filter_, slope, 256 * FILTERS) for k in range(2 * BESIDE + 1)]
        return {"spelling": strongest.T @ to_word,
                "letters": np.concatenate(grad).reshape(-1, FILTERS).astype(np.float32)}

    def _gradients(self, rows: np.ndarray, number: np.ndarray, spellings: Spellings,
                   known: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict:
        w, n, keep = self.weights, HIDDEN, {}
        chosen, word = np.unique(number, return_inverse=True)
        strongest = self._spell(spellings, chosen)
        x = w["table"][rows] * known + (strongest @ w["spelling"])[word.reshape(rows.shape)]
        logit = self._forward(x, mask, keep)
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        states, seen, share = keep["states"], keep["seen"], keep["share"]
        grad = {"out": keep["pooled"].T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        to_share = np.einsum("bh,tbh->tb", to_pooled, states)
        to_raw = share * (to_share - (share * to_share).sum(0))
        to_seen = to_raw[:, :, None] * w["focus"] * (1 - seen ** 2)
        grad["focus"] = np.einsum("tb,tbh->h", to_raw, seen)
        grad["attend"] = np.einsum("tbi,tbj->ij", states, to_seen)
        to_states = share[:, :, None] * to_pooled + to_seen @ w["attend"].T
        to_x = np.zeros_like(x)
        for side, part in (("f", slice(None, n)), ("b", slice(n, None))):
            grad |= {f"{k}{side}": np.zeros_like(w[f"{k}{side}"]) for k in "xhc"}
            carried = np.zeros((x.shape[1], n), np.float32)
            for t, before, update, reset, new, candidate in reversed(keep[side]):
                carried = carried + to_states[t][:, part]
                to_new = carried * update * (1 - new ** 2)
                # ``update`` is zero where masked, and so is its slope.
                to_gates = np.concatenate([
                    carried * (new - before) * update * (1 - update),
                    to_new * candidate * reset * (1 - reset)], axis=1)
                from_x = np.concatenate([to_gates, to_new], axis=1)
                from_h = np.concatenate([to_gates, to_new * reset], axis=1)
                grad[f"x{side}"] += x[t].T @ from_x
                grad[f"h{side}"] += before.T @ from_h
                grad[f"c{side}"] += from_x.sum(0)
                to_x[t] += from_x @ w[f"x{side}"].T
                carried = carried * (1 - update) + from_h @ w[f"h{side}"].T
        # Only the rows in use have a gradient: their numbers, and one vector for each.
        to_x = (to_x * mask).reshape(-1, INPUT)
        self.used, row = np.unique(rows, return_inverse=True)
        grad["table"] = _sum_by(row.reshape(-1), to_x * known.reshape(-1, 1), len(self.used))
        return grad | self._spelling_gradients(spellings, chosen, strongest,
                                               _sum_by(word.reshape(-1), to_x, len(chosen)))

    def window_logits(self, rows: np.ndarray, number: np.ndarray, spellings: Spellings,
                      start: np.ndarray, length: np.ndarray, block: int = 1024) -> np.ndarray:
        """Logit of every window over words given by table row and by number of their spelling."""
        spelled = self._spell(spellings, np.arange(len(spellings.ends))) @ self.weights["spelling"]
        vectors = self.weights["table"][rows] + spelled[number]
        logits = np.empty(len(start), np.float32)
        for lo in range(0, len(start), block):
            at, mask = _positions(start[lo:lo + block], length[lo:lo + block])
            logits[lo:lo + block] = self._forward(vectors[at], mask)
        return logits

    def score(self, chunk: Chunk) -> np.ndarray:
        """Probability that each text is toxic: that of its worst window, 0 without words."""
        *read, first = _features(chunk)
        text, start, length = _windows(first)
        worst = np.full(len(chunk), -np.inf)
        np.maximum.at(worst, text, self.window_logits(*read, start, length))
        return _sigmoid(worst)

    def fit(self, texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
        """Learn from whole texts with 0/1 labels (Adam; classes weigh the same)."""
        parts, seen, base, known, letters = [], 0, 0, 0, 0
        for chunk in chunks(pa.array(texts, pa.string())):
            rows, number, own, first = _features(chunk)
            text, start, length = _windows(first)
            parts.append((rows, number + known, text + base, start + seen, length,
                          own.letters, own.starts + letters, own.ends + letters))
            seen, base = seen + len(rows), base + len(chunk)
            known, letters = known + len(own.ends), letters + len(own.letters)
        rows, number, text, start, length, *spelled = map(np.concatenate, zip(*parts, strict=True))
        spellings = Spellings(*spelled)
        begins = np.diff(text, prepend=-1) > 0
        worded = labels[text[begins]]                           # texts without words drop out
        in_text = np.searchsorted(start[begins], np.arange(len(rows)), "right")
        seen_in = np.zeros((2, len(self.weights["table"])), np.int64)
        pairs = np.unique(rows * (base + 1) + in_text)          # documents of each class with a word
        np.add.at(seen_in, (worded[pairs % (base + 1) - 1], pairs // (base + 1)), 1)
        common = sum(seen_in) >= LEAST_DOCUMENTS
        self.weights["table"] *= common[:, None]
        # The first windows to learn from hold the word most typical of toxic texts.
        shares = [(n + 0.5) / (np.sum(worded == k) + 1) for k, n in enumerate(seen_in)]
        typical = np.where(common, np.log(shares[1] / shares[0]), 0)
        typical = typical[rows]
        rng, step = np.random.default_rng(seed), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        group = np.cumsum(begins) - 1
        by_class = [np.flatnonzero(worded == k) for k in (0, 1)]
        size = max(LEAST_DRAWN, *map(len, by_class))            # smaller classes repeat
        rank = np.concatenate([typical[_positions(start[lo:lo + 1024], length[lo:lo + 1024])[0]]
                               .max(0) for lo in range(0, len(start), 1024)])
        for turn in range(ROUNDS):
            if turn in SEARCH_ROUNDS:
                rank = self.window_logits(rows, number, spellings, start, length)
            order = np.lexsort((rank, group))
            worst = order[np.append(np.flatnonzero(np.diff(group[order])), len(order) - 1)]
            drawn = np.concatenate([np.resize(rng.permutation(c), size) for c in by_class])
            for chosen in np.array_split(rng.permutation(drawn), -(-len(drawn) // BATCH)):
                window = worst[chosen]
                at, mask = _positions(start[window], length[window])
                known = (rng.random((*at.shape, 1)) >= UNKNOWN).astype(np.float32)
                grad = self._gradients(rows[at], number[at], spellings, known, mask,
                                       labels[text[window]].astype(np.float32))
                step += 1
                grad["table"] *= common[self.used, None]
                scale = RATE * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                for name, weight in self.weights.items():
                    at = self.used if name == "table" else slice(None)
                    mean, square = (m[at] for m in moments[name])
                    mean, square = (0.9 * mean + 0.1 * grad[name],
                                    0.99 * square + 0.01 * grad[name] ** 2)
                    moments[name][0][at], moments[name][1][at] = mean, square
                    weight[at] -= scale * mean / (np.sqrt(square) + 1e-8)
        return self


def _sum_by(group: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """The sum of the rows of ``values`` in each group."""
    cell = group[:, None] * INPUT + np.arange(INPUT)
    return np.bincount(cell.reshape(-1), values.reshape(-1), count * INPUT).reshape(
        count, INPUT).astype(np.float32)


def _positions(start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers (time, window) and a mask (time, window, 1) that is 0 beyond a window's end."""
    step = np.arange(int(length.max(initial=1)))[:, None]
    mask = (step < length).astype(np.float32)[:, :, None]
    return start + np.minimum(step, length - 1), mask


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Train on at most ``TRAINING_ROWS`` labelled documents of each class, drawn by a hash.

    Rows with another or no label are left out. Returns None unless both classes have texts.
    """
    classes = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).alias("_y"))
    order = F.xxhash64(F.lit("train"), F.col(id_col))
    chosen = [r for y in (0, 1) for r in classes.where(F.col("_y") == y).orderBy(order, id_col)
              .limit(TRAINING_ROWS).collect()]
    if not chosen:
        return None
    drawn = docs.sparkSession.createDataFrame(chosen, classes.schema)
    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(
        F.broadcast(drawn), id_col).select("_text", "_y", order.alias("_at")).collect()
    rows = sorted((r for r in rows if r["_text"]), key=lambda r: r["_at"])
    texts, y = [r["_text"] for r in rows], np.array([r["_y"] for r in rows])
    return ToxicityModel().fit(texts, y) if len(set(y.tolist())) == 2 else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Each row's id and ``score`` (0 to 1). Without words, or without a model, the score is 0."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), SCORED_BYTES):
                values = model.score(chunk) if model else np.zeros(len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, len(chunk)), pa.array(values, pa.float64())],
                    [id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                                  "score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    position = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mild = [model.score(chunk) < threshold for chunk in chunks(batch.column(position), SCORED_BYTES)]
            yield batch.filter(pa.array(np.concatenate(mild))) if mild else batch

    return docs.mapInArrow(keep, docs.schema) if model else docs
