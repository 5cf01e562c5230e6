"""Toxic documents, found by a bidirectional recurrent network over windows.

The network reads overlapping windows of words. Each word enters as two
numbers learned from the labelled documents: how much more often toxic
documents use the word (word input), and how much more often they use words
with its letter groups (character input, which also covers words never seen).
Two small gated recurrent layers, one in each direction, read the window;
attention weighs their states, and the weighted state gives the window's
score. A document scores as its highest window, so a long document is judged
by its worst part and never cut.

Labels are per document, so training alternates between picking each
document's strongest window under the current network and fitting the
network to those windows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import map_texts, read_source

WINDOW, STRIDE = 32, 16
HIDDEN = 4
TRAINING_ROWS = 3000  # of each label, the bound on the rows brought together to train
PRIOR_DOCS = 10.0     # documents' worth of doubt in a word's or letter group's counts
ROUNDS, STEPS, BATCH, RATE = 4, 100, 256, 0.02  # steps of each round
CACHED_WORDS = 150_000
_WORD = re.compile(r"\w{1,40}")  # a longer run, as in a script without spaces, is several words
_DIRECTIONS = ("f", "b")


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _letter_groups(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + 3] for i in range(len(marked) - 2)]


@dataclass
class WordStatistics:
    """Log-odds of words and of letter groups in toxic documents."""

    words: dict[str, float]
    groups: dict[str, float]

    def inputs(self, word: str) -> tuple[float, float]:
        groups = [self.groups.get(g, 0.0) for g in _letter_groups(word)]
        return self.words.get(word, 0.0), sum(groups) / len(groups)


def word_statistics(texts: list[list[str]], labels: np.ndarray) -> WordStatistics:
    """Count each word once a document; rare words stay near even odds."""
    toxic, clean = Counter(), Counter()
    for words, label in zip(texts, labels, strict=True):
        (toxic if label else clean).update(set(words))
    share = float(np.clip(np.mean(labels), 1e-3, 1 - 1e-3))
    even = np.log(share / (1 - share))

    def odds(t: float, c: float) -> float:
        return float(np.log((t + PRIOR_DOCS * share) / (c + PRIOR_DOCS * (1 - share))) - even)

    words, groups = {}, {}
    for word in toxic.keys() | clean.keys():
        words[word] = odds(toxic[word], clean[word])
        seen = toxic[word] + clean[word]
        for g in set(_letter_groups(word)):
            total = groups.setdefault(g, [0.0, 0])
            total[0] += words[word] * seen
            total[1] += seen
    return WordStatistics({w: v for w, v in words.items() if abs(v) > 0.2},
                          {g: s / n for g, (s, n) in groups.items()})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentiveGru:
    """A bidirectional gated recurrent network with attention pooling."""

    def __init__(self, inputs: int = 2, hidden: int = HIDDEN, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.p: dict[str, np.ndarray] = {}
        for d in _DIRECTIONS:
            self.p[f"W{d}"] = rng.normal(0, 0.5, (inputs, 3 * hidden)).astype("f4")
            self.p[f"U{d}"] = rng.normal(0, 0.3, (hidden, 3 * hidden)).astype("f4")
            self.p[f"c{d}"] = np.zeros(3 * hidden, "f4")
        self.p["attend"] = rng.normal(0, 0.3, 2 * hidden).astype("f4")
        self.p["out"] = rng.normal(0, 0.3, 2 * hidden).astype("f4")
        self.p["bias"] = np.zeros(1, "f4")

    def project(self, x: np.ndarray) -> np.ndarray:
        """The input part of the gates of both directions."""
        return np.concatenate([x @ self.p[f"W{d}"] + self.p[f"c{d}"] for d in _DIRECTIONS], axis=-1)

    def _run(self, gates, steps: int, size: int, d: str, keep: list | None = None) -> np.ndarray:
        """States (steps, size, hidden) of one direction; gates(t) gives its input part."""
        h, U = self.hidden, self.p[f"U{d}"]
        state = np.zeros((size, h), "f4")
        out = np.empty((steps, size, h), "f4")
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            g, s = gates(t), state @ U
            zr = _sigmoid(g[:, :2 * h] + s[:, :2 * h])
            z, r = zr[:, :h], zr[:, h:]
            n = np.tanh(g[:, 2 * h:] + r * s[:, 2 * h:])
            if keep is not None:
                keep.append((t, state, z, r, n, s[:, 2 * h:]))
            state = n + z * (state - n)
            out[t] = state
        return out

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention weights, pooled states and logits; `real` marks positions with a word."""
        weight = np.where(real, states @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return weight, pooled, pooled @ self.p["out"] + self.p["bias"][0]

    def logits(self, table: np.ndarray, ids: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Score windows of word ids (steps, size) by the projected inputs in `table`."""
        steps, size = ids.shape
        k = 3 * self.hidden
        parts = [self._run(lambda t, i=i: table[ids[t], i * k:(i + 1) * k], steps, size, d)
                 for i, d in enumerate(_DIRECTIONS)]
        return self._pool(np.concatenate(parts, axis=-1), real)[2]

    def gradients(self, x: np.ndarray, real: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over windows x (steps, size, inputs)."""
        steps, size, _ = x.shape
        h, p = self.hidden, self.p
        kept: dict[str, list] = {d: [] for d in _DIRECTIONS}
        states = np.concatenate(
            [self._run(lambda t, d=d: x[t] @ p[f"W{d}"] + p[f"c{d}"], steps, size, d, kept[d])
             for d in _DIRECTIONS], axis=-1)
        weight, pooled, logit = self._pool(states, real)
        error = (_sigmoid(logit) - target) / size
        grad = {"out": pooled.T @ error, "bias": np.array([error.sum()])}
        into_pool = error[:, None] * p["out"]
        score = np.einsum("tbh,bh->tb", states, into_pool)
        score = weight * (score - (weight * score).sum(axis=0))
        grad["attend"] = np.einsum("tb,tbh->h", score, states)
        into = weight[..., None] * into_pool + score[..., None] * p["attend"]
        for i, d in enumerate(_DIRECTIONS):
            W, U = np.zeros_like(p[f"W{d}"]), np.zeros_like(p[f"U{d}"])
            c, carried = np.zeros_like(p[f"c{d}"]), np.zeros((size, h), "f4")
            for t, before, z, r, n, s in reversed(kept[d]):
                ds = into[t, :, i * h:(i + 1) * h] + carried
                dn = ds * (1 - z) * (1 - n * n)
                gate = np.concatenate([ds * (before - n) * z * (1 - z), dn * s * r * (1 - r)], axis=1)
                back = np.concatenate([gate, dn * r], axis=1)
                whole = np.concatenate([gate, dn], axis=1)
                carried = ds * z + back @ U.T
                U += before.T @ back
                W += x[t].T @ whole
                c += whole.sum(axis=0)
            grad |= {f"W{d}": W, f"U{d}": U, f"c{d}": c}
        return grad


class ToxicityModel:
    """Word statistics and network; scores whole texts."""

    def __init__(self, statistics: WordStatistics, network: AttentiveGru) -> None:
        self.statistics, self.network = statistics, network
        self._reset()

    def _reset(self) -> None:
        self._ids: dict[str, int] = {}
        self._rows = [self.network.project(np.zeros((1, 2), "f4"))]
        self._size = 1

    def __getstate__(self) -> dict:
        return {"statistics": self.statistics, "network": self.network}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _table(self, texts: list[list[str]]) -> np.ndarray:
        """Give every word an id; row 0 is the padding."""
        if len(self._ids) > CACHED_WORDS:
            self._reset()
        new = {w for words in texts for w in words if w not in self._ids}
        if new:
            made = np.array([self.statistics.inputs(w) for w in new], "f4")
            self._ids.update(zip(new, range(self._size, self._size + len(new)), strict=True))
            self._rows = [np.concatenate([*self._rows, self.network.project(made)])]
            self._size += len(new)
        return self._rows[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """One score a text, that of its highest window."""
        if not texts:
            return np.empty(0)
        split = [_words(t) for t in texts]
        table = self._table(split)
        ids = np.fromiter((self._ids[w] for words in split for w in words), np.int64)
        first, starts, ends = windows([len(words) for words in split])
        scores = score_windows(self.network, table, ids, starts, ends)
        return np.maximum.reduceat(scores, first).astype(float)


def window_words(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word ids (step, window), 0 beyond a text's end, and which steps count."""
    at = starts + np.arange(WINDOW)[:, None]
    real = at < ends
    taken = np.where(real, ids[np.minimum(at, len(ids) - 1)], 0) if len(ids) else np.zeros(at.shape, int)
    real[0] = True  # a text without words is read as one empty step
    return taken, real


def score_windows(network: AttentiveGru, table: np.ndarray, ids: np.ndarray,
                  starts: np.ndarray, ends: np.ndarray, block: int = 8192) -> np.ndarray:
    """Scores of windows over word ids, whose projected inputs are in `table`."""
    out = np.empty(len(starts), "f4")
    for a in range(0, len(starts), block):
        out[a:a + block] = network.logits(table, *window_words(ids, starts[a:a + block], ends[a:a + block]))
    return _sigmoid(out)


def windows(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts laid end to end: the first window of
    each text, and the first word and text end of each window. Every word is
    in a window, and every text has one, also an empty text."""
    n = np.asarray(lengths, np.int64)
    count = np.maximum(0, -(-(n - WINDOW) // STRIDE)) + 1
    first = np.cumsum(count) - count
    offset = np.cumsum(n) - n
    text = np.repeat(np.arange(len(n)), count)
    starts = offset[text] + (np.arange(count.sum()) - first[text]) * STRIDE
    return first, starts, (offset + n)[text]


def train(texts: list[str | None], labels: list[int]) -> ToxicityModel | None:
    """Fit the model; None unless both labels occur.

    The network learns on one half of the texts with word statistics from
    the other, so it doesn't trust words that only repeat their own label.
    """
    y = np.asarray(labels, "f4")
    if len(set(labels)) < 2:
        return None
    split = [_words(t) for t in texts]
    half = np.arange(len(y)) % 2 == 0
    if len(y) < 8 or len(set(y[half])) < 2 or len(set(y[~half])) < 2:
        half = np.ones(len(y), bool)
    learn = [w for w, h in zip(split, half, strict=True) if h]
    rest = [w for w, h in zip(split, half, strict=True) if not h] or learn
    statistics = word_statistics(rest, y[~half] if len(rest) != len(y) else y)
    y_learn, network, rng = y[half], AttentiveGru(), np.random.default_rng(11)
    known = {w: i + 1 for i, w in enumerate(dict.fromkeys(w for words in learn for w in words))}
    inputs = np.array([(0.0, 0.0), *map(statistics.inputs, known)], "f4")
    ids = np.fromiter((known[w] for words in learn for w in words), np.int64)
    first, starts, ends = windows([len(w) for w in learn])
    # The first choice of windows: the highest sum of word odds.
    total = np.concatenate([[0], np.cumsum(np.maximum(inputs[ids, 0] - 1, 0))])
    strength = total[np.minimum(starts + WINDOW, ends)] - total[starts]
    last = np.append(first[1:], len(starts))
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    step = 0
    for _ in range(ROUNDS):
        best = np.array([a + int(np.argmax(strength[a:b])) for a, b in zip(first, last, strict=True)])
        other = first + (rng.random(len(first)) * (last - first)).astype(int)
        chosen = np.concatenate([best, other[y_learn == 0]])
        target = np.concatenate([y_learn, np.zeros(int((y_learn == 0).sum()), "f4")])
        for _ in range(STEPS):
            some = rng.integers(0, len(chosen), min(BATCH, 4 * len(chosen)))
            taken, real = window_words(ids, starts[chosen[some]], ends[chosen[some]])
            step += 1
            for k, g in network.gradients(inputs[taken], real, target[some]).items():
                m, v = moment[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                network.p[k] -= (RATE * (m / (1 - 0.9 ** step))
                                 / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype("f4")
        strength = score_windows(network, network.project(inputs), ids, starts, ends)
    # A document counts by its highest window, which many windows push up:
    # move even odds to where the documents' own scores part best.
    strength = np.clip(np.maximum.reduceat(strength, first), 1e-7, 1 - 1e-7)
    level = np.log(strength / (1 - strength))
    order = np.argsort(level)
    wrong = np.cumsum(y_learn[order]) + np.sum(y_learn == 0) - np.cumsum(y_learn[order] == 0)
    cut = np.flatnonzero(wrong[:-1] == wrong[:-1].min())
    between = (level[order][cut] + level[order][cut + 1]) / 2
    network.p["bias"] -= np.float32(between[np.argmax(level[order][cut + 1] - level[order][cut])])
    return ToxicityModel(statistics, network)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[list, list]:
    """Texts and labels of at most `rows` toxic and `rows` clean documents.

    They are the first by a hash of their id, the same on every run, from
    the labelled documents that aren't held out.
    """
    known = (labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
             .where(F.col("_id").isNotNull() & F.col("_toxic").isin(0, 1) & ~held_out(F.col("_id")))
             .groupBy("_id").agg(F.max("_toxic").alias("_toxic")))
    ids = docs.select(F.col("doc_id").alias("_id")).join(known, "_id")
    parts = [ids.where(F.col("_toxic") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows)
             for label in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).distinct()
    found = (docs.select(F.col("doc_id").alias("_id"), F.col("text").cast("string").alias("_text"))
             .join(F.broadcast(chosen), "_id").orderBy(F.xxhash64("_id"), "_id", "_text").collect())
    return [r["_text"] for r in found], [r["_toxic"] for r in found]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) of every row of `docs`, from 0 to 1.

    A null text counts as empty. Without a model every score is 0.
    """

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        return {"doc_id": batch.column("doc_id"),
                "score": model.score(texts) if model else np.zeros(len(texts))}

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                     run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """`docs` without the documents that score `threshold` or more."""
    toxic = score_toxicity(docs, model).where(F.col("score") >= threshold).select(
        F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(toxic, docs["doc_id"] == toxic["_toxic"], "left_anti")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = read_source(spark, tables_dir, "documents")
    model = train(*training_sample(docs, read_source(spark, tables_dir, "labels")))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
