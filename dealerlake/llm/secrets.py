"""Secrets in texts: fixed patterns, and Markov models of random strings.

The patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Other keys have no fixed form, but they look random.
Two character models tell: one trained on random strings, one on ordinary
words and identifiers. A long token holds a secret where its letters follow
the first model much better than the second, by log-likelihood ratio. A token
can be a path or an address with a key in it, so its best stretches count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import map_texts, read_source

KINDS = ("assign", "access", "hex")
Span = tuple[str, int, int]  # kind, start, end in code points, end exclusive

_NAMES = r"password|passwd|secret|token|api_?key"
_ASSIGN = re.compile(rf"""(?:{_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
MIN_LENGTH = 16       # letters in a token, and in a stretch of it, that can be a secret
_TOKEN = re.compile(rf"[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}")
_JOINT = re.compile(r"[+/_-]")
# Identifiers and times that look random but have a public form of their own.
_PUBLIC = re.compile(r"""(?<![A-Za-z0-9])(?:
    [0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}             # UUID
    | [0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9]{2}[-_]?[0-9]{2}(?:[-_]?[0-9]{2})?Z?   # date and time
    )(?![A-Za-z0-9])""", re.X)
_WORDS = ("password", "passwd", "secret", "token", "api")

TRAINING_DOCS = 1000  # the bound on the documents whose words teach ordinary strings
TRAINING_WORDS = 50_000  # about how many of their words are used
MIN_RATIO = 0.9       # log-likelihood ratio per character from which a stretch is a secret


def pattern_spans(text: str) -> list[Span]:
    """Secrets of fixed form by start, then in the order of KINDS."""
    found: list[Span] = []
    if (":" in text or "=" in text) and any(w in text.lower() for w in _WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_by_start)


def _by_start(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0]) if span[0] in KINDS else len(KINDS)


_ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
_CODES = np.full(128, len(_ALPHABET))  # any other character, and the start
_CODES[[ord(c) for c in _ALPHABET]] = range(len(_ALPHABET))


def _codes(token: str) -> np.ndarray:
    raw = np.frombuffer(("~" + token).encode("ascii", "replace"), np.uint8)
    return _CODES[raw]


class StringModels:
    """First-order Markov models of secret and of ordinary strings."""

    def __init__(self, samples: Iterable[tuple[str, int]]) -> None:
        """`samples` holds (string, 1 for a secret or 0 for an ordinary string)."""
        size = len(_ALPHABET) + 1
        counts = np.full((2, size, size), 0.5)
        for text, label in samples:
            codes = _codes(text)
            np.add.at(counts[label], (codes[:-1], codes[1:]), 1)
        chance = np.log(counts / counts.sum(axis=2, keepdims=True))
        self.ratio = chance[1] - chance[0]

    def score(self, token: str) -> float:
        """Log-likelihood ratio per character; above 0 it looks more like a secret."""
        codes = _codes(token)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if token else 0.0

    def stretches(self, token: str) -> list[tuple[int, int]]:
        """(start, end) of the parts that look like secrets, by start.

        A token that scores as a secret throughout is one part. Otherwise the
        best stretch is taken, widened to the joints around it, and what lies
        before and after it is searched again.
        """
        found, left = [], [(0, len(token))]
        codes = _codes(token)
        above = self.ratio[codes[:-1], codes[1:]] - MIN_RATIO
        while left:
            start, end = left.pop()
            if end - start < MIN_LENGTH:
                continue
            total = np.concatenate(([0.0], np.cumsum(above[start:end])))
            if total[-1] >= 0:
                found.append((start, end))
                continue
            # The highest sum up to each end, over stretches that are long enough.
            before = total[:len(total) - MIN_LENGTH]
            gain = total[MIN_LENGTH:] - np.minimum.accumulate(before)
            last = int(gain.argmax())
            if gain[last] < 0:
                continue
            a, b = start + int(before[:last + 1].argmin()), start + last + MIN_LENGTH
            a = max((m.end() for m in _JOINT.finditer(token, start, a)), default=start)
            joint = _JOINT.search(token, b, end)
            b = joint.start() if joint else end
            found.append((a, b))
            left += [(start, a), (b, end)]
        return sorted(found)


def random_strings(count: int = 3000, seed: int = 3) -> list[str]:
    """Made-up secrets: random strings over the alphabets that keys are written in."""
    rng = np.random.default_rng(seed)
    alphabets = ("0123456789abcdef", _ALPHABET[:62], _ALPHABET[:64], _ALPHABET[26:62])
    return ["".join(rng.choice(list(alphabets[i % len(alphabets)]), int(rng.integers(16, 49))))
            for i in range(count)]


# Common words of identifiers, so that a small or foreign corpus also teaches them.
IDENTIFIER_WORDS = (
    "get set value name index count user data file path read write open close start end first last "
    "next list item table column query result error message request response config option default "
    "ordinary identifier create update delete insert select order group filter total number string").split()


def joined_words(words: list[str], count: int = 3000, seed: int = 4) -> list[str]:
    """Identifiers made of ordinary words: camelCase, snake_case, kebab-case, with numbers."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count if words else 0):
        some = [words[j] for j in rng.integers(0, len(words), 3)]
        out.append(("_", "-", "/", "")[i % 4].join(w.title() if i % 4 == 3 else w for w in some)
                   + (str(rng.integers(1, 2030)) if i % 5 == 0 else ""))
    return out


# Words of product names and system paths, which mix capitals, letters and numbers.
PRODUCT_WORDS = (
    "Phone Pad Book Watch Galaxy Pixel Note Tab Surface Station Box Switch Cam Drive Core Pro Max Plus Mini Ultra Lite "
    "Air Case Cover Leather Glass Cable Charger Edition Series Gen Inch Black Silver Wireless Bundle").split()
PATH_WORDS = (
    "usr lib bin etc var opt home tmp src dist build node modules site packages python java linux gnu x86_64 amd64 "
    "arm64 aarch64 darwin win32 generic release debug v1 v2 utf8 mp4 h264 sha256 base64 log cache img").split()


def ordinary_strings(count: int = 3000, seed: int = 7) -> list[str]:
    """Made-up product names and system paths, with numbers between their words."""
    rng = np.random.default_rng(seed)
    out = []
    for i in range(count):
        words, joint = ((PRODUCT_WORDS, ""), (PATH_WORDS, "/"), (PATH_WORDS, "-"), (PATH_WORDS, "_"))[i % 4]
        some = [str(w) for w in rng.choice(words, 4)]
        some.insert(int(rng.integers(1, 5)), str(rng.integers(1, 10 ** int(rng.integers(1, 5)))))
        out.append(joint.join(some))
    return out


def labelled_samples(docs: DataFrame, rows: int = TRAINING_DOCS, words_taken: int = TRAINING_WORDS) -> list[tuple[str, int]]:
    """Labelled strings: values of fixed-form secrets and random strings, against
    the words of at most `rows` documents (the first by a hash of their text) and
    identifiers joined from them, product names and paths. Of the words, every
    n-th is taken so that about `words_taken` are left."""
    read = docs.select(F.col("text").cast("string").alias("t")).where("t is not null")
    read = read.select("t", F.xxhash64("t").alias("h"))
    # Only hashes are sorted; the texts are fetched once the few are chosen.
    chosen = read.select("h").distinct().orderBy("h").limit(rows)
    texts = [r[0] for r in read.join(F.broadcast(chosen), "h").groupBy("h").agg(F.min("t").alias("t"))
             .orderBy("h").select("t").collect()]
    secrets, words = [], []
    for text in texts:
        spans = pattern_spans(text)
        secrets += [re.split(r"[:=\x20\"']+", text[a:b])[-1] for _, a, b in spans]
        for a, b in zip([0, *[s[2] for s in spans]], [*[s[1] for s in spans], len(text)], strict=True):
            words += [w for w in re.findall(r"[A-Za-z]{3,}", text[a:b])]
    return ([(s, 1) for s in secrets + random_strings()]
            + [(w, 0) for w in words[:: max(1, len(words) // words_taken)] + joined_words(words)
               + joined_words(IDENTIFIER_WORDS, seed=6) + ordinary_strings()])


def find_secrets(text: str | None, models: StringModels) -> tuple[list[Span], list[Span]]:
    """(pattern spans, further spans that look random, of kind "random"); null is empty.

    Pattern spans, UUIDs and times are cut out of a token before it is judged. What looks random
    must hold a digit or mixed case, as words in an unknown language can also
    look unusual; in a stretch of a longer token, one of its words must.
    """
    text = text or ""
    base = pattern_spans(text)
    more = []
    tokens = list(_TOKEN.finditer(text))
    cuts = sorted([(a, b) for _, a, b in base] + [m.span() for m in _PUBLIC.finditer(text)]) if tokens else []
    passed = 0
    for m in tokens:
        start = m.start()
        while passed < len(cuts) and cuts[passed][1] <= start:
            passed += 1
        for a, b in [*cuts[passed:bisect_left(cuts, (m.end(),))], (m.end(), m.end())]:
            piece = text[start:max(start, a)]
            for first, last in models.stretches(piece):
                part = piece[first:last]
                words = [part] if part == piece else _JOINT.split(part)
                if not all(w.isalpha() and (w[1:].islower() or w.isupper()) for w in words if w[1:]):
                    more.append(("random", start + first, start + last))
            start = max(start, b)
    return base, more


def spans_text(spans: Iterable[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def secret_spans(docs: DataFrame, models: StringModels) -> DataFrame:
    """(doc_id, base, spans) of every row: `base` holds the pattern spans and
    `spans` all of them, as kind:start:end by start."""

    def run(batch: pa.RecordBatch) -> dict:
        found = [find_secrets(t, models) for t in batch.column("text").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "base": [spans_text(b) for b, _ in found],
                "spans": [spans_text(sorted(b + m, key=_by_start)) for b, m in found]}

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                     run, "doc_id bigint, base string, spans string")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = read_source(spark, tables_dir, "documents")
    found = secret_spans(docs, StringModels(labelled_samples(docs)))
    counts = [F.regexp_count("base", F.lit(rf"(^|,){k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
