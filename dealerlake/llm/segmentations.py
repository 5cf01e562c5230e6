"""Sampled SentencePiece encodings without replacement, and decoding.

A text has many segmentations into vocabulary pieces. This operator draws
distinct ones for each document, as used to make a model robust to how text
is cut (subword regularisation), and tells how likely each draw was.

The segmentations of a text are the paths of a lattice whose edges are
pieces. Adding Gumbel noise to the log-probability of every path and taking
the k highest draws k paths without replacement. The lattice has far too many
paths to perturb one by one, so the search works from the top, as A-star
does: the highest perturbed value of a set of paths has a known law, and the
set splits, after its best path is taken, into the sets of paths that leave
that path at one edge. A queue of sets by their highest value gives one path
after another.

Random numbers are a hash of the document's key and the place in the text,
so a document gets the same draws on every run and in any batch.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import map_texts, read_source

SAMPLES = 2
SHARPNESS = 1.0        # exponent of the piece probabilities; larger draws likelier paths
UNKNOWN_WEIGHT = -20.0  # log-weight of a character outside the vocabulary
CACHED_NODES = 800_000
SLICE_CHARS = 800_000
MODEL_FILE = "piece_bpe_32k.model"
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


@dataclass
class Vocabulary:
    """Pieces with their log-weights; spaces are written as spaces."""

    pieces: dict[str, tuple[int, float]]
    texts: list[bytes]
    byte_ids: list[int]
    longest: int = field(init=False)
    units: re.Pattern = field(init=False)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        # Texts fall into units that no piece crosses: a word with the spaces
        # before it, or a line feed. Their lattices are independent.
        crossing = any(re.search(r"[^ ] |\n.|.\n", p, re.S) for p in self.pieces)
        self.units = re.compile(r".+" if crossing else r" *[^ \n]+|\n| +", re.S)


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model with byte fallback.

    Models trained by merging give each piece its rank instead of a
    log-probability; those pieces are weighted by Zipf's law, 1 / rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, texts, byte_ids = {}, [], [0] * 256
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    ranked = min(scores) < -1000  # no log-probability of a piece is that low
    for i, score in enumerate(scores):
        piece = model.id_to_piece(i)
        byte = _BYTE.fullmatch(piece)
        if model.is_byte(i) and byte:
            byte_ids[int(byte[1], 16)] = i
            texts.append(bytes([int(byte[1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            piece = piece.replace("▁", " ")
            pieces[piece] = (i, -math.log(2 + len(pieces)) if ranked else score)
            texts.append(piece.encode("utf-8"))
    return Vocabulary(pieces, texts, byte_ids)


def decode_all(ids: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> list[str]:
    """The texts of encodings laid end to end, each up to its place in `ends`.

    Reverses every segmentation exactly.
    """
    taken = pa.array(vocabulary.texts, pa.large_binary()).take(pa.array(ids, pa.int32()))
    _, offsets, data = taken.buffers()
    at = np.frombuffer(offsets, np.int64)[np.concatenate([[0], ends])]
    return [data[a + 1:b].to_pybytes().decode("utf-8", "surrogatepass") if b > a else ""
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)] if data else [""] * len(ends)


class PieceTree:
    """The vocabulary as a letter tree that reads many texts at once.

    The branches of all nodes share one table: a node's branch for a letter
    lies at the node's shift plus the letter's number, and names its owner.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]]) -> None:
        branches: list[dict[str, int]] = [{}]
        ends: list[tuple[int, float]] = [(-1, 0.0)]
        for text, end in pieces.items():
            node = 0
            for letter in text:
                if letter not in branches[node]:
                    branches[node][letter] = len(branches)
                    branches.append({})
                    ends.append((-1, 0.0))
                node = branches[node][letter]
            ends[node] = end
        letters = sorted({c for text in pieces for c in text})
        self.letter = np.zeros(0x110000, np.int32)  # 0: in no piece
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        room = 8 * len(branches) + 2 * len(letters) + 2
        self.shift = np.zeros(len(branches), np.int64)
        self.owner = np.full(room, -1, np.int32)
        self.next = np.zeros(room, np.int32)
        rng = np.random.default_rng(1)
        for node in sorted(range(len(branches)), key=lambda n: -len(branches[n])):
            if branches[node]:
                at = self.letter[[ord(c) for c in branches[node]]]
                while True:
                    shift = int(rng.integers(0, room - len(letters) - 1))
                    if (self.owner[shift + at] < 0).all():
                        break
                self.shift[node] = shift
                self.owner[shift + at] = node
                self.next[shift + at] = list(branches[node].values())
        self.piece = np.array([e[0] for e in ends], np.int32)
        self.weight = np.array([e[1] for e in ends])


class Lattices:
    """The lattices of text units, as arrays over all their nodes.

    A node is a place in a unit. Its outgoing edges lie side by side, with the
    chance that a path through the node takes them, which already counts every
    way to go on.
    """

    def __init__(self, tree: PieceTree, byte_ids: list[int], sharpness: float) -> None:
        self.tree, self.byte_ids, self.sharpness = tree, byte_ids, sharpness
        self.clear()

    def clear(self) -> None:
        self.roots: dict[str, int] = {}
        # Node 0 stands before all others and belongs to no unit.
        self.first = np.array([0, 1])            # first edge of each node
        self.node = np.zeros(1, np.int32)        # node of each edge
        self.piece = np.zeros(1, np.int32)
        self.after = np.array([-1])              # next node, or -1 at the unit's end
        self.reach = np.ones(1)                  # node + cumulative chance, rising over all edges
        self.chance = np.zeros(1)                # log-chance

    def add(self, units: list[str]) -> None:
        """Build the lattices of new, different units together."""
        size = np.array([len(u) for u in units], np.int64)
        start = np.cumsum(size) - size
        codes = np.frombuffer("".join(units).encode("utf-32-le", "surrogatepass"), np.uint32)
        total = len(codes)
        left = np.repeat(start + size, size) - np.arange(total)  # letters up to the unit's end
        at, length, piece, weight, rank = self._edges(self.tree.letter[codes], left)
        degree = np.bincount(at, minlength=total)
        # Number the places by their distance to the end: each then needs only
        # places before it, and all of one distance are done at once.
        order = np.argsort(left.astype(np.uint16) if left.max() < 2 ** 16 else left, kind="stable")
        place = np.empty(total + 1, np.int64)
        place[order] = np.arange(total)
        place[total] = -1
        first = np.concatenate([[0], np.cumsum(degree[order])])
        slot = first[place[at]] + rank
        to = np.empty(len(at), np.int64)
        to[slot] = place[np.where(length == left[at], total, at + length)]
        score, pieces = np.empty(len(at)), np.empty(len(at), np.int32)
        score[slot], pieces[slot] = weight, piece
        ways = np.zeros(total + 1)  # log-weight of all paths on; the last entry is the end's
        steps = np.concatenate([[0], np.cumsum(np.bincount(left)[1:])])
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            if a == b:
                continue
            some = slice(first[a], first[b])
            score[some] += ways[to[some]]
            heads = first[a:b] - first[a]
            top = np.maximum.reduceat(score[some], heads)
            each = np.repeat(np.arange(b - a), first[a + 1:b + 1] - first[a:b])
            ways[a:b] = top + np.log(np.add.reduceat(np.exp(score[some] - top[each]), heads))
            score[some] -= ways[a:b][each]
        base = len(self.first) - 1
        reach = base + np.cumsum(np.exp(score))
        reach[first[1:] - 1] = base + np.arange(1, total + 1)
        after = np.where(to >= 0, to + base, -1)
        # Characters outside the vocabulary are spelt in bytes, on nodes of their own.
        spelt: list[tuple[int, int]] = []
        for edge in np.flatnonzero(pieces < 0):
            raw = chr(codes[order[np.searchsorted(first, edge, "right") - 1]]).encode("utf-8", "surrogatepass")
            pieces[edge], *more = [self.byte_ids[b] for b in raw]
            node = base + total + len(spelt)
            if more:
                spelt += [(b, after[edge] if n == len(more) else node + n) for n, b in enumerate(more, 1)]
                after[edge] = node
        extra = len(spelt)
        self.roots.update(zip(units, (place[start] + base).tolist(), strict=True))
        self.piece = np.concatenate([self.piece, pieces, np.array([s[0] for s in spelt], np.int32)])
        self.after = np.concatenate([self.after, after, np.array([s[1] for s in spelt], np.int64)])
        self.reach = np.concatenate([self.reach, reach, base + total + np.arange(1.0, extra + 1)])
        self.chance = np.concatenate([self.chance, score, np.zeros(extra)])
        self.first = np.concatenate([self.first, self.first[-1] + first[1:],
                                     self.first[-1] + first[-1] + np.arange(1, extra + 1)])
        made = np.diff(self.first[base:])
        self.node = np.concatenate([self.node, np.repeat(
            np.arange(base, base + len(made), dtype=np.int32), made)])

    def _edges(self, letters: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """(place, length, piece or -1, log-weight, rank at the place) of every edge."""
        tree, found = self.tree, []
        rank = np.zeros(len(letters), np.int64)
        at, node, length = np.arange(len(letters)), np.zeros(len(letters), np.int64), 1
        while len(at):
            slot = tree.shift[node] + letters[at + length - 1]
            on = tree.owner[slot] == node
            at, node = at[on], tree.next[slot[on]]
            full = tree.piece[node] >= 0
            place, end = at[full], node[full]
            found.append((place, np.full(len(place), length), tree.piece[end],
                          tree.weight[end] * self.sharpness, rank[place]))
            rank[place] += 1
            if length == 1:
                odd = np.flatnonzero(rank == 0)
                found.append((odd, np.ones(len(odd), int), np.full(len(odd), -1),
                              np.full(len(odd), UNKNOWN_WEIGHT), rank[odd]))
                rank[odd] = 1
            on = left[at] > length
            at, node, length = at[on], node[on], length + 1
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))


_STEP = 0x9E3779B97F4A7C15


def _hash(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers (the finaliser of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1."""
    return ((_hash(keys) >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52


def _keys(key: int, purpose: int, count: np.ndarray | int = 0) -> np.ndarray:
    """Keys for the random numbers of one document and purpose; they wrap at 64 bits."""
    return np.atleast_1d(np.uint64((key + (purpose << 40) * _STEP) % 2 ** 64)
                         + np.asarray(count, np.uint64) * np.uint64(_STEP))


@dataclass
class _Search:
    """The queue of one document."""

    key: int
    units: slice                                        # the document's units in the slice
    paths: list[np.ndarray] = field(default_factory=list)   # edges of each path taken
    places: list[np.ndarray] = field(default_factory=list)  # unit of each edge
    values: list[float] = field(default_factory=list)       # perturbed log-chance
    queue: list[tuple] = field(default_factory=list)        # (-value, path, edge, edges shut)


class Sampler:
    """Draws distinct segmentations of texts."""

    def __init__(self, vocabulary: Vocabulary, samples: int = SAMPLES, sharpness: float = SHARPNESS) -> None:
        self.units, self.samples = vocabulary.units, samples
        self.lattices = Lattices(PieceTree(vocabulary.pieces), vocabulary.byte_ids, sharpness)

    def __getstate__(self) -> dict:
        """Tasks get the tree, and build lattices of their own."""
        held = self.lattices
        return {"units": self.units, "samples": self.samples,
                "lattices": Lattices(held.tree, held.byte_ids, held.sharpness)}

    def _draw(self, nodes: np.ndarray, drawn: np.ndarray) -> np.ndarray:
        """The edge of each node that `drawn` falls to, tried from the longest piece down."""
        edge = self.first[nodes + 1] - 1
        more = np.flatnonzero(self.reach[edge - 1] >= drawn)
        while len(more):
            edge[more] -= 1
            more = more[self.reach[edge[more] - 1] >= drawn[more]]
        return edge

    def _walk(self, nodes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each node to its unit's end: the edges of all paths, and their counts."""
        count = np.zeros(len(nodes), np.int64)
        taken, active, step = [], np.arange(len(nodes)), 0
        while len(active):
            edge = self._draw(nodes, nodes + _uniform(keys))
            taken.append((active, edge))
            count[active] += 1
            nodes = self.after[edge]
            on = nodes >= 0
            active, nodes, keys = active[on], nodes[on], keys[on] + np.uint64(_STEP)
            step += 1
        start = np.cumsum(count) - count
        edges = np.empty(count.sum(), np.int64)
        for step, (active, edge) in enumerate(taken):
            edges[start[active] + step] = edge
        return edges, count

    def _split(self, docs: list[_Search], shut: list[tuple[int, ...]], at: np.ndarray) -> None:
        """Queue, for each document, the sets of paths that leave its last path at one
        of the edges from `at` on. `shut` has the edges already closed at `at`."""
        paths = [doc.paths[-1] for doc in docs]
        size = np.array([len(p) for p in paths])
        start = np.cumsum(size) - size
        flat = np.concatenate(paths)
        total = np.concatenate([[0], np.cumsum(self.chance[flat])])
        bound = np.array([doc.values[-1] for doc in docs])
        keys = np.concatenate([_keys(doc.key, 3 * len(doc.paths) - 2) for doc in docs])
        left, width = np.flatnonzero(size), 64
        while len(left):
            # A set's chance falls with every edge before it. Noise from 52 random
            # bits stays under 37, so sets 100 below the first can't come next.
            place = at[left, None] + np.arange(width)
            where = np.minimum(start[left, None] + place, start[left, None] + size[left, None] - 1)
            before = total[where] - total[start[left], None]
            done = (before[:, -1] - before[:, 0] < -100) | (at[left] + width >= size[left])
            rows, place, where, before = left[done], place[done], where[done], before[done]
            left, width = left[~done], 4 * width
            edge = flat[where]
            node = self.lattices.node[edge]
            gone, choices = np.exp(self.chance[edge]), self.first[node + 1] - self.first[node]
            for i, row in enumerate(rows):
                if shut[row]:
                    gone[i, 0] += np.exp(self.chance[list(shut[row])]).sum()
                    choices[i, 0] -= len(shut[row])
            mass = before + np.log(np.maximum(1 - gone, 1e-15))
            drawn = _uniform(keys[rows, None] + place.astype(np.uint64) * np.uint64(_STEP))
            value = mass - np.log(np.exp(np.minimum(mass - bound[rows, None], 700)) - np.log(drawn))
            value[(choices == 1) | (place >= size[rows, None])] = -np.inf
            best = np.argsort(-value, axis=1, kind="stable")[:, :self.samples + 1]
            tops = np.take_along_axis(value, best, axis=1).tolist()
            for row, columns, values in zip(rows.tolist(), best.tolist(), tops, strict=True):
                doc = docs[row]
                for i, v in zip(columns, values, strict=True):
                    if v > -np.inf:
                        leave = int(at[row]) + i
                        closed = (int(paths[row][leave]),)
                        heapq.heappush(doc.queue, (-v, len(doc.paths) - 1, leave,
                                                   shut[row] + closed if i == 0 else closed))

    def encode(self, texts: list[str | None], keys: np.ndarray) -> list[list[tuple[np.ndarray, float, float]]]:
        """For each text its samples, best first: (piece ids, log-chance, log-score of inclusion).

        A text with fewer segmentations than asked gives all of them; an
        empty or null text gives one, without pieces.
        """
        lattices = self.lattices
        if len(lattices.first) > CACHED_NODES:
            lattices.clear()
        split = [self.units.findall(" " + text) if text else [] for text in texts]
        units = list(chain.from_iterable(split))
        roots = np.fromiter(map(lattices.roots.get, units, repeat(-1)), np.int64, len(units))
        unseen = np.flatnonzero(roots < 0)
        if len(unseen):
            new = [units[i] for i in unseen.tolist()]
            lattices.add(list(dict.fromkeys(new)))
            roots[unseen] = list(map(lattices.roots.get, new))
        docs, begin = [], 0
        for own, key in zip(split, _hash(keys.astype(np.uint64)).tolist(), strict=True):
            docs.append(_Search(key, slice(begin, begin + len(own))))
            begin += len(own)
        self.first, self.after, self.reach = lattices.first, lattices.after, lattices.reach
        self.chance, piece = lattices.chance, lattices.piece
        for sample in range(self.samples):
            # What every document still has to draw: (document, kept edges, their units, nodes, units).
            todo = []
            for doc in docs:
                if not sample:
                    doc.values.append(-math.log(-math.log(_uniform(_keys(doc.key, 0))[0])))
                    units = np.arange(doc.units.start, doc.units.stop)
                    todo.append((doc, np.empty(0, np.int64), units[:0], roots[doc.units], units, (), 0))
                elif doc.queue:
                    value, path, at, shut = heapq.heappop(doc.queue)
                    doc.values.append(-value)
                    node = lattices.node[doc.paths[path][at]]
                    open_edges = np.array([e for e in range(self.first[node], self.first[node + 1])
                                           if e not in shut])
                    share = np.cumsum(np.exp(self.chance[open_edges]))
                    drawn = _uniform(_keys(doc.key, 3 * sample + 2))[0]
                    edge = open_edges[min(np.searchsorted(share, drawn * share[-1]), len(share) - 1)]
                    unit = doc.places[path][at]
                    kept = np.append(doc.paths[path][:at], edge)
                    places = doc.places[path][:at + 1]
                    units = np.arange(unit + 1, doc.units.stop)
                    nodes = roots[unit + 1:doc.units.stop]
                    if self.after[edge] >= 0:
                        units, nodes = np.append(unit, units), np.append(self.after[edge], nodes)
                    todo.append((doc, kept, places, nodes, units, shut, at))
            if not todo:
                break
            units = np.concatenate([t[4] for t in todo])
            seeds = _hash(np.concatenate([_keys(t[0].key, 3 * sample + 3, t[4] - t[0].units.start)
                                          for t in todo]))
            edges, count = self._walk(np.concatenate([t[3] for t in todo]), seeds)
            places = np.repeat(units, count)
            ends = np.cumsum([0, *count])[np.cumsum([0, *(len(t[3]) for t in todo)])]
            for (doc, kept, held, *_), a, b in zip(todo, ends[:-1], ends[1:], strict=True):
                doc.paths.append(np.concatenate([kept, edges[a:b]]))
                doc.places.append(np.concatenate([held, places[a:b]]))
            self._split([t[0] for t in todo], [t[5] for t in todo], np.array([t[6] for t in todo]))
        out = []
        for doc in docs:
            chances = [float(self.chance[p].sum()) for p in doc.paths]
            # The value of the best path not drawn is the threshold of inclusion.
            scores = [_inclusion(c + doc.queue[0][0]) if doc.queue else 0.0 for c in chances]
            out.append([(piece[p], c, s) for p, c, s in zip(doc.paths, chances, scores, strict=True)])
        return out


def _inclusion(above: float) -> float:
    """log(1 - exp(-exp(above))): the log-chance that a Gumbel value beats the threshold."""
    return above if above < -30 else math.log(-math.expm1(-math.exp(min(above, 700))))


def sample_encodings(docs: DataFrame, vocabulary: Vocabulary, samples: int = SAMPLES,
                     sharpness: float = SHARPNESS, key: str | Column = "doc_id") -> DataFrame:
    """Up to `samples` distinct encodings of every row of `docs`.

    Returns (doc_id, sample from 1, pieces, log_chance, log_inclusion,
    restored). log_inclusion estimates how likely the encoding was to be
    among those drawn; weigh by its inverse for unbiased means. `restored`
    tells that decoding gave the text back. Rows with equal keys and texts
    get equal draws. A null text counts as empty and has one empty encoding.
    """
    sampler = Sampler(vocabulary, samples, sharpness)

    def run(batch: pa.RecordBatch) -> dict:
        texts = batch.column("text").to_pylist()
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        found = sampler.encode(texts, keys)
        each = [(i, n, *one) for i, some in enumerate(found) for n, one in enumerate(some, 1)]
        ids = batch.column("doc_id").to_pylist()
        sizes = np.cumsum([0, *(len(e[2]) for e in each)])
        pieces = np.concatenate([e[2] for e in each])
        decoded = decode_all(pieces, sizes[1:], vocabulary)
        return {"doc_id": [ids[e[0]] for e in each], "sample": [e[1] for e in each],
                "pieces": pa.ListArray.from_arrays(
                    pa.array(sizes, pa.int32()), pa.array(pieces, pa.int32())),
                "log_chance": [e[3] for e in each], "log_inclusion": [e[4] for e in each],
                "restored": [text == (texts[e[0]] or "") for text, e in zip(decoded, each, strict=True)]}

    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                        F.xxhash64(key).alias("key"))
    return map_texts(keyed, run, "doc_id bigint, sample int, pieces array<int>, log_chance double, "
                                 "log_inclusion double, restored boolean", max_chars=SLICE_CHARS)


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, sample, text) from encodings; null pieces give a null text."""

    def run(batches):
        for batch in batches:
            pieces = batch.column("pieces")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False))
            texts = decode_all(pieces.flatten().to_numpy(zero_copy_only=False), ends, vocabulary)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("sample"),
                 pa.array(texts, pa.string(), mask=pieces.is_null().to_numpy(zero_copy_only=False))],
                names=["doc_id", "sample", "text"])

    return encoded.select("doc_id", "sample", "pieces").mapInArrow(
        run, "doc_id bigint, sample int, text string")


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Sampled encodings of `docs` with the model file, by default the one in TOKENIZER_DIR."""
    return sample_encodings(docs, load_vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sampled encodings of every document."""
    return encode_documents(read_source(spark, tables_dir, "documents"))
