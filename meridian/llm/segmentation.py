"""Encode texts as several different SentencePiece segmentations each, and decode them again.

A text has very many ways to be cut into pieces of a vocabulary. Each way has a probability, the
product of its pieces' shares. For every text the job draws the first ``samples`` of a random order
in which likelier segmentations tend to come first, without repeats: each segmentation's log
probability gets its own Gumbel noise, and the highest sums win. A best-first search finds them
without looking at all others. It keeps groups of segmentations that share their first pieces, knows
the highest sum of each group, and opens the best group next.

The lattices of all words of a batch are built together, and all texts of a batch take their steps
together, as array operations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from xxhash import xxh3_64_intdigest

from meridian.llm.shared import read_table, small_batches

#: Texts are encoded together up to this many bytes.
BYTES_AT_ONCE = 1_000_000
#: No piece spans two of these parts, so each part has a lattice of its own.
_PARTS = re.compile(rb" *[^ \n]+| +|\n")
#: Ends every part; this byte occurs in no UTF-8 text.
_END = b"\xff"


class Vocabulary:
    """Pieces of a SentencePiece model as a prefix tree over bytes, with log shares by rank."""

    def __init__(self, model: bytes, smoothing: float = 1.0) -> None:
        model = SentencePieceProcessor(model_proto=model)
        size = model.get_piece_size()
        usual = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        total = sum(1 / (rank + 2) for rank in range(size))
        self.shares = np.full(size, smoothing * -np.log((size + 2) * total))
        self.texts = [b""] * size
        children: list[dict[int, int]] = [{}]
        piece_at = [-1]
        for rank, i in enumerate(sorted(usual, key=model.get_score, reverse=True)):
            self.shares[i] = smoothing * -np.log((rank + 2) * total)
            self.texts[i] = model.id_to_piece(i).replace("\u2581", " ").encode()
            if b" " in self.texts[i].lstrip(b" "):
                raise ValueError(f"piece {i} spans several words: {self.texts[i]!r}")
            node = 0
            for byte in self.texts[i]:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece_at.append(-1)
                node = children[node][byte]
            piece_at[node] = i
        self.byte_pieces = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for b, i in enumerate(self.byte_pieces):
            self.texts[i] = bytes([b])
        self.sizes = np.array([len(text) for text in self.texts])
        self.offsets, self.letters = np.cumsum(self.sizes) - self.sizes, np.frombuffer(b"".join(self.texts), np.uint8)
        self.piece_at = np.array(piece_at)
        inner = [node for node, own in enumerate(children) if own]
        self.row = np.zeros(len(children), np.int32)
        self.row[inner] = np.arange(1, len(inner) + 1)
        self.next = np.zeros((len(inner) + 1, 256), np.int32)
        for node in inner:
            self.next[self.row[node], list(children[node])] = list(children[node].values())

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation, without the space that encoding puts in front."""
        sizes = self.sizes[ids]
        shift = self.offsets[ids] - np.cumsum(sizes) + sizes
        return self.letters[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()[1:].decode()


class Lattices:
    """All ways from each position of some parts to later positions, with their chances.

    Ways are sorted by position; those from position ``p`` are ``first[p] .. first[p + 1] - 1``.
    """

    def __init__(self, parts: list[bytes], vocabulary: Vocabulary) -> None:
        data = np.frombuffer(_END.join(parts) + _END, np.uint8)
        stops = np.flatnonzero(data == _END[0])
        self.begin = np.concatenate([[0], stops[:-1] + 1])
        start, end, piece = self._pieces(data, vocabulary)
        left = np.repeat(stops, stops - self.begin + 1) - np.arange(len(data))
        order = np.argsort(start * (1 << 20) + end - start)
        self.start, self.end, self.piece = start[order], end[order], piece[order]
        share = vocabulary.shares[self.piece]
        left = left[self.start]
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        start, end, sorted_share, left = self.start[order], self.end[order], share[order], left[order]
        new = np.flatnonzero(np.diff(start, prepend=-1))
        levels = np.append(np.flatnonzero(np.diff(left[new], prepend=-1)), len(new))
        bounds = np.append(new, len(start))
        after = np.zeros(len(data))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            ways = slice(bounds[a], bounds[b])
            after[start[new[a:b]]] = np.logaddexp.reduceat(sorted_share[ways] + after[end[ways]], new[a:b] - bounds[a])
        self.log = np.minimum(share + after[self.end] - after[self.start], 0.0)
        self.first = np.searchsorted(self.start, np.arange(len(data) + 1))
        self.ahead = np.concatenate([[0.0], np.cumsum(np.exp(self.log))])
        self.before = self.ahead[self.first]
        single = np.diff(self.first)[self.start] == 1
        with np.errstate(divide="ignore"):
            self.others = np.where(single, -np.inf, np.log(-np.expm1(self.log)))
        self.stop = data == _END[0]

    @staticmethod
    def _pieces(data: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece that occurs, and of bytes of characters that no piece covers."""
        heads = (data & 0xC0) != 0x80
        at, node, depth = np.flatnonzero(heads & (data != _END[0])), None, 0
        node = np.zeros(len(at), np.int32)
        width = np.diff(np.append(np.flatnonzero(heads), len(data)))
        sizes = np.repeat(width, width)
        covered = np.zeros(len(data), bool)
        found = []
        while len(at):
            node = vocabulary.next[vocabulary.row[node], data[at + depth]]
            alive = node > 0
            at, node, depth = at[alive], node[alive], depth + 1
            piece = vocabulary.piece_at[node]
            hit = piece >= 0
            found.append((at[hit], at[hit] + depth, piece[hit]))
            covered[at[hit & (sizes[at] == depth)]] = True
        head = np.maximum.accumulate(np.where(heads, np.arange(len(data)), 0))
        rest = np.flatnonzero(~covered[head] & (data != _END[0]))
        found.append((rest, rest + 1, vocabulary.byte_pieces[data[rest]]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def walk(self, places: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each place to the end of its part: the ways taken, in order, and how many each took.

        A place's random numbers depend on its seed alone. The last, longest piece is tried first, since
        it mostly is the likeliest.
        """
        counts, rounds = np.zeros(len(places), np.int64), []
        going = np.flatnonzero(~self.stop[places])
        places = places[going]
        while len(going):
            low = self.before[places]
            target = low + _uniform(seeds[going], len(rounds)) * (self.before[places + 1] - low)
            way = self.first[places + 1] - 1
            late = np.flatnonzero(self.ahead[way] > target)
            while len(late):
                way[late] -= 1
                late = late[(self.ahead[way[late]] > target[late]) & (way[late] > self.first[places[late]])]
            rounds.append((going, way))
            counts[going] += 1
            places = self.end[way]
            more = ~self.stop[places]
            going, places = going[more], places[more]
        ways, offsets = np.empty(counts.sum(), np.int64), np.cumsum(counts) - counts
        for i, (who, way) in enumerate(rounds):
            ways[offsets[who] + i] = way
        return ways, counts


def _uniform(seeds: np.ndarray, turn: int) -> np.ndarray:
    """Numbers from 0 up to 1 by hashing each seed with the number of the turn."""
    x = seeds + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53


class Segmentation(NamedTuple):
    """Piece ids, their log probability, and the log chance that the sample holds this segmentation."""

    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class _Search:
    """The search of one text: segmentations found, and groups still closed by their highest sum."""

    def __init__(self, parts: np.ndarray, seed: int) -> None:
        self.parts, self.draw = parts, np.random.default_rng(seed)
        self.best, self.found, self.groups = -np.log(self.draw.exponential()), [], []

    def add(self, ways: np.ndarray, lattices: Lattices, samples: int, at: int = 0, taken: tuple[int, ...] = ()) -> None:
        """Take in a segmentation that left an earlier one at step ``at``, where ``taken`` were gone before."""
        logs = lattices.log[ways]
        self.found.append((lattices.piece[ways], logs.sum()))
        before = np.cumsum(logs) - logs
        shares = before[at:] + lattices.others[ways[at:]]
        if taken:
            left = self._left(ways[at], (*taken, ways[at]), lattices)
            shares[0] = before[at] + np.log(left[1].sum()) if left[0] else -np.inf
        highest = shares - np.log(np.exp(shares - self.best) + self.draw.exponential(size=len(shares)))
        wanted = samples - len(self.found) + 1
        top = np.argpartition(-highest, wanted - 1)[:wanted] if wanted < len(highest) else np.arange(len(highest))
        for i in top[highest[top] > -np.inf].tolist():
            gone = (*(taken if i == 0 else ()), int(ways[at + i]))
            heappush(self.groups, (-highest[i], len(self.found), at + i, gone, ways))

    @staticmethod
    def _left(way: int, taken: tuple[int, ...], lattices: Lattices) -> tuple[list[int], np.ndarray]:
        place = lattices.start[way]
        ways = [w for w in range(lattices.first[place], lattices.first[place + 1]) if w not in taken]
        return ways, np.exp(lattices.log[ways])

    def open(self, lattices: Lattices) -> tuple[np.ndarray, int, tuple[int, ...]]:
        """The first steps of the next segmentation, the last of which is new, its number, and what was taken there."""
        best, _, at, taken, ways = heappop(self.groups)
        self.best = -best
        left, chances = self._left(ways[at], taken, lattices)
        way = self.draw.choice(left, p=chances / chances.sum())
        return np.append(ways[:at], way), at, taken


class Sampler:
    """Draws different segmentations of texts in the order of their perturbed log probabilities."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary

    def sample(self, texts: Sequence[str], seeds: Sequence[int], samples: int) -> list[list[Segmentation]]:
        """Up to ``samples`` different segmentations per text, fewer only if a text has no more."""
        index: dict[bytes, int] = {}
        numbers = [[index.setdefault(p, len(index)) for p in _PARTS.findall(b" " + t.encode())] if t else [] for t in texts]
        lattices = Lattices(list(index) or [b" "], self.vocabulary)
        searches = [_Search(lattices.begin[np.array(n, np.int64)], seed) for n, seed in zip(numbers, seeds, strict=True)]
        active = [s for s, n in zip(searches, numbers, strict=True) if n]
        for search, ways in zip(active, self._finish(lattices, active, [s.parts for s in active]), strict=True):
            search.add(ways, lattices, samples)
        for _ in range(samples - 1):
            active = [s for s in active if s.groups]
            opened = [s.open(lattices) for s in active]
            rests = []
            for search, (ways, *_) in zip(active, opened, strict=True):
                ended = np.count_nonzero(lattices.stop[lattices.end[ways[:-1]]])
                rests.append(np.append(lattices.end[ways[-1]], search.parts[ended + 1 :]))
            for search, (ways, at, taken), rest in zip(active, opened, self._finish(lattices, active, rests), strict=True):
                search.add(np.concatenate([ways, rest]), lattices, samples, at, taken)
        return [self._result(search) for search in searches]

    @staticmethod
    def _finish(lattices: Lattices, searches: list[_Search], places: list[np.ndarray]) -> list[np.ndarray]:
        """Walk on from the given places of every text."""
        if not searches:
            return []
        sizes = [len(own) for own in places]
        slots = np.concatenate([np.arange(n, dtype=np.uint64) for n in sizes]) * np.uint64(0xD1342543DE82EF95)
        seeds = np.array([int(search.draw.integers(1 << 63)) for search in searches], np.uint64)
        ways, counts = lattices.walk(np.concatenate(places), slots + np.repeat(seeds, sizes))
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        return np.split(ways, ends[:-1])

    @staticmethod
    def _result(search: _Search) -> list[Segmentation]:
        if not search.found:
            return [Segmentation(np.empty(0, np.int64), 0.0, 0.0)]
        limit = -search.groups[0][0] if search.groups else -np.inf
        return [Segmentation(ids, float(p), _log_inclusion(p - limit)) for ids, p in search.found]


def _log_inclusion(excess: float) -> float:
    """Log chance that Gumbel noise lifts a segmentation over the best one left out."""
    return float(excess if excess < -30 else np.log(-np.expm1(-np.exp(min(excess, 700)))))


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``BYTES_AT_ONCE`` in all."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= BYTES_AT_ONCE or i + 1 == len(texts):
            yield start, i + 1
            start, size = i + 1, 0


def sampled_segmentations(docs: DataFrame, model_file: str, samples: int = 2, smoothing: float = 1.0, seed: int = 1) -> DataFrame:
    """``samples`` different segmentations of every text.

    Returns ``doc_id``, ``sample`` (from 1, in order of the draw), ``ids`` (array of piece ids),
    ``log_probability``, ``log_inclusion`` and ``restored``, which says that decoding ``ids`` gives the text
    again. Weighted by the inverse of the inclusion chance, samples stand for all segmentations.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``model_file`` is a SentencePiece
    model with byte pieces, of any kind: only its pieces and their ranks count. ``smoothing`` below 1
    makes rare segmentations likelier. The draw depends on ``doc_id``, the text and ``seed``, so reruns
    agree and repeated rows get the same samples. Null and empty texts have one segmentation
    without pieces; a text that can be cut in fewer ways than ``samples`` gets all of them once. An
    empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model, smoothing)
        sampler = Sampler(vocabulary)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for start, end in _blocks(texts):
                own = texts[start:end]
                found = sampler.sample(own, [xxh3_64_intdigest(f"{seed}:{key}") for key in keys[start:end]], samples)
                rows = [
                    (key, number, s.ids, s.log_probability, s.log_inclusion, vocabulary.decode(s.ids) == text)
                    for key, text, several in zip(keys[start:end], own, found, strict=True)
                    for number, s in enumerate(several, 1)
                ]
                key, number, lists, *rest = zip(*rows, strict=True)
                ends = np.cumsum([0, *map(len, lists)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(lists).astype(np.int32)))
                columns = [pa.array(key, pa.int64()), pa.array(number, pa.int32()), ids, *map(pa.array, rest)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "sample", "ids", "log_probability", "log_inclusion", "restored"])

    schema = "doc_id long, sample int, ids array<int>, log_probability double, log_inclusion double, restored boolean"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    return sampled_segmentations(read_table(spark, data_dir, "documents"), default_model())
