"""Passages of evaluation sets inside training texts, also with small edits.

An excerpt of ``m`` characters with at most ``e`` edits still shares
``m + 1 - q * (e + 1)`` of its q-grams, all near one diagonal between text and
excerpt. So shared q-grams are counted in overlapping bands of diagonals, only
bands that reach that number are aligned, and the alignment decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import grams
from dockpulse.llm.columns import whole_text

Q = 8
#: Edits allowed for each character of an excerpt.
EDIT_SHARE = 0.1
#: Evaluation texts are searched in blocks of about this many characters, so what a
#: task holds does not grow with the evaluation set.
BLOCK_CHARS = 4_000_000
#: Passages are searched by excerpts of this length, one of which starts every ``STEP_CHARS``,
#: so a quote of ``EXCERPT_CHARS + STEP_CHARS`` from anywhere in a passage holds a whole one.
EXCERPT_CHARS = 69
STEP_CHARS = 23
#: Shorter items are searched word for word, without edits: with some they would turn up anywhere.
SHORT_BYTES = 3 * Q
_TABLE_BITS = 22


def plain(text: Column) -> Column:
    """Lower-case letters and digits with single spaces for everything else."""
    return F.regexp_replace(F.lower(whole_text(text)), r"[^\p{L}\p{N}]+", " ")


def _codes(data: np.ndarray) -> np.ndarray:
    """Each eight neighbouring bytes as one number."""
    codes = data.astype(np.uint64)
    for width in (1, 2, 4):
        codes = codes[:-width] | (codes[width:] << np.uint64(8 * width))
    return codes


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


def _cuts(length: int) -> list[tuple[int, int]]:
    """Where the excerpts of a passage start and end.

    Besides the overlapping ones, some of even length cover the passage without
    overlap. If the whole passage has few enough edits, so has one of these.
    """
    last, parts = max(0, length - EXCERPT_CHARS), max(1, length // EXCERPT_CHARS)
    overlapping = {(start, min(start + EXCERPT_CHARS, length)) for start in (*range(0, last, STEP_CHARS), last)}
    return sorted(overlapping | {(i * length // parts, (i + 1) * length // parts) for i in range(parts)})


class PhraseIndex:
    """Short items by the hash of their words, for finding them word for word."""

    def __init__(self, items: list[tuple[int, str]]):
        self.by_length = {}
        for item, text in items:
            data = text.strip().encode()
            if 0 < len(data) < SHORT_BYTES:
                _, found = self._grams(np.frombuffer(data, np.uint8), np.array([0, len(data)]), n := data.count(b" ") + 1)
                self.by_length.setdefault(n, []).append((int(found[0]), item))
        for n, pairs in self.by_length.items():
            hashes, owners = zip(*sorted(pairs))
            self.by_length[n] = np.array(hashes, np.uint64), np.array(owners, np.int64)

    @staticmethod
    def _grams(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, rows = grams.words(data, bounds)
        found, owner = grams.word_grams(grams.stretch(grams.prefix_hashes(data), starts, ends), rows, n)
        return owner, found

    def places(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Row and item of each short item that a text holds."""
        found = set()
        for n, (hashes, owners) in self.by_length.items():
            rows, own = self._grams(data, bounds, n)
            low, high = (np.searchsorted(hashes, own, side) for side in ("left", "right"))
            for at in np.flatnonzero(high > low):
                found.update((int(rows[at]), int(item)) for item in owners[low[at]:high[at]])
        return sorted(found)


class ExcerptIndex:
    """The q-grams of excerpts, for looking up texts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, self.excerpts = [], []
        for item, text in items:
            data = np.frombuffer(text.strip().encode(), dtype=np.uint8)
            for start, end in _cuts(len(data)):
                if end - start >= SHORT_BYTES:
                    self.items.append(item)
                    self.excerpts.append(data[start:end])
        lengths = np.array([len(x) for x in self.excerpts], dtype=np.int64)
        # No more edits than leave one q-gram whole.
        self.edits = np.minimum((lengths * EDIT_SHARE).astype(np.int64), lengths // Q - 1)
        self.needed = lengths + 1 - Q * (self.edits + 1)
        codes = [_codes(x) for x in self.excerpts]
        flat = np.concatenate(codes) if codes else np.zeros(0, dtype=np.uint64)
        order = np.argsort(flat, kind="stable")
        self.codes = flat[order]
        self.owner = np.repeat(np.arange(len(codes)), [len(c) for c in codes])[order]
        self.at = np.concatenate([np.arange(len(c)) for c in codes] or [np.zeros(0, int)])[order]
        self.table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.table[_slot(self.codes)] = True
        self.width = int(2 * self.edits.max() + 2) if len(codes) else 2
        self.letters = np.zeros((len(codes), int(lengths.max(initial=0))), np.uint8)
        for row, excerpt in zip(self.letters, self.excerpts, strict=True):
            row[:len(excerpt)] = excerpt
        self.lengths = lengths

    def regions(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, excerpt and place of every band of diagonals that shares enough q-grams."""
        if len(data) < Q or not len(self.codes):
            return (np.zeros(0, np.int64),) * 3
        codes = _codes(data)
        spots = np.flatnonzero(self.table[_slot(codes).astype(np.int64)])
        rows = np.searchsorted(bounds, spots, side="right") - 1
        spots, rows = (x[spots + Q <= bounds[rows + 1]] for x in (spots, rows))
        low = np.searchsorted(self.codes, codes[spots], side="left")
        n = np.searchsorted(self.codes, codes[spots], side="right") - low
        where = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        longest, found = self.letters.shape[1], []
        excerpt, diagonal = self.owner[where], np.repeat(spots, n) - self.at[where] + longest
        row = np.repeat(rows, n)
        for shift in (0, self.width // 2):
            bands = (len(data) + longest + shift) // self.width + 1
            # Each place of an excerpt counts once in a band.
            key = ((row * len(self.excerpts) + excerpt) * bands + (diagonal + shift) // self.width) * longest
            key = grams.distinct(key + self.at[where]) // longest
            edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
            owner = key[edges[:-1]] // bands
            many = np.diff(edges) >= self.needed[owner % len(self.excerpts)]
            middle = (key[edges[:-1]] % bands) * self.width - shift + self.width // 2 - longest
            found.append((owner[many] // len(self.excerpts), owner[many] % len(self.excerpts), middle[many]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def distances(self, data: np.ndarray, bounds: np.ndarray, rows, excerpts, places) -> np.ndarray:
        """Fewest edits between each excerpt and a stretch of its text that begins near the place.

        All pairs are aligned side by side, inside a band as wide as that of the q-grams.
        """
        slack = self.width
        steps = np.arange(2 * slack + 1)
        at = places[:, None] - slack + np.arange(self.letters.shape[1] + 2 * slack + 1)
        inside = (at >= bounds[rows][:, None]) & (at < bounds[rows + 1][:, None])
        near = np.where(inside, data[np.clip(at, 0, len(data) - 1)], 0)
        cost = np.zeros((len(rows), len(steps)), np.int32)
        result = np.zeros(len(rows), np.int64)
        for i in range(self.letters.shape[1]):
            best = cost + (near[:, i:i + len(steps)] != self.letters[excerpts, i][:, None])
            best[:, :-1] = np.minimum(best[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(best - steps, axis=1) + steps
            ends = self.lengths[excerpts] == i + 1
            result[ends] = cost[ends].min(axis=1)
        return result


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of the benchmark.

    Returns ``doc_id``, ``item_id``, ``similarity`` (1 less the edits per
    character of the excerpt) and ``n_excerpts`` for each pair found. Texts are
    compared by letters and digits only, without case. Items under 24 bytes are
    found as whole words without edits. Null or empty texts match nothing;
    documents without an id are left out. Repeated rows count once.
    """
    items = benchmark.where("item_id is not null").select("item_id", plain(F.col("text")).alias("text")).distinct()
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    n_blocks = -(-chars // BLOCK_CHARS)
    texts = docs.where("doc_id is not null").select("doc_id", plain(F.col("text")).alias("text"))
    found = None
    for block in range(max(1, n_blocks)):
        # One block of bounded size at a time; all documents meet every block.
        own = [(r["item_id"], r["text"]) for r in items.where(
            F.pmod(F.xxhash64("item_id"), F.lit(max(1, n_blocks))) == block).collect()]
        part = texts.mapInArrow(_searcher(docs.sparkSession.sparkContext.broadcast((ExcerptIndex(own), PhraseIndex(own)))),
                                "doc_id long, item_id long, similarity double, excerpt int")
        found = part if found is None else found.unionAll(part)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"), F.countDistinct("excerpt").alias("n_excerpts"))


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, phrases = shared.value
        for batch in batches:
            ids, rows = batch["doc_id"], []
            for first, data, bounds in grams.pieces(batch["text"]):
                rows += [(ids[first + row].as_py(), item, 1.0, -1) for row, item in phrases.places(data, bounds)]
                row, excerpt, place = index.regions(data, bounds)
                for some in np.array_split(np.arange(len(row)), len(row) // 500 + 1):
                    edits = index.distances(data, bounds, row[some], excerpt[some], place[some])
                    rows += [(ids[first + int(r)].as_py(), index.items[x], 1 - int(e) / len(index.excerpts[x]), int(x))
                             for r, x, e in zip(row[some], excerpt[some], edits, strict=True) if e <= index.edits[x]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in
                 enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int32()))],
                ["doc_id", "item_id", "similarity", "excerpt"])
    return search
