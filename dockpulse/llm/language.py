"""The language of a text: first its family, then the language within it.

A text becomes the shares of its hashed letter trigrams. Linear support vector
machines first tell the language families apart; for each two languages of a
family another machine decides between them, and the language that wins most of
these duels is the answer. Closely related languages so get machines that look
only at what separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from dockpulse.llm import grams
from dockpulse.llm.columns import whole_text

#: Families of some widespread languages by ISO 639-1 code; any other is its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNKNOWN = "und"
WIDTH = 4096
#: At most this many labelled texts of each language are learnt from.
SAMPLE_PER_LANGUAGE = 600

_family = {code: name for name, codes in FAMILIES.items() for code in codes}


def letters(docs: DataFrame) -> DataFrame:
    """``text`` in lower case with single spaces for everything that is not a letter."""
    return docs.withColumn("text", F.regexp_replace(F.lower(whole_text(F.col("text"))), r"\P{L}+", " "))


def trigram_shares(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per piece of a batch: its first row, unit vectors of trigram counts, and which rows have letters."""
    for first, data, bounds in grams.pieces(texts):
        counts = np.zeros((len(bounds) - 1, WIDTH), dtype=np.float32)
        codes = data.astype(np.uint32)
        if len(data) > 2:
            hashed = (codes[:-2] * 40503 + codes[1:-1] * 2654435 + codes[2:] * 97) * np.uint32(2654435761)
            hashed >>= np.uint32(20)
            for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if end - start > 2:
                    counts[row] = np.bincount(hashed[start:end - 2], minlength=WIDTH)
        norms = np.linalg.norm(counts, axis=1, keepdims=True)
        spaces = np.concatenate([[0], np.cumsum(data == 32)])
        has_letters = (bounds[1:] - bounds[:-1]) > spaces[bounds[1:]] - spaces[bounds[:-1]]
        yield first, counts / np.maximum(norms, 1e-9), has_letters


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 30) -> np.ndarray:
    """Weights of a linear machine (last one: its offset) by dual coordinate descent.

    ``y`` is 1 or -1. Both sides count alike, however many examples they have.
    """
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    share = np.where(y > 0, (y > 0).mean(), (y < 0).mean())
    most, norms = cost / (2 * share), (x * x).sum(axis=1)
    weights, alpha, order = np.zeros(x.shape[1]), np.zeros(len(x)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            step = alpha[i] - (y[i] * (x[i] @ weights) - 1) / norms[i]
            step = min(max(step, 0.0), most[i])
            weights += (step - alpha[i]) * y[i] * x[i]
            alpha[i] = step
    return weights


class LanguageModel:
    """Machines for the families and for each two languages of a family."""

    def __init__(self, x: np.ndarray, labels: list[str]):
        labels = np.array(labels, dtype=object)
        families = np.array([_family.get(label, label) for label in labels], dtype=object)
        self.families = sorted(set(families))
        self.members = {f: sorted(set(labels[families == f])) for f in self.families}
        self.pairs = [("family", a, b) for a, b in combinations(self.families, 2)]
        self.pairs += [(f, a, b) for f in self.families for a, b in combinations(self.members[f], 2)]
        rows = []
        for level, a, b in self.pairs:
            kind = families if level == "family" else labels
            chosen = (kind == a) | (kind == b)
            rows.append(_svm(x[chosen], np.where(kind[chosen] == a, 1.0, -1.0)))
        self.weights = np.array(rows, dtype=np.float32).reshape(len(rows), x.shape[1] + 1)

    def _winners(self, margins: np.ndarray, level: str, names: list[str]):
        """The winner of most duels, ties by margin, and how clearly it won the closest."""
        wins = np.zeros((len(margins), len(names)))
        least = np.full((len(margins), len(names)), 12.0)
        for at, (kind, a, b) in enumerate(self.pairs):
            if kind == level:
                i, j, m = names.index(a), names.index(b), margins[:, at]
                wins[:, i] += (m >= 0) + np.tanh(m) * 1e-3
                wins[:, j] += (m < 0) - np.tanh(m) * 1e-3
                least[:, i], least[:, j] = np.minimum(least[:, i], m), np.minimum(least[:, j], -m)
        best = wins.argmax(axis=1)
        return best, least[np.arange(len(best)), best]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Languages and scores between 0 and 1 of unit vectors."""
        margins = x @ self.weights[:, :-1].T + self.weights[:, -1]
        family, sure = self._winners(margins, "family", self.families)
        found = np.full(len(x), UNKNOWN, dtype=object)
        for at, name in enumerate(self.families):
            rows = np.flatnonzero(family == at)
            best, how = self._winners(margins[rows], name, self.members[name])
            found[rows] = np.array(self.members[name], dtype=object)[best]
            sure[rows] = np.minimum(sure[rows], how)
        return found, 1 / (1 + np.exp(-2 * np.clip(sure, -12, 12)))


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learn from ``text`` and ``lang``; at most ``per_language`` texts of each are used.

    The sample is the same for the same ``doc_id``. Only vectors of a fixed width
    come to the driver. None if no row has both a label and a letter.
    """
    known = labelled.where("lang is not null").withColumn("draw", F.xxhash64("doc_id"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    # Draw a little more than the bound by the hash, then keep exactly the bound.
    share = F.create_map(*[F.lit(v) for lang, n in sizes.items() for v in (lang, min(1.0, 1.2 * per_language / n))])
    few = known.where(F.pmod("draw", F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, x, has_letters in trigram_shares(batch["text"]):
                rows = np.flatnonzero(has_letters)
                yield pa.RecordBatch.from_arrays(
                    [batch["lang"].take(pa.array(first + rows)), batch["draw"].take(pa.array(first + rows)),
                     pa.array([v.astype(np.float16).tobytes() for v in x[rows]], pa.binary())],
                    ["lang", "draw", "vector"])

    sample = letters(few).select("text", "lang", "draw").mapInArrow(vectors, "lang string, draw long, vector binary")
    by_lang: dict[str, list] = {}
    for row in sorted(sample.collect(), key=lambda r: (r["lang"], r["draw"])):
        if len(by_lang.setdefault(row["lang"], [])) < per_language:
            by_lang[row["lang"]].append(np.frombuffer(row["vector"], dtype=np.float16))
    if not by_lang:
        return None
    labels = [lang for lang, rows in by_lang.items() for _ in rows]
    return LanguageModel(np.array([v for rows in by_lang.values() for v in rows], dtype=np.float32), labels)


def _labels(model: LanguageModel | None, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Language and score of each text of a batch."""
    found, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
    for first, x, has_letters in trigram_shares(texts):
        rows = first + np.flatnonzero(has_letters)
        if model is not None and len(rows):
            found[rows], score[rows] = model.predict(x[has_letters])
    return found, score


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    everything if nothing could be learnt.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, score = _labels(model, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])

    return letters(docs.select("doc_id", "text")).mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def with_known_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows, with all their columns, whose text is not ``und``.

    If nothing could be learnt, every text with a letter stays.
    """
    if model is None:
        return docs.where(whole_text(F.col("text")).rlike(r"\p{L}"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = _labels(model, batch["text"])
            yield batch.select(["row"]).filter(pa.array(found != UNKNOWN, pa.bool_()))

    whole = docs.select(F.struct("*").alias("row"), "text")
    schema = StructType([StructField("row", docs.schema, nullable=False)])
    return letters(whole).mapInArrow(keep, schema).select("row.*")


def held_out() -> Column:
    """Whether a document's label is kept for testing: a third of all ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
