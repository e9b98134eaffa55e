"""Token ids of whole texts in Parquet files that training jobs can read in part.

Under one folder lie two tables:

* ``tokens``: one row per document in ascending order of ``doc_id``, with ``n_tokens``, the
  ``tokens`` themselves, and ``offset``, the ids before it in its shard. Token ids are
  dictionary-encoded (a vocabulary fits into one dictionary page of 16-bit codes), the ascending
  and counting columns are delta-encoded. Row groups and pages have a set size, and the page
  index lets a reader of a few documents skip all other pages.
* ``shards``: for each shard, the documents and ids it holds and the ids before it.

So a run needs one shuffle, by ranges of ``doc_id``, and no second pass to number the ids.

Null texts count as empty ones and give only the end id. Rows that share a ``doc_id`` all stay, in
the order of their texts' hashes; those without one come first. Other columns are kept on request,
inside ``metadata``, where no name can clash.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from dockpulse.llm.columns import whole_text

#: Bytes of text that a task encodes at once (or one longer text), and words that the tokenizer gets at once.
TEXT_BYTES, WORDS = 32 << 20, 10_000
#: Distinct words whose ids a worker remembers; beyond them it starts anew.
KNOWN_WORDS = 1_000_000

ENCODINGS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where a dictionary is off or too large
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{c}": "false" for c in ("doc_id", "offset", "n_tokens")},
    "parquet.page.row.count.limit": "1000",
}


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return Tokenizer.from_str(definition)


def _encode_texts(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts in a row, and how many each text has."""
    found = [np.array(tokenizer.encode(t.as_py(), add_special_tokens=False).ids, np.int32) for t in texts]
    return np.concatenate(found), np.array([len(f) for f in found], np.int64)


def _encode_distinct(tokenizer, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_encode_texts`, for words without spaces: joined, since one long text takes far less time than many short ones."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for at in range(0, len(words), WORDS):
        some = words.slice(at, WORDS)
        found = tokenizer.encode(" ".join(some.to_pylist()), add_special_tokens=False)
        ends = np.cumsum(pc.utf8_length(some).to_numpy() + 1)  # with the space after each word
        places = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
        ids.append(np.array(found.ids, np.int32))
        sizes.append(np.bincount(np.searchsorted(ends, places, "right"), minlength=len(some)))
    return np.concatenate(ids), np.concatenate(sizes)


class _Vocabulary:
    """The ids of the words met so far, each encoded once."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.sizes = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(0, np.int64)

    def places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words stand in the vocabulary, which takes up the new ones."""
        if len(self.words) + len(words) > KNOWN_WORDS:
            self.forget()
        found = pc.index_in(words, value_set=self.words)
        is_new = pc.is_null(found)
        new = words.filter(is_new)
        places = pc.fill_null(found, 0).to_numpy().astype(np.int64)
        places[is_new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        ids, sizes = _encode_distinct(self.tokenizer, new)
        self.words = pa.concat_arrays([self.words, new])
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        return places


@lru_cache(maxsize=1)
def _vocabulary(tokenizer) -> _Vocabulary:
    return _Vocabulary(tokenizer)


def _encode_by_word(tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`_encode_texts`, each distinct word a single time."""
    split, known = pc.ascii_split_whitespace(texts), _vocabulary(tokenizer)
    words = split.flatten().dictionary_encode()
    word = known.places(words.dictionary)[words.indices.to_numpy()]
    sizes, starts = known.sizes[word], (np.cumsum(known.sizes) - known.sizes)[word]
    ends = np.r_[0, np.cumsum(sizes)]
    ids = known.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return ids, np.diff(ends[np.r_[0, np.cumsum(split.value_lengths().to_numpy())]])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of bounded text size; a longer text is a part of its own."""
    ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy().astype(np.int64))
    at = 0
    while at < len(ends):
        upto = np.searchsorted(ends, (ends[at - 1] if at else 0) + TEXT_BYTES, "right")
        yield batch.slice(at, max(1, int(upto) - at))
        at = max(at + 1, int(upto))


def _encoding(definition: str, end_id: int, space_splits: bool):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, find = _tokenizer(definition), _encode_by_word if space_splits else _encode_texts
        shard, before = TaskContext.get().partitionId(), 0
        for part in (p for batch in batches for p in _slices(batch)):
            ids, sizes = find(tokenizer, part["text"])
            ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            ends = np.r_[0, np.cumsum(sizes)]
            columns = {"doc_id": part["doc_id"], "shard": pa.array(np.full(len(part), shard, np.int32)),
                       "offset": pa.array(before + ends[:-1]), "n_tokens": pa.array(sizes),
                       "tokens": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))}
            before += int(ends[-1])
            yield pa.RecordBatch.from_pydict(columns | ({"metadata": part["metadata"]} if "metadata" in part.schema.names else {}))

    return encode


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, space_splits: bool = False,
                      metadata: tuple[str, ...] = (), row_group_bytes: int = 64 << 20, page_bytes: int = 1 << 20) -> None:
    """Encode the whole ``text`` of each document, add ``end_id`` and write the ids under ``folder``.

    ``space_splits`` says that the tokenizer drops white space and never joins what stands on
    either side of it. A worker then encodes each distinct word once, not once per place.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    extra = [F.struct(*metadata).alias("metadata")] if metadata else []
    texts = docs.select("doc_id", whole_text(F.col("text")).alias("text"), *extra)
    order = ["doc_id", F.xxhash64("text")]
    placed = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([texts.schema["doc_id"], StructField("shard", IntegerType()), StructField("offset", LongType()),
                         StructField("n_tokens", LongType()), StructField("tokens", ArrayType(IntegerType())),
                         *([texts.schema["metadata"]] if metadata else [])])
    (placed.mapInArrow(_encoding(definition, end_id, space_splits), schema).write.options(**ENCODINGS)
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes).parquet(f"{folder}/tokens"))

    totals = (docs.sparkSession.read.parquet(f"{folder}/tokens").groupBy("shard")
              .agg(F.count(F.lit(1)).alias("n_documents"), F.sum("n_tokens").alias("n_ids")))
    # One row for each task that wrote, so this window is small.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (totals.withColumn("first_id", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
     .coalesce(1).write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``tokens``.

    Columns that are not used are not read, and a filter on ``doc_id`` skips row groups and pages.
    """
    rows, shards = (spark.read.parquet(f"{folder}/{name}") for name in ("tokens", "shards"))
    start = (F.col("first_id") + F.col("offset")).alias("start")
    kept = [c for c in rows.columns if c not in ("doc_id", "shard", "offset")]
    return rows.join(shards.select("shard", "first_id"), "shard").select("doc_id", start, *kept)


def with_checksum(documents: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    kept = [c for c in documents.columns if c != "tokens"]
    schema = StructType([*(documents.schema[c] for c in kept), StructField("ids_crc32", LongType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(sums, pa.int64())], [*kept, "ids_crc32"])

    return documents.mapInArrow(digest, schema)
