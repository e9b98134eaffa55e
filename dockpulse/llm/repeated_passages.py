"""Passages that an earlier document has already, removed to the byte.

A byte goes when some 50 bytes around it also stand in a document with a smaller
id. Equal windows of 50 bytes contain the same least 20-gram, by hash, so this
anchor says where windows have to meet. Neighbouring windows with the same anchor
form a segment, of which a text has one for about every 16 bytes:

1. Segments meet by anchor, as hashes only. One that an earlier document has as a
   whole is done. If an anchor has different segments, they may still share windows.
2. Just those segments meet again with their bytes. Their windows are told apart
   column by column, so that windows in one class share an ever longer beginning,
   until all 50 bytes are compared. An anchor with many different segments, such as a phrase
   with other text around it each time, does not meet in one place: its windows meet one by one, by hash.
3. The spans found meet the texts.

Anchors that a sample of the documents shows to be crowded skip the first step's meeting: their
windows are sent one by one from the start. The sample decides only where windows meet.

Of texts that one task sends together only the earliest sends a segment, so a passage that very
many documents share stays a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm import grams
from dockpulse.llm.columns import stage

WIDTH = 50
_ANCHOR = 20
_HIGH = np.uint64(32)
_POSITION = np.uint64(30)
#: About this many bytes of text are looked at together by one task.
BYTES_PER_BUCKET = 16_000_000

#: A task sends what it found after about this many bytes of text.
SENT_BYTES = 6_000_000

#: Segments of an anchor with more different ones than this meet window by window.
MANY_SEGMENTS = 1000

#: An anchor expected to have more different segments than this, or than there are buckets, is crowded.
CROWDED = 10_000

#: Crowded anchors are found in this share of the documents, or about so many bytes if that is more.
SAMPLE_SHARE, SAMPLE_BYTES = 0.001, 16_000_000

#: So many different segments in the sample at least make an anchor crowded.
SAMPLE_SEGMENTS = 100

_MARKS = "doc_id long, asks boolean, spans array<long>, anchors array<long>"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def segments(data: np.ndarray, bounds: np.ndarray):
    """Row, anchor hash, hash, start and end of every segment of a piece; places count from the row's start."""
    if len(data) < WIDTH:
        return (np.zeros(0, np.int64), *(np.zeros(0, np.uint64),) * 2, *(np.zeros(0, np.int64),) * 2)
    sums, at = grams.prefix_hashes(data), np.arange(len(data) - _ANCHOR + 1)
    hashes = grams.stretch(sums, at, at + _ANCHOR)
    anchor = _least((hashes >> _POSITION << _POSITION) | at.astype(np.uint64), WIDTH - _ANCHOR + 1)
    anchor = (anchor & np.uint64((1 << 30) - 1)).astype(np.int64)
    windows = np.arange(len(anchor))
    row = np.searchsorted(bounds, windows, side="right") - 1
    whole = windows + WIDTH <= bounds[row + 1]
    begins = np.ones(len(anchor) + 1, dtype=bool)
    begins[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(begins[:-1] & whole)
    ends = np.flatnonzero(begins[1:] & whole) + WIDTH
    row = row[starts]
    return row, hashes[anchor[starts]], grams.stretch(sums, starts, ends), starts - bounds[row], ends - bounds[row]


def _heads(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of sorted keys begins."""
    new = np.ones(len(keys[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _first(new: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each place the value at the head of its group."""
    return values[np.flatnonzero(new)][np.cumsum(new) - 1] if len(values) else values


def _merged(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans in order, those of one document that touch made one."""
    if not len(ids):
        return ids, starts, ends
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    new = _heads(ids)
    # Ends only grow inside a document once each is raised to the largest so far.
    group = np.cumsum(new) * (1 << 32)
    reach = np.maximum.accumulate(ends + group) - group
    new[1:] |= starts[1:] > reach[:-1]
    return ids[new], starts[new], reach[np.append(new[1:], True)]


def _by_document(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per document with its spans, and the anchor of each where they are asked for."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    spans = (starts.astype(np.uint64) << _HIGH | ends.astype(np.uint64)).view(np.int64)
    heads = np.flatnonzero(_heads(ids))
    cuts = pa.array(np.append(heads, len(ids)).astype(np.int32))
    also = np.zeros(0, np.int64) if anchors is None else anchors[order].view(np.int64)
    also_cuts = pa.array(np.zeros(len(heads) + 1, np.int32)) if anchors is None else cuts
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[heads]), pa.array(np.full(len(heads), anchors is not None)),
         pa.ListArray.from_arrays(cuts, pa.array(spans)), pa.ListArray.from_arrays(also_cuts, pa.array(also))],
        ["doc_id", "asks", "spans", "anchors"])


_PACKED = [("bucket", pa.int32()), ("is_done", pa.bool_()), ("n", pa.int32()), ("hashes", pa.binary()),
           ("places", pa.binary())]


def _packed(bucket: int, is_done: bool, anchor, own, doc, start, end) -> dict:
    """Segments in few bytes: four of the anchor's hash, six of their own, and packed places.

    Spans that are settled already have no hashes.
    """
    order = np.lexsort((start, doc))
    hashes = np.empty((len(anchor), 5), np.uint16)
    if len(anchor):
        hashes[:, :2] = (anchor[order] >> _HIGH).astype(np.uint32).view(np.uint16).reshape(-1, 2)
        hashes[:, 2:] = own[order].view(np.uint16).reshape(-1, 4)[:, :3]
    places = np.diff(doc[order], prepend=0).tobytes() + b"".join(
        c[order].astype(np.int32).tobytes() for c in (start, end - start))
    return {"bucket": bucket, "is_done": is_done, "n": len(doc), "hashes": hashes.tobytes(),
            "places": pa.compress(places, codec="zstd", asbytes=True)}


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    """Anchor, hash, document, start and end of all segments of some rows."""
    found = []
    for n, hashes, places in zip(*(table[c].to_pylist() for c in ("n", "hashes", "places")), strict=True):
        hashes = np.frombuffer(hashes, np.uint16).reshape(-1, 5).astype(np.uint64)
        if not len(hashes):
            hashes = np.zeros((n, 5), np.uint64)
        places = pa.decompress(places, decompressed_size=16 * n, codec="zstd", asbytes=True)
        start, size = np.frombuffer(places, np.int32, offset=8 * n).astype(np.int64).reshape(2, n)
        found.append((hashes[:, 0] | hashes[:, 1] << np.uint64(16),
                      hashes[:, 2] | hashes[:, 3] << np.uint64(16) | hashes[:, 4] << _HIGH,
                      np.cumsum(np.frombuffer(places, np.int64, count=n)), start, start + size))
    if not found:
        return [np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]
    return [np.concatenate(c) for c in zip(*found, strict=True)]


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, bounds in grams.pieces(batch["text"]):
            _, anchor, own, _, _ = segments(data, bounds)
            yield pa.RecordBatch.from_arrays([pa.array((anchor >> _HIGH).view(np.int64)), pa.array(own.view(np.int64))],
                                             ["anchor", "own"])


def crowded_anchors(docs: DataFrame, size: int, buckets: int) -> np.ndarray:
    """Anchors (the upper half of their hashes) with so many different segments that one task should not hold them.

    Buckets hold about a million segments each and a crowded anchor has more
    than there are buckets, so there are at most about a million such anchors.
    """
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_BYTES / max(size, 1)))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    kinds = sample.mapInArrow(_kinds, "anchor long, own long").groupBy("anchor").agg(F.count_distinct("own").alias("n"))
    least = max(SAMPLE_SEGMENTS, share * max(CROWDED, buckets))
    return kinds.where(F.col("n") > least).select("anchor").toArrow()["anchor"].to_numpy().astype(np.uint64)


def _send(buckets: int, crowded: np.ndarray):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, held = batch["doc_id"].to_numpy(), [], 0
            for first, data, bounds in grams.pieces(batch["text"]):
                row, anchor, own, start, end = segments(data, bounds)
                many = np.isin(anchor >> _HIGH, crowded)
                if many.any():
                    found.append(_windows(ids[first + row[many]], data, start[many], end[many], bounds[row[many]]))
                    row, anchor, own, start, end = (c[~many] for c in (row, anchor, own, start, end))
                found.append((anchor, own, ids[first + row], start, end))
                held += len(data)
                if held >= SENT_BYTES or first + len(bounds) > len(ids):
                    yield _dealt(found, buckets)
                    found, held = [], 0
    return send


def _dealt(found: list[tuple], buckets: int) -> pa.RecordBatch:
    """Segments of some texts by bucket, without those that an earlier one of these texts has."""
    columns = [np.concatenate(c) for c in zip(*found, strict=True)]
    bucket = columns[0] % np.uint64(buckets)
    order = np.lexsort((columns[2], columns[1], columns[0], bucket))
    anchor, own, doc, start, end = (c[order] for c in columns)
    done = doc > _first(_heads(anchor, own), doc) if len(doc) else np.zeros(0, bool)
    rows = []
    if done.any():
        spans = _merged(doc[done], start[done], end[done])
        rows.append(_packed(int(spans[0][0] % buckets), True, anchor[:0], own[:0], *spans))
    left = [c[~done] for c in (anchor, own, doc, start, end)]
    cuts = np.searchsorted(bucket[order][~done], np.arange(buckets + 1))
    rows += [_packed(b, False, *(c[cuts[b]:cuts[b + 1]] for c in left))
             for b in range(buckets) if cuts[b] < cuts[b + 1]]
    return pa.RecordBatch.from_pylist(rows, pa.schema(_PACKED))


def _meet(table: pa.Table) -> pa.Table:
    """Whole segments that an earlier document has, and those whose windows must be compared."""
    _, _, *spans = _unpacked(table.filter(table["is_done"]))
    anchor, own, doc, start, end = _unpacked(table.filter(pc.invert(table["is_done"])))
    order = np.lexsort((start, doc, own, anchor))
    anchor, own, doc, start, end = (c[order] for c in (anchor, own, doc, start, end))
    known = doc > _first(_heads(anchor, own), doc)
    new = _heads(anchor)
    kinds = np.add.reduceat(_heads(anchor, own), np.flatnonzero(new), dtype=np.int64)[np.cumsum(new) - 1] \
        if len(anchor) else np.zeros(0, np.int64)
    ask = ~known & (kinds > 1)
    # Anchors have 32 bits; the next one says that there are many segments.
    anchor = anchor | (kinds > MANY_SEGMENTS).astype(np.uint64) << _HIGH
    gone = [np.concatenate([a, b[known]]) for a, b in zip(spans, (doc, start, end), strict=True)]
    return pa.Table.from_batches([_by_document(*_merged(*gone)), _by_document(doc[ask], start[ask], end[ask], anchor[ask])])


_PIECES = pa.schema([("bucket", pa.int32()), ("doc_id", pa.int64()), ("start", pa.int64()), ("bytes", pa.binary()),
                     ("windows", pa.struct(_PACKED[1:]))])


def _windows(docs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray) -> tuple:
    """Every window of some segments, as a segment of its own; ``texts`` are the places in ``data`` where their texts start."""
    n = ends - starts - WIDTH + 1
    at = np.repeat(starts - np.cumsum(n) + n, n) + np.arange(n.sum())
    place = at + np.repeat(texts, n)
    hashes = grams.stretch(grams.prefix_hashes(data), place, place + WIDTH)
    return hashes, hashes, np.repeat(docs, n), at, at + WIDTH


def _cut_out(buckets: int):
    """The bytes of the segments asked for, or their windows where an anchor has many."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, text, spans, anchors in zip(*(batch[c] for c in ("doc_id", "text", "spans", "anchors")), strict=True):
                data, spans, anchors = text.as_py().encode(), spans.values.to_numpy(), anchors.values.to_numpy()
                starts, ends, many = spans >> 32, spans & 0xFFFFFFFF, anchors >> 32 > 0
                if many.any():
                    found.append(_windows(np.full(many.sum(), doc.as_py()), np.frombuffer(data, np.uint8), starts[many],
                                          ends[many], np.zeros(many.sum(), np.int64)))
                    starts, ends, anchors = starts[~many], ends[~many], anchors[~many]
                yield pa.RecordBatch.from_arrays(
                    [pa.array((anchors % buckets).astype(np.int32)), pa.array(np.full(len(starts), doc.as_py())),
                     pa.array(starts), pa.array([data[a:b] for a, b in zip(starts, ends, strict=True)], pa.binary()),
                     pa.nulls(len(starts), _PIECES.field("windows").type)], schema=_PIECES)
            if found:
                dealt = _dealt(found, buckets)
                yield pa.RecordBatch.from_arrays(
                    [dealt["bucket"], *(pa.nulls(len(dealt), _PIECES.field(c).type) for c in ("doc_id", "start", "bytes")),
                     dealt.select([name for name, _ in _PACKED[1:]]).to_struct_array()], schema=_PIECES)
    return cut


def _compare_all(table: pa.Table) -> pa.Table:
    """Windows that an earlier document has, among segments with their bytes and single windows."""
    single = table.filter(pc.is_valid(table["windows"]))
    whole = table.filter(pc.is_null(table["windows"]))
    parts = [_compare(whole)] if len(whole) else []
    if len(single):
        known = _meet(pa.Table.from_struct_array(single["windows"]))
        parts.append(known.filter(pc.invert(known["asks"])))
    return pa.concat_tables(parts)


def _compare(table: pa.Table) -> pa.Table:
    """Windows that an earlier document has, among segments with their bytes."""
    parts = table["bytes"].to_pylist()
    lengths = np.array([len(p) for p in parts])
    data = np.frombuffer(b"".join(parts) + bytes(8), np.uint8)
    codes = data.astype(np.uint64)
    for width in (1, 2, 4):
        codes = codes[:-width] | (codes[width:] << np.uint64(8 * width))
    n = lengths - WIDTH + 1
    segment = np.repeat(np.arange(len(n)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = inside + np.repeat(np.cumsum(lengths) - lengths, n)
    same = np.zeros(len(at), np.int64)
    for column in (*range(0, WIDTH - 8, 8), WIDTH - 8):
        symbols = codes[at + column]
        order = np.lexsort((symbols, same))
        refined = np.empty_like(same)
        refined[order] = np.cumsum(_heads(same[order], symbols[order]))
        same = refined
    doc = table["doc_id"].to_numpy()[segment]
    order = np.lexsort((doc, same))
    known = np.zeros(len(at), dtype=bool)
    known[order] = doc[order] > _first(_heads(same[order]), doc[order])
    start = table["start"].to_numpy()[segment] + inside
    return pa.Table.from_batches([_by_document(*_merged(doc[known], start[known], start[known] + WIDTH))])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if spans.is_valid:
                spans = spans.values.to_numpy()
                np.add.at(edges, spans >> 32, 1)
                np.add.at(edges, spans & 0xFFFFFFFF, -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int((gone & ~np.concatenate([[False], gone[:-1]])).sum())
            out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"]] + [pa.array([r[i] for r in out], kind) for i, kind in
                                 enumerate((pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, run_dir: str) -> DataFrame:
    """Remove every byte covered by 50 bytes that a document with a smaller id has too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes left (a cut may fall inside a character). Null texts are
    empty. Documents without an id lose nothing and count for nothing; repeated
    rows of one id are one document and each gets the same result.
    """
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BYTES_PER_BUCKET)
    sent = known.mapInArrow(_send(buckets, crowded_anchors(known, size, buckets)), "bucket int, is_done boolean, n int, hashes binary, places binary")
    marks = stage(sent.groupBy("bucket").applyInArrow(_meet, _MARKS), run_dir, "marks")
    asked = marks.where("asks").groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                                      F.flatten(F.collect_list("anchors")).alias("anchors"))
    # The same texts are dealt out by id twice in one plan, so Spark moves them once.
    pieces = docs.join(asked.hint("merge"), "doc_id").mapInArrow(
        _cut_out(buckets), "bucket int, doc_id long, start long, bytes binary, "
                           "windows struct<is_done: boolean, n: int, hashes: binary, places: binary>")
    parts = pieces.groupBy("bucket").applyInArrow(_compare_all, _MARKS)
    gone = marks.where("not asks").unionAll(parts).groupBy("doc_id").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    return docs.join(gone.hint("merge"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
