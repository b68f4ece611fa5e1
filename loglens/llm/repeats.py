"""Remove passages that occur earlier in the corpus, byte for byte and whatever their position.

Nothing here sorts suffixes: a suffix array would hold one entry a byte.  Instead, hashes of sampled
windows are matched.  A sample is the least 32-byte hash within each window of ``PASSAGE`` bytes, so
equal windows have their sample at the same place.  The windows that share a sample form a segment.
Spark's sort (on disk where memory ends) brings the hashes of equal samples together:

* a segment whose whole content came before is a repeat as it stands;
* where segments share the sample but not the whole content, their windows are compared one by one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import documents

PASSAGE = 100
_SAMPLE = 32
_PER_WINDOW = PASSAGE - _SAMPLE + 1
_BLOCK = 1 << 20
_PLACE_BITS = np.uint64(21)  # holds any position in a block and its last window
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs, in a new array."""
    x = a * _ODD[0]
    x += b
    x ^= x >> np.uint64(29)
    x *= _ODD[1]
    x ^= x >> np.uint64(32)
    return x


def hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sample-sized and of the passage-sized string at every byte where one fits."""
    by_length, length, now = {}, 1, (data + np.uint64(1)) * _ODD[2]
    while True:
        by_length[length] = now
        if 2 * length > PASSAGE:
            break
        now = _mix(now[:-length], now[length:])
        length *= 2
    sample, n = by_length[_SAMPLE], len(data) - PASSAGE + 1
    whole, at = by_length[length][:n], length
    while at < PASSAGE:
        length = 1 << ((PASSAGE - at).bit_length() - 1)
        whole = _mix(whole, by_length[length][at:at + n])
        at += length
    return sample, whole


def _together(pieces: Iterator[tuple]) -> Iterator[tuple[list[tuple], np.ndarray, np.ndarray]]:
    """Byte strings (last of each tuple) in blocks, with the start of each and whether a window fits there."""
    block, size = [], 0
    for piece in pieces:
        if block and size + len(piece[-1]) > _BLOCK + PASSAGE:
            yield _block(block)
            block, size = [], 0
        block.append(piece)
        size += len(piece[-1])
    if block:
        yield _block(block)


def _block(pieces: list[tuple]) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum([len(p[-1]) for p in pieces])])
    fits = np.ones(starts[-1], bool)
    for end in starts[1:]:
        fits[end - PASSAGE + 1:end] = False
    return pieces, starts, fits[:starts[-1] - PASSAGE + 1]


def _mark(text: bytes) -> int:
    """Tells apart texts that share a doc_id."""
    return zlib.crc32(text) & 0xFFFF


def _places(mark: np.ndarray, start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` windows from ``start`` in one long, in the order of mark, start and count."""
    return (mark << 39) | (start << 7) | count


def _segments(rows: Iterator[tuple[int, bytes]]) -> Iterator[dict[str, np.ndarray]]:
    def pieces():
        for doc, text in rows:
            mark = _mark(text)
            for start in range(0, len(text) - PASSAGE + 1, _BLOCK):
                yield doc, mark, start, text[start:start + _BLOCK + PASSAGE - 1]

    for block, starts, fits in _together(pieces()):
        sample, whole = hashes(np.frombuffer(b"".join(p[-1] for p in block), np.uint8).astype(np.uint64))
        # The position in the low bits makes the first of equal samples the least.
        least = ((sample >> _PLACE_BITS) << _PLACE_BITS) | np.arange(len(sample), dtype=np.uint64)
        span = 1
        while 2 * span <= _PER_WINDOW:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        rest = _PER_WINDOW - span
        least = np.minimum(least[:len(least) - rest], least[rest:])
        anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~fits[:-1]])
        first = np.flatnonzero(new & fits)
        last = np.flatnonzero(fits & np.concatenate([new[1:] | ~fits[1:], [True]]))
        of = np.searchsorted(starts, first, side="right") - 1
        docs, marks, begins = (np.array([p[k] for p in block], np.int64)[of] for k in range(3))
        count = last - first + 1
        yield {
            "sample": (sample[anchor[first]] >> np.uint64(16)).view(np.int64),  # it only routes
            # first and last window overlap, so they cover the segment
            "content": _mix(_mix(whole[first], whole[last]), count.astype(np.uint64)).view(np.int64),
            "doc": docs, "place": _places(marks, begins + first - starts[of], count),
        }


def _contexts(rows: Iterator[tuple[int, bytes, list]]) -> Iterator[dict[str, list]]:
    """The bytes behind the places listed with each text."""
    for doc, text, listed in rows:
        found = {"sample": [], "doc": [], "place": [], "data": []}
        mark = _mark(text)
        for sample, place in {(x["sample"], x["place"]) for x in listed if x["place"] >> 39 == mark}:
            start, count = _start(place), place & 127
            for column, value in zip(found.values(), (sample, doc, place, text[start:start + count + PASSAGE - 1])):
                column.append(value)
        yield found


def _map_rows(rows: DataFrame, work, schema: str) -> DataFrame:
    fields = [field.split() for field in schema.split(", ")]
    types = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in work(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns))):
            yield pa.RecordBatch.from_pydict(found, types)

    return rows.mapInArrow(run, schema)


def _seen_before() -> Column:
    """Whether an earlier document or place has the same content."""
    order = Window.partitionBy("sample", "content").orderBy("doc", "place")
    return F.struct("doc", "place") != F.first(F.struct("doc", "place")).over(order)


def repeated_segments(texts: DataFrame) -> DataFrame:
    """By doc: ``places`` of segments that came before, and ``unclear`` ones to compare by window."""
    by_sample = Window.partitionBy("sample")
    return (
        _map_rows(texts, _segments, "sample long, content long, doc long, place long")
        .withColumn("repeat", _seen_before())
        .withColumn("mixed", F.min("content").over(by_sample) != F.max("content").over(by_sample))
        .where("repeat OR mixed").groupBy("doc").agg(
            F.collect_list(F.when(F.col("repeat"), F.col("place"))).alias("places"),
            F.collect_list(F.when(~F.col("repeat"), F.struct("sample", "place"))).alias("unclear"),
        )
    )


def repeated_windows(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """By doc: ``singles``, the unclear places with those of their windows that came before.

    Only the bytes of unclear places are shuffled; their windows are told apart where they arrive.
    """
    unclear = segments.where(F.size("unclear") > 0).select("doc", "unclear")
    contexts = _map_rows(texts.join(unclear, "doc").select("doc", "data", "unclear"), _contexts,
                         "sample long, doc long, place long, data binary").repartition("sample")
    each = F.explode(F.sequence(F.lit(0), F.length("data") - PASSAGE)).alias("at")
    return (
        contexts.select("sample", "doc", F.col("place").alias("segment"), "data", each)
        .select("sample", "doc", "segment", "at", (F.col("segment") + F.col("at") * 128).alias("place"),
                F.xxhash64(F.substring("data", F.col("at") + 1, F.lit(PASSAGE))).alias("content"))
        .withColumn("repeat", _seen_before()).where("repeat")
        .groupBy("sample", "doc", "segment").agg(F.collect_list(F.col("at").cast("byte")).alias("at"))
        .groupBy("doc").agg(F.collect_list(F.struct("segment", "at")).alias("singles"))
    )


def _start(place: int) -> int:
    return (place >> 7) & 0xFFFFFFFF


def _runs(text: bytes, places: list[int], singles: list[dict]) -> list[tuple[int, int]]:
    """Maximal runs of bytes that repeated windows cover."""
    mark, runs = _mark(text), []
    found = [(_start(p), _start(p) + (p & 127) - 1 + PASSAGE) for p in places if p >> 39 == mark]
    for one in singles:
        if one["segment"] >> 39 == mark:
            found += [(_start(one["segment"]) + at, _start(one["segment"]) + at + PASSAGE) for at in one["at"]]
    for start, end in sorted(found):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """One row per document: what is left once every passage that occurs earlier is taken out.

    Earlier means in a smaller doc_id or before in the same text.  Columns: doc_id, n_bytes,
    n_removed, n_spans, kept_sha256, ``removed`` (start and end of each run, in bytes), and, if
    asked for, ``kept``: the bytes left.  Null texts count as empty; texts under ``PASSAGE`` bytes stay
    whole.  A null doc_id comes before all others.  Rows equal in id and text are one document and keep
    the same bytes; other rows that share an id are ordered by a checksum of their text.
    """
    data = F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary"))
    doc = F.coalesce(F.col("doc_id"), F.lit(-2**63))
    texts = docs.select(doc.alias("doc"), data.alias("data"))
    segments = repeated_segments(texts).checkpoint()
    windows = repeated_windows(texts, segments)
    schema = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "removed array<struct<start:long,end:long>>" + ", kept binary" * with_text)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64()] * 4 + [pa.string(), span] + [pa.binary()] * with_text
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"] + ["kept"] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places, singles in zip(*(c.to_pylist() for c in batch.columns)):
                runs = _runs(text, places or [], singles or [])
                edges = [0, *(edge for pair in runs for edge in pair), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                removed = [{"start": a, "end": b} for a, b in runs]
                rows.append((None if doc == -2**63 else doc, len(text), len(text) - len(kept), len(runs),
                             hashlib.sha256(kept).hexdigest(), removed) + (kept,) * with_text)
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    found = texts.join(segments.select("doc", "places"), "doc", "left").join(windows, "doc", "left")
    return found.select("doc", "data", "places", "singles").mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes that no earlier passage of 100 bytes covers."""
    return remove_repeats(documents(spark, folder)).drop("removed")
