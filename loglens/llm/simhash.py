"""Near-duplicate documents: SimHash fingerprints within a few differing bits of each other.

Fingerprints that differ in at most k bits agree in at least k of 2k blocks of bits.  For each
choice of k blocks there is one trie that reads these blocks first.  Below a node where they are
spent, pairs of trie nodes are traversed together with the bits in which they differ so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.texts import documents

BITS = 64
_SEED = 42
_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle: int) -> int:
    """A bit is 1 if it is set in over half of the hashes of the text's word shingles."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    rows = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, rows), repeat(_SEED)), np.uint64)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _AT_ONCE):
        part = hashes[start:start + _AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint (a long) of every row; texts without words, null included, give 0."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], schema=schema)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def leading_blocks(max_bits: int) -> list[int]:
    """Signed masks of the bits that each trie reads first."""
    edges = np.linspace(0, BITS, 2 * max_bits + 1).astype(int)
    blocks = [(1 << int(high)) - (1 << int(low)) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, max_bits)] if max_bits else [(1 << BITS) - 1]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def trie_pairs(prints: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints within ``max_bits`` in the same group.

    A group is a slice of ``prints`` (unsigned, sorted, distinct) between two ``starts``.  A trie
    node is a slice whose members agree in the bits read so far.  All node pairs of a level go down
    together; a pair is dropped when its differing bits exceed the budget.
    """
    ones = [np.concatenate([[0], np.cumsum((prints >> np.uint64(b)) & np.uint64(1), dtype=np.int64)]) for b in range(BITS)]
    low, high = starts[:-1], starts[1:]
    open_pairs = [(BITS - 1, low, high, low, high, np.zeros(len(low), np.int64))]
    while open_pairs:
        bit, *pairs = open_pairs.pop()
        if len(pairs[0]) > _AT_ONCE:  # the rest waits, so that memory stays bounded
            half = len(pairs[0]) // 2
            open_pairs += [(bit, *(x[:half] for x in pairs)), (bit, *(x[half:] for x in pairs))]
            continue
        a_low, a_high, b_low, b_high, differing = pairs
        if bit < 0:
            apart = a_low != b_low
            yield a_low[apart], b_low[apart]
            continue
        a_mid = a_high - (ones[bit][a_high] - ones[bit][a_low])
        b_mid = b_high - (ones[bit][b_high] - ones[bit][b_low])
        two = a_low != b_low  # a node paired with itself has its cross pair once only
        children = [
            (a_low, a_mid, b_low, b_mid, differing), (a_mid, a_high, b_mid, b_high, differing),
            (a_low, a_mid, b_mid, b_high, differing + 1),
            (a_mid[two], a_high[two], b_low[two], b_mid[two], differing[two] + 1),
        ]
        joined = [np.concatenate(x) for x in zip(*children)]
        a_low, a_high, b_low, b_high, differing = joined
        alone = (a_low == b_low) & (a_high - a_low < 2)
        keep = (a_high > a_low) & (b_high > b_low) & (differing <= max_bits) & ~alone
        if keep.any():
            open_pairs.append((bit - 1, *(x[keep] for x in joined)))


def _least_reached(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of n members the least one that the pairs connect it with."""
    root = np.arange(n)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            open_ = low != high
            if not open_.any():
                break
            a, b = a[open_], b[open_]
            np.minimum.at(root, high[open_], low[open_])
            while (root[root] != root).any():
                root = root[root]
    return root


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits``, one a member and node at most.

    ``distinct`` has the column ``fingerprint`` without repeats, so that copies cost nothing here.
    """
    masks = leading_blocks(max_bits)
    tries = F.array(*[F.struct(F.lit(k).alias("trie"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("node"))
                      for k, m in enumerate(masks)])
    nodes = (
        distinct.select("fingerprint", F.explode(tries).alias("at"))
        .groupBy("at").agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0)
            sizes = np.diff(np.asarray(members.offsets))
            prints = np.asarray(members.flatten()).view(np.uint64)
            order = np.lexsort((prints, np.repeat(np.arange(len(sizes)), sizes)))
            prints = prints[order]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            root = _least_reached(len(prints), trie_pairs(prints, starts, max_bits))
            linked = np.flatnonzero(root != np.arange(len(prints)))
            found = prints.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[root[linked]]), pa.array(found[linked])], schema=schema)

    return nodes.mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the
    smallest doc_id that a row reaches through links, its own included.  Texts without words share
    fingerprint 0.  A component of null ids alone has a null id.  Repeated rows stay; an empty table
    gives no rows.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    ids = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: the one with the smallest id of each group stays.

    Of a group's rows that share this id one stays.  Groups in which no row has an id stay whole.
    """
    key = F.xxhash64("doc_id", "text")  # different texts may share an id, and each may stand for its group
    ids = docs.select(key.alias("_key"), F.col("doc_id").alias("_id")).distinct()
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_bits)
    grouped = found.select(F.col("doc_id").alias("_key"), "component_id").distinct().join(ids, "_key").checkpoint()
    first = grouped.groupBy("component_id").agg(
        F.min(F.when(F.col("_id").isNotNull(), F.struct("_id", "_key"))).alias("first"))
    nameless = grouped.where(F.col("_id").isNull()).join(first.where(F.col("first").isNull()), "component_id", "left_semi")
    kept = first.where(F.col("first").isNotNull()).select("first._key").union(nameless.select("_key"))
    of_row = Window.partitionBy("_key").orderBy("doc_id")
    return (
        docs.select(F.struct(*docs.columns).alias("row"), "doc_id", key.alias("_key")).join(kept, "_key", "left_semi")
        .withColumn("_copy", F.row_number().over(of_row))
        .where((F.col("_copy") == 1) | F.col("doc_id").isNull())
        .select("row.*")
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hex."""
    return near_duplicates(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
