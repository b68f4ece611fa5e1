"""Find the best matches of query vectors by inner product, exactly, in three phases.

A vector is cut into parts, and its score is the sum of the parts' scores.  First every task lists the rows
that lead in one part, with their scores; the k-th best of all lists is a cutoff that no result can fall
below.  Whatever reaches it reaches its uniform share in at least one part, so in the second phase tasks collect
the entries that do.  Only for these are the parts summed, and only sums that reach the cutoff leave the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import top_k_per_group
from loglens.session import checkpoint_root

BEST_FIRST = (("score", "desc"), ("vec_id", "asc"))
_ENTRIES = "query_id long, vec_id long, score long"
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


@dataclass(frozen=True)
class Search:
    """``parts`` of a vector have lists of their own; ``block_bytes`` of queries are broadcast at a time.

    A task holds about ``tile_scores`` scores of each part at once.
    """

    k: int = 20
    parts: int = 2
    block_bytes: int = 8 << 20
    tile_scores: int = 1 << 21


@dataclass(frozen=True)
class Entries:
    """Scores of rows for queries, each query given by its place in the block."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray

    def best(self, k: int) -> Entries:
        """The first ``k`` of every query by score, ties to the smaller row."""
        order = np.lexsort((self.row, -self.score, self.query))
        query = self.query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        order = order[rank < k]
        return Entries(self.query[order], self.row[order], self.score[order])

    def joined(self, other: Entries) -> Entries:
        return Entries(*(np.concatenate(pair) for pair in zip(self.columns(), other.columns())))

    def columns(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.query, self.row, self.score


NOTHING = Entries(*np.zeros((3, 0), np.int64))
#: Takes entries from the parts' scores of a slice of the queries, given the rows' ids.
Choice = Callable[[list[np.ndarray], np.ndarray, slice], Entries]


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.repeat(np.arange(len(vectors)), lengths)
    places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    filled = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    filled[rows, places] = vectors.flatten().to_numpy()
    return filled


def _largest(vectors: np.ndarray) -> int:
    return max(int(vectors.max(initial=0)), -int(vectors.min(initial=0)))


def part_scores(queries: np.ndarray, rows: np.ndarray, parts: int, tile_scores: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Exact inner products of some queries at a time with all rows, one matrix for each part, after the first query's place.

    They come in the fastest type that holds all sums.
    """
    width = min(queries.shape[1], rows.shape[1])
    largest = _largest(queries) * _largest(rows) * max(width, 1)
    kind = next((t for bits, t in ((24, np.float32), (53, np.float64), (62, np.int64)) if largest < 1 << bits), object)
    cuts = np.array_split(np.arange(width), parts)
    columns = [rows[:, cut].T.astype(kind) for cut in cuts]
    step = max(1, tile_scores // max(len(rows), 1))
    for start in range(0, len(queries), step):
        some = queries[start:start + step]
        yield start, [some[:, cut].astype(kind) @ column for cut, column in zip(cuts, columns)]


def _resolved(scores: list[np.ndarray], query: np.ndarray, row: np.ndarray, row_ids: np.ndarray) -> Entries:
    total = sum(part[query, row] for part in scores)
    return Entries(query, row_ids[row], np.clip(total, _LEAST + 1, _MOST).astype(np.int64) if total.dtype == object else total.astype(np.int64))


def leading(scores: list[np.ndarray], row_ids: np.ndarray, k: int) -> Entries:
    """Entries of the ``k`` rows that lead in each part."""
    found = NOTHING
    for part in scores:
        width = min(k, part.shape[1])
        rows = np.argpartition(part, part.shape[1] - width, axis=1)[:, part.shape[1] - width:]
        query = np.repeat(np.arange(len(part)), width)
        found = found.joined(_resolved(scores, query, rows.ravel(), row_ids))
    order = np.lexsort((found.row, found.query))
    query, row = found.query[order], found.row[order]
    new = np.ones(len(order), bool)
    new[1:] = (query[1:] != query[:-1]) | (row[1:] != row[:-1])
    return Entries(*(column[order][new] for column in found.columns()))


def reaching(scores: list[np.ndarray], row_ids: np.ndarray, cutoffs: np.ndarray) -> Entries:
    """All entries that reach their query's cutoff."""
    share = (cutoffs // len(scores)).astype(scores[0].dtype)[:, None]
    found = _resolved(scores, *np.nonzero(np.logical_or.reduce([part >= share for part in scores])), row_ids)
    enough = found.score >= cutoffs[found.query]
    return Entries(*(column[enough] for column in found.columns()))


def chosen(batches: Iterable[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, search: Search, choose: Choice) -> Entries:
    """At most ``k`` entries for a query, the best of what ``choose`` takes from each tile of scores."""
    found = NOTHING
    for batch in batches:
        # Long vectors come in fewer rows at a time, so that their numbers take no more room than the scores.
        longest = int(np.diff(batch["vector"].offsets.to_numpy()).max(initial=1))
        height = max(1, search.tile_scores // longest)
        for top in range(0, len(batch), height):
            rows = batch.slice(top, height)
            tiles = [found]
            for start, scores in part_scores(queries, matrix(rows["vector"]), search.parts, search.tile_scores):
                entries = choose(scores, rows["vec_id"].to_numpy(), slice(start, start + len(scores[0])))
                entries = Entries(entries.query + start, entries.row, entries.score)
                others = query_ids[entries.query] != entries.row
                tiles.append(Entries(*(column[others] for column in entries.columns())).best(search.k))
            found = Entries(*map(np.concatenate, zip(*(tile.columns() for tile in tiles)))).best(search.k)
    return found


def _entries(vectors: DataFrame, block, search: Search, choose: Choice) -> DataFrame:
    """The chosen entries of each task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        found = chosen(batches, query_ids, queries, search, choose)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (query_ids[found.query], found.row, found.score)], names=["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, _ENTRIES)


def best_matches(vectors: DataFrame, queries: DataFrame, search: Search = Search()) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best rows for each query, without the query's own.

    Both tables hold vec_id and ``vector``, an array of 64-bit integers.  Ties go to the smaller vec_id.
    Shorter vectors count as ending in zeros; scores beyond 64 bits become the nearest 64-bit number.

    Queries go to the rows in blocks of bounded size, so no row is shuffled.
    """
    vectors, queries = vectors.select("vec_id", "vector"), queries.select("vec_id", "vector")
    size = queries.agg(F.sum(8 * F.size("vector") + 8)).first()[0] or 0
    blocks = size // search.block_bytes + 1
    context, results = vectors.sparkSession.sparkContext, []
    k = search.k
    for number in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow().combine_chunks()
        query_ids = table["vec_id"].to_numpy()
        block = context.broadcast((query_ids, matrix(pa.concat_arrays(table["vector"].chunks)) if len(table) else np.zeros((0, 0), np.int64)))
        lists = _entries(vectors, block, search, lambda scores, ids, _: leading(scores, ids, k + 1))
        last = top_k_per_group(lists, ["query_id"], BEST_FIRST, k).where(F.col("rank") == k).select("query_id", "score").toArrow()
        places = {query: place for place, query in enumerate(query_ids.tolist())}
        cutoffs = np.full(len(query_ids), _LEAST)
        cutoffs[[places[q] for q in last["query_id"].to_pylist()]] = last["score"].to_numpy()
        safe = context.broadcast(cutoffs)
        collected = _entries(vectors, block, search, lambda scores, ids, some, safe=safe: reaching(scores, ids, safe.value[some]))
        results.append(top_k_per_group(collected, ["query_id"], BEST_FIRST, k).checkpoint())
        block.unpersist()
        safe.unpersist()
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")


def whole_numbers(embedding: Column | str, factor: int = 64) -> Column:
    """Each component times ``factor``, rounded down; null where a component is null or not finite."""
    values = F.transform(embedding, lambda x: factor * x.cast("double"))
    unusable = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~unusable, F.transform(values, lambda x: F.floor(x)))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    checkpoint_root(spark)
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = table.select("vec_id", whole_numbers("embedding").alias("vector")).where(F.col("vector").isNotNull()).checkpoint()
    return best_matches(vectors, vectors.where(F.col("vec_id") % 20 == 0))
