"""Find phrases whose words stand together far more often than their parts would by chance.

Every task indexes its texts in shards of bounded size and lists their phrases; the counts of all shards
are summed.  Most phrases are rare, and only sums tell which.  So a first pass sums counts by hash and
marks the frequent ones in a bit field of fixed size.  The second pass then lists only phrases whose parts
are marked.  A hash shared by chance costs a row, never a wrong count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.phrase_index import PhraseIndex, Phrases, tokenise
from loglens.llm.texts import documents
from loglens.operators.ordering import top_k_per_group

UNKNOWN_LANGUAGE = "und"
#: Phrases of so many words are marked by hash; a longer one passes if both its shorter parts do.
MARKED_WORDS = 2
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

Shard = tuple[str, pa.Array, np.ndarray]


@dataclass(frozen=True)
class Rule:
    """Which phrases count, and how much memory their search takes.

    A phrase is left out if a longer one around it has ``absorbed`` percent of its occurrences.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed: int = 50
    per_language: int = 2000
    shard_bytes: int = 8 << 20
    mark_bits: int = 1 << 27


def _shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
    """Language, words and word numbers of every ``size`` bytes of text or a little more."""
    waiting: list[pa.RecordBatch] = []

    def tokenised() -> Iterator[Shard]:
        table = pa.Table.from_batches(waiting)
        for lang in pc.unique(table["lang"]).to_pylist():
            texts = table["text"].filter(pc.equal(table["lang"], lang)).cast(pa.large_string()).combine_chunks()
            yield lang, *tokenise(texts)

    for batch in batches:
        rows = max(1, size * len(batch) // (4 * batch.nbytes + 1))
        for start in range(0, len(batch), rows):
            waiting.append(batch.slice(start, rows))
            if sum(b.nbytes for b in waiting) >= size:
                yield from tokenised()
                waiting.clear()
    if waiting:
        yield from tokenised()


def _word_hashes(lang: str, words: pa.Array) -> np.ndarray:
    seed = zlib.crc32(lang.encode())
    return np.array([0, *[xxhash.xxh64_intdigest(w, seed) for w in words.to_pylist()]], np.uint64)


def _hashes(phrases: Phrases, by_word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase, the same in every shard."""
    total = np.zeros(phrases.words.shape[1], np.uint64)
    for place in phrases.words:
        total = (total ^ by_word[place]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def _over_shards(docs: DataFrame, rule: Rule, rows: Callable[[Shard], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, rule.shard_bytes):
            yield from rows(shard)

    lang = F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang")
    return docs.select(lang, "text").mapInArrow(run, schema)


def frequent_marks(docs: DataFrame, rule: Rule) -> np.ndarray:
    """A bit field in which every phrase of at most two words with ``min_count`` occurrences has its bit set.

    At most ``mark_bits`` bits reach the driver, however many texts there are.
    """
    def hashed(shard: Shard) -> Iterator[pa.RecordBatch]:
        lang, words, numbers = shard
        by_word = _word_hashes(lang, words)
        for phrases in PhraseIndex(numbers, MARKED_WORDS).levels():
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(phrases, by_word).view(np.int64)), pa.array(phrases.counts)], names=["hash", "n"])

    bit = F.col("hash").bitwiseAND(F.lit(rule.mark_bits - 1))
    marks = (
        _over_shards(docs, rule, hashed, "hash long, n long")
        .groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= rule.min_count)
        .select(F.shiftright(bit, 6).alias("at"), F.expr("shiftleft(1L, cast(hash & 63 AS int))").alias("bits"))
        .groupBy("at").agg(F.bit_or("bits").alias("bits"))
    ).toArrow()
    field = np.zeros(max(1, rule.mark_bits >> 6), np.int64)
    field[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return field


def _marked(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(field) * 64 - 1)
    return (field.view(np.uint64)[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def phrase_counts(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """lang, phrase, words (how many) and n of every phrase that occurs ``min_count`` times or more.

    The empty phrase stands for all words of its language and is always there.
    """
    marks = docs.sparkSession.sparkContext.broadcast(frequent_marks(docs, rule))

    def listed(shard: Shard) -> Iterator[pa.RecordBatch]:
        lang, words, numbers = shard
        by_word = _word_hashes(lang, words)

        def batch(texts: pa.Array, size: int, counts: np.ndarray) -> pa.RecordBatch:
            columns = [pa.array([lang] * len(texts), pa.string()), texts.cast(pa.binary()),
                       pa.array(np.full(len(texts), size, np.int32)), pa.array(counts.astype(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])

        yield batch(pa.array([b""]), 0, np.array([np.count_nonzero(numbers)]))
        kept = np.ones(1, bool)
        for size, phrases in enumerate(PhraseIndex(numbers, rule.max_words).levels(), 1):
            if size <= MARKED_WORDS:
                kept = _marked(marks.value, _hashes(phrases, by_word))
            else:
                kept = kept[phrases.without_last] & kept[phrases.without_first]
            parts = [words.take(pa.array(place[kept] - 1)) for place in phrases.words]
            texts = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
            yield batch(texts, size, phrases.counts[kept])

    return (
        _over_shards(docs, rule, listed, "lang string, phrase binary, words int, n long")
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"), "words").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= rule.min_count) | (F.col("words") == 0))
    )


def _part(phrase: Column, start: Column, words: Column) -> Column:
    """``words`` words of a phrase from number ``start`` on, counted from 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, words), " ")


def collocations(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The best phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase and ``n`` all words of its language.  Of the places where the phrase can be
    cut in two, the one counts at which its parts, found ``l`` and ``r`` times, explain it best; the score is
    a * a / (l * r) in millionths, rounded down.

    Null texts hold no words; a null language is ``und``; repeated rows count each; an empty table
    gives no rows; other columns are ignored.  Texts of any length are indexed whole.
    """
    counts = phrase_counts(docs, rule).checkpoint()
    phrases = counts.where(F.col("words") > 1).select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    halves = phrases.select("lang", "phrase", "words", "a", cut).select(
        "lang", "phrase", "a", "cut", _part(F.col("phrase"), F.lit(1), F.col("cut")).alias("left"),
        _part(F.col("phrase"), F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))
    exact = {c: f"CAST({c} AS DECIMAL(16, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) DIV ({exact['l']} * {exact['r']})")
    scored = (
        halves
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst"))
    )
    inner = F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("words") - 1),
        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: _part(F.col("phrase"), at, size)))))
    around = phrases.where(F.col("words") > 2).select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
    absorbed = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(absorbed, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < rule.absorbed * F.col("a")))
    best = top_k_per_group(
        kept.select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score"), ["lang"],
        (("score", "desc"), ("a", "desc"), ("phrase", "asc")), rule.per_language)
    words = counts.where(F.col("words") == 0).select("lang", "n")
    return best.join(words, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 best phrases of two or three words in every language of the documents."""
    return collocations(documents(spark, folder))
