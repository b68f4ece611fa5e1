"""Filter documents by rules whose thresholds follow each language and source.

Values are counted into logarithmic bins.  These counts are a quantile sketch that merges by
addition, in any order and with the same result, and errs by at most one bin (``_GROWTH``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import WHITE_SPACE, bind, documents, split_words, whole_text

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
_GROWTH = 1.02
_LEAST = 0.001


@dataclass(frozen=True)
class Rule:
    """A document fails above the upper fence: third quartile + spread * quartile range + slack.

    ``slack`` is what a document may exceed the rest by even where all others are equal.
    """

    value: str
    slack: float
    spread: float = 3.0


RULES = {
    "symbols_per_word": Rule("n_symbols / n_words", 0.2),
    "duplicate_lines": Rule("n_dup_lines / n_lines", 0.2),
    "repeated_words": Rule("n_repeat_words / n_words", 0.1),
    "word_length": Rule("word_chars / n_words", 2.0),
}


def _repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text has twice or more."""
    n = REPEAT_WINDOW
    starts = F.when(F.size(words) > n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(F.array())
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))

    def covered(found: Column) -> Column:
        by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = bind(by_hash, lambda rows: F.transform(rows, lambda x, k: F.when(
            (F.get(rows, k - 1)["h"] == x["h"]) | (F.get(rows, k + 1)["h"] == x["h"]), x["i"])))
        places = F.sort_array(F.filter(again, lambda i: i.isNotNull()))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(places, none, lambda so_far, i: F.struct(
            (so_far["n"] + i + n - F.greatest(i, so_far["end"])).alias("n"), (i + n).alias("end")), lambda x: x["n"])

    return bind(hashes, lambda found: F.when(F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(0))


def features(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts that the rules use."""
    text = whole_text("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        "doc_id", "lang", "source",
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
        bind(split_words(text, WHITE_SPACE), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated"))).alias("words"),
    )
    return counted.select(
        "doc_id", "lang", "source", *[F.col(c).cast("long").alias(name) for c, name in (
            ("words.n", "n_words"), ("word_chars", "word_chars"), ("n_symbols", "n_symbols"),
            ("lines.again", "n_dup_lines"), ("words.repeated", "n_repeat_words"), ("lines.n", "n_lines"))])


def sketch(values: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``keys``, rule, bin and n: sketches of the rules' values, to be merged by adding n."""
    measured = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(rule.value).alias("value")) for name, rule in RULES.items()])
    bin_ = F.when(F.col("at.value") < _LEAST, 0).otherwise(F.ceil(F.log(F.col("at.value") / _LEAST) / F.log(F.lit(_GROWTH))))
    return (
        values.where("n_words > 0").select(*keys, F.explode(measured).alias("at"))
        .groupBy(*keys, F.col("at.rule").alias("rule"), bin_.cast("int").alias("bin")).agg(F.count("*").alias("n"))
    )


def fences(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """For each of ``keys`` the number of documents, and each rule's upper fence as a column."""
    of_rule = Window.partitionBy(*keys, "rule")
    ranked = sketches.withColumn("total", F.sum("n").over(of_rule)).withColumn(
        "below", F.sum("n").over(of_rule.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)))

    def quartile(share: float) -> Column:
        bin_ = F.min(F.when(F.col("below") >= share * F.col("total"), F.col("bin")))
        return F.when(bin_ == 0, 0.0).otherwise(_LEAST * F.pow(F.lit(_GROWTH), bin_))

    quartiles = ranked.groupBy(*keys, "rule").agg(
        F.max("total").alias("total"), quartile(0.25).alias("low"), quartile(0.75).alias("high"))
    limits = [
        F.max(F.when(F.col("rule") == name, F.col("high") + rule.spread * (F.col("high") - F.col("low")) + rule.slack)).alias(name)
        for name, rule in RULES.items()
    ]
    return quartiles.groupBy(*keys).agg(F.max("total").alias("total"), *limits)


def judge(docs: DataFrame, least_documents: int = 100) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the rules it ``broke``.

    Thresholds come from the documents of the same language and source, or, where these are fewer than
    ``least_documents``, from all of the language: the merged sketch.  Null languages and sources are
    groups like any other.  Null and empty texts have no words and fail.  Repeated rows are judged each.
    """
    values = features(docs).checkpoint()
    by_source = sketch(values, ["lang", "source"])
    by_language = by_source.groupBy("lang", "rule", "bin").agg(F.sum("n").alias("n"))
    fine, coarse = fences(by_source, ["lang", "source"]).alias("f"), fences(by_language, ["lang"]).alias("c")
    base_failed = (F.col("v.n_words") < 10) | (100 * F.col("v.n_repeat_words") > 20 * F.col("v.n_words"))
    enough = F.coalesce(F.col("f.total") >= least_documents, F.lit(False))
    broke = F.filter(F.array(*[
        F.when(F.expr(rule.value) > F.when(enough, F.col(f"f.{name}")).otherwise(F.col(f"c.{name}")), F.lit(name))
        for name, rule in RULES.items()
    ]), lambda name: name.isNotNull())
    joined = (
        values.alias("v")
        .join(fine, F.expr("v.lang <=> f.lang AND v.source <=> f.source"), "left")
        .join(coarse, F.expr("v.lang <=> c.lang"), "left")
    )
    return joined.select(
        *[f"v.{c}" for c in ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base_failed.alias("base_failed"), F.when(F.col("v.n_words") > 0, broke).otherwise(F.array()).alias("broke"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             (~F.col("base_failed") & (F.size("broke") == 0)).alias("kept"), "broke")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document."""
    return judge(documents(spark, folder))
