"""Find passages of benchmark items in training documents through a positional inverted index.

A window is ten consecutive words of an item.  It can only occur where its rarest word does, so
the index stores the postings of these words alone.  Each posting keeps the words around it: the
postings of the window's other words, shifted by their offsets, meet there without further lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import ascii_lower, documents, hex_digest, join_words, split_words, whole_text

#: What separates words: ASCII characters other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10


def words(text: Column | str) -> Column:
    return split_words(ascii_lower(whole_text(text)), SEPARATORS)


def windows(items: DataFrame, length: int = WINDOW) -> DataFrame:
    """item_id and phrase (array of words) of each window; a shorter item is one window."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return (
        items.select("item_id", words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("phrase"))
        .distinct()
    )


def rarest_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Adds ``term``, the phrase's word with the fewest occurrences in ``docs``, and its offset.

    Phrases with a word that no document has are left out: they cannot occur.
    """
    places = phrases.select("item_id", "phrase", F.posexplode("phrase").alias("offset", "term"))
    tokens = docs.select(F.explode(words("text")).alias("term"))
    terms = places.select("term").distinct().checkpoint()
    counts = join_words(tokens, terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term"))
    return (
        places.join(counts, "term", "left").groupBy("item_id", "phrase").agg(rarest.alias("rarest"))
        .where("rarest.n > 0").select("item_id", "phrase", "rarest.offset", "rarest.term")
    )


def postings(docs: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The index: term, doc_id, text_hash, position (from 0), and the words up to ``reach`` around.

    ``first`` is the position of the first of these words.
    """
    first = F.greatest(F.col("position") - reach, F.lit(0))
    tokens = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words("text").alias("words"))
        .select("doc_id", "text_hash", "words", F.posexplode("words").alias("position", "term"))
    )
    return join_words(tokens, terms, "term", [
        "term", "doc_id", "text_hash", "position", first.alias("first"),
        F.slice("words", first + 1, F.col("position") - first + reach + 1).alias("around")])


def occurrences(docs: DataFrame, items: DataFrame, length: int = WINDOW, slack: int = 5) -> DataFrame:
    """doc_id, text_hash, item_id, start, length and ``exact`` of every match of a window.

    ``text_hash`` tells rows apart that share an id.  An exact match has the window's words in
    order.  Otherwise it is a match by proximity: all of them stand, in any order, within
    ``length + slack`` words of the rarest one.
    """
    phrases = rarest_words(docs, windows(items, length)).checkpoint()
    index = postings(docs, phrases.select("term").distinct().checkpoint(), length + slack).checkpoint()
    start = F.col("position") - F.col("offset")
    here = F.when(start >= F.col("first"), F.slice("around", start - F.col("first") + 1, F.size("phrase")))
    return (
        join_words(index, phrases, "term")
        .withColumn("exact", F.coalesce(here == F.col("phrase"), F.lit(False)))
        .where(F.col("exact") | (F.size(F.array_except("phrase", "around")) == 0))
        .select("doc_id", "text_hash", "item_id", start.alias("start"), F.size("phrase").alias("length"), "exact")
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: how much of it repeats benchmark windows.

    ``n_hit`` counts its words inside any exact occurrence, ``n_items`` and ``items_sha256`` tell the
    items, and ``n_near_items`` counts items found by proximity alone.  Null texts have no words;
    items without words never match; repeated rows get equal results.  Empty tables are fine.
    """
    found = occurrences(docs, items)
    key = ["doc_id", "text_hash"]
    in_order = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    covered = (
        found.where("exact").select(*key, "start", "length").distinct()
        .withColumn("reached", F.coalesce(F.max(end).over(in_order), F.lit(0)))
        .groupBy(*key).agg(F.sum(F.greatest(end - F.greatest("start", "reached"), F.lit(0))).alias("n_hit"))
    )
    by_item = found.groupBy(*key, "item_id").agg(F.max("exact").alias("exact"))
    ids = F.sort_array(F.collect_list(F.when(F.col("exact"), F.col("item_id").cast("string"))))
    listed = by_item.groupBy(*key).agg(
        F.count_if("exact").alias("n_items"), F.count_if(~F.col("exact")).alias("n_near_items"), ids.alias("items"))

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words("text")).cast("long").alias("n_words"))
    same_row = "{}.text_hash = {}.text_hash AND {}.doc_id <=> {}.doc_id"
    zero = F.lit(0).cast("long")
    n_hit = F.coalesce("c.n_hit", zero)
    return (
        rows.alias("r")
        .join(listed.alias("l"), F.expr(same_row.format("r", "l", "r", "l")), "left")
        .join(covered.alias("c"), F.expr(same_row.format("r", "c", "r", "c")), "left")
        .select(
            "r.doc_id", "r.n_words", n_hit.alias("n_hit"), F.coalesce("n_items", zero).alias("n_items"),
            hex_digest(F.coalesce(F.array_join("items", ","), F.lit(""))).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"), F.coalesce("n_near_items", zero).alias("n_near_items"),
        )
    )


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no window of any item; columns stay as they are."""
    hit = occurrences(docs, items).where("exact").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    same = docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"])
    return docs.join(hit, same, "left_anti")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table: item_id, text."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words found in every document."""
    return contamination(documents(spark, folder), benchmark(spark, folder))
