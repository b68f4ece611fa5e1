"""Find and remove personal data, and words that give it away.

Emails, addresses, card and phone numbers follow fixed patterns.  Each value found is a protected
entity.  A word near an entity that few documents without the entity hold reveals it even when the
entity itself is gone.  Its disclosure is the pointwise mutual information of word and entity, both
counted in documents, as a share of the entity's own information: 1 if no other document has the word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.texts import bind, documents, hex_digest, is_small, join_words, running, whole_text

#: Kinds in the order that breaks ties, each with a pattern and what marks a text that may have it.
#: A match can only start where its run of characters does or where the last match ended, which the
#: lookbehinds say; possessive quantifiers keep the search linear.
PATTERNS = {
    "email": (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "."),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", ""),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
}
GENERALISED, REMOVED = "generalised", "removed"
KINDS = [*PATTERNS, GENERALISED, REMOVED]


@dataclass(frozen=True)
class Disclosure:
    """When a word counts as revealing: its disclosure, in so many different surroundings at least."""

    generalise: float = 0.85
    remove: float = 0.95
    surroundings: int = 3
    reach: int = 60


def _matches(text: Column, pattern: Column) -> Column:
    """start, end (in characters) and value of the leftmost matches that do not overlap."""
    pieces = F.transform(F.split(text, pattern), F.length)
    # What lies before each match, and its value; the piece after the last match has none.
    found = F.filter(F.arrays_zip(pieces.alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value")), lambda m: m["value"].isNotNull())

    def placed(matches: Column) -> Column:
        before = running(F.transform(matches, lambda m: m["gap"] + F.length(m["value"])))

        def span(match: Column, at: Column) -> Column:
            start = at + match["gap"]
            return F.struct(start.alias("start"), (start + F.length(match["value"])).alias("end"), match["value"].alias("value"))

        return F.zip_with(matches, before, span)

    return bind(found, placed)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the checksum of a card number holds: every second digit from the right is doubled."""
    each = F.split(F.reverse(digits), "(?!^)(?!$)")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.when(d.cast("int") > 4, 2 * d.cast("int") - 9).otherwise(2 * d.cast("int"))))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    value = match["value"]
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _spans(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))


def detect(text: Column) -> Column:
    """Personal data by start, then kind (an index into ``KINDS``): start, kind, end, value."""
    has_digit = text.rlike("[0-9]")
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")
    found = []
    for kind, (pattern, sign) in PATTERNS.items():
        valid = F.filter(_matches(text, F.lit(pattern)), partial(_valid, kind))
        likely = text.contains(sign) & (F.lit(True) if kind == "email" else has_digit)
        found.append(F.when(likely, _spans(kind, valid)).otherwise(none))
    return F.sort_array(F.concat(*found))


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with a hash of their text (ids may repeat) and the personal data found."""
    text = whole_text("text")
    return docs.withColumn("_text", text).withColumn("_hash", F.xxhash64("_text")).withColumn("_found", detect(F.col("_text")))


def _words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.split(F.lower(text), r"\P{L}+"))


def _wide(text: str) -> Column:
    """A text with four bytes for each character, so that a place in it is found without reading up to there."""
    return F.encode(text, "UTF-32")


def _slice(wide: Column, start: Column, end: Column) -> Column:
    return F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")


def mentions(docs: DataFrame, reach: int) -> DataFrame:
    """_row, _doc, entity and the text around it (whole words within ``reach`` characters).

    ``_row`` tells all rows apart, ``_doc`` is the same for repeated ones.
    """
    def mention(wide: Column, at: Column) -> Column:
        first = F.greatest(at["start"] - reach, F.lit(0))
        before = F.regexp_replace(_slice(wide, first, at["start"]), r"^\p{L}+", "")
        after = F.regexp_replace(_slice(wide, at["end"], at["end"] + reach), r"\p{L}+$", "")
        entity = F.concat(at["kind"], F.lit(":"), F.translate(F.lower(at["value"]), " ()-", ""))
        return F.struct(entity.alias("entity"), F.lower(F.concat(before, F.lit(" "), after)).alias("around"))

    # The surroundings are cut out first, so that a long text is not copied for each mention.
    mentioned = bind(_wide("_text"), lambda wide: F.transform("_found", lambda at: mention(wide, at)))
    return (
        _rows(docs).where(F.size("_found") > 0)
        .select(F.monotonically_increasing_id().alias("_row"), F.xxhash64("doc_id", "_text").alias("_doc"), F.explode(mentioned).alias("at"))
        .select("_row", "_doc", "at.entity", "at.around")
    )


def revealing_words(docs: DataFrame, near: DataFrame, rule: Disclosure) -> DataFrame:
    """entity, word and disclosure of the words that reveal an entity.

    Copies of a passage count as one surrounding.  Wherever in a document word and entity stand, it
    counts once as having both.
    """
    total = docs.count()
    near_words = F.filter(_words(F.col("around")), lambda w: F.length(w) > 2)
    pairs = (
        near.select("entity", "around").distinct()
        .select("entity", F.explode(near_words).alias("word"))
        .groupBy("entity", "word").agg(F.count("*").alias("surroundings"))
        .where(F.col("surroundings") >= rule.surroundings)
        .checkpoint()
    )
    text = whole_text("text")
    words = docs.select(F.xxhash64("doc_id", text).alias("_doc"), F.explode(_words(text)).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    mentioned = near.select("entity", "_row").distinct().groupBy("entity").agg(F.count("*").alias("mentioned"))

    def disclosure(together: Column) -> Column:  # null for an entity that every document has
        return 1 + F.try_divide(F.log2(together / F.col("n")), -F.log2(F.col("mentioned") / F.lit(total)))

    # Only pairs that would pass if every mention came with the word are worth counting together.
    possible = (
        pairs.join(counts, "word").join(mentioned, "entity").select("entity", "word", "n", "mentioned")
        .where(disclosure(F.least("mentioned", "n")) >= rule.generalise)
        .checkpoint()
    )
    together = (
        join_words(words, possible.select("entity", "word"), "word")
        .join(near.select("_doc", "entity").distinct(), ["_doc", "entity"], "left_semi")
        .groupBy("entity", "word").agg(F.count("*").alias("together"))
    )
    return (
        possible.join(together, ["entity", "word"])
        .select("entity", "word", disclosure(F.col("together")).alias("disclosure"))
        .where(F.col("disclosure") >= rule.generalise)
    )


def find_private(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """``row``, a struct with all columns of ``docs``, and ``private_spans``: start, kind, end, value by start and kind.

    Revealing words count in every document, whether or not it mentions the entity they reveal.  Very long texts
    are searched whole, in time that grows with their length.
    """
    near = mentions(docs, rule.reach).checkpoint()
    revealing = revealing_words(docs, near, rule).groupBy("word").agg(F.max("disclosure").alias("worst")).checkpoint()
    text = whole_text("text")
    words = docs.select(F.col("doc_id").alias("_id"), F.xxhash64(text).alias("_hash"), F.explode(_words(text)).alias("word"))
    by_row = (
        join_words(words, revealing, "word").distinct()
        .groupBy("_id", "_hash").agg(*[
            F.array_join(F.sort_array(F.collect_list(F.when(wanted, F.col("word")))), "|").alias(name)
            for name, wanted in ((GENERALISED, F.col("worst") < rule.remove), (REMOVED, F.col("worst") >= rule.remove))
        ])
        .checkpoint()
    )
    # A word list for few documents goes to the texts; only longer ones bring the texts to it.
    by_row = F.broadcast(by_row) if is_small(by_row) else by_row
    rows = _rows(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    joined = rows.join(by_row, rows["doc_id"].eqNullSafe(by_row["_id"]) & (rows["_hash"] == by_row["_hash"]), "left")

    def named(kind: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(kind), F.lit(r")(?!\p{L})"))
        return F.when(F.length(kind) > 0, _spans(kind, _matches(F.col("_text"), pattern))).otherwise(F.array())

    return joined.select("row", F.sort_array(
        F.concat("_found", named(GENERALISED), named(REMOVED))).alias("private_spans"))


def report(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """What each document holds: counts by kind, a digest of the patterns' spans, and all spans as text.

    Null and empty texts hold nothing; repeated rows are reported each; an empty table gives no rows.
    """
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    spans = F.col("private_spans")
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)]
    base = F.filter(spans, lambda s: s["kind"] < len(PATTERNS))
    return find_private(docs.select("doc_id", "text"), rule).select(
        "row.doc_id", *counts, hex_digest(listed(base)).alias("base_sha256"), listed(spans).alias("spans"))


def sanitise(docs: DataFrame, rule: Disclosure = Disclosure()) -> DataFrame:
    """The documents with personal data replaced by its kind, and revealing words generalised or removed.

    Columns stay as they are; texts without findings, null ones included, do not change.
    """
    signs = F.array(*[F.lit(f"[{kind.upper()}]") for kind in PATTERNS], F.lit("[WORD]"), F.lit(""))

    def clean(spans: Column) -> Column:
        return bind(_wide("row.text"), lambda wide: bind(F.transform(spans, lambda s: s["end"]), lambda ends: replaced(spans, wide, ends)))

    def replaced(spans: Column, wide: Column, ends: Column) -> Column:
        pieces = F.zip_with(spans, running(ends, F.greatest), lambda s, at: F.when(
            s["start"] >= at, F.concat(_slice(wide, at, s["start"]), F.get(signs, s["kind"]))))
        return F.concat(F.array_join(pieces, ""), _slice(wide, F.array_max(ends), F.length("row.text")))

    text = F.when(F.size("private_spans") > 0, clean(F.col("private_spans"))).otherwise(F.col("row.text"))
    found = find_private(docs, rule)
    return found.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return report(documents(spark, folder))
