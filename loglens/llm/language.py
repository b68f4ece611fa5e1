"""Tell a text's language by compression: the language whose sample text helps most."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.texts import documents

UNDETERMINED = "und"
#: Anything but letters tells nothing about the language.
_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK = 2048
_LEVEL = 6


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of learning: one in four, by the checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def letters(text: str) -> str:
    return _NO_LETTERS.sub(" ", text.lower()).strip()


def learn_samples(docs: DataFrame, per_language: int = 96, pieces: int = 4, size: int = 32768) -> dict[str, bytes]:
    """Sample text of each language, at most ``size`` bytes, most frequent language first.

    ``per_language`` documents, chosen by a hash of their id, share the size equally.  Long ones give ``pieces``
    pieces from their beginning to their end.  Only documents with a language and text that are not
    held out count.  The driver holds ``size`` characters a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & ~held_out(F.col("doc_id")))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", F.length("text"))
    share = size // per_language
    length, piece = F.length("text"), share // pieces
    starts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda k: F.floor(k * (length - piece) / max(pieces - 1, 1)).cast("int"))
    spread = F.array_join(F.transform(starts, lambda start: F.substring("text", start + 1, F.lit(piece))), " ")
    chosen = (
        known.select("doc_id", "lang", F.when(length <= share, F.col("text")).otherwise(spread).alias("text"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= per_language)
    )
    texts: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        texts.setdefault(row.lang, []).append(letters(row.text).encode()[:share - 1])
    frequent = sorted(texts, key=lambda lang: (-len(texts[lang]), lang))
    return {lang: b" ".join(texts[lang]) for lang in frequent}


class Compressors:
    """Bytes that a text takes when each language's sample precedes it."""

    def __init__(self, samples: dict[str, bytes]):
        import zstandard

        self.languages = list(samples)
        self._by_language = []
        for sample in samples.values():
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=_LEVEL)
            self._by_language.append(zstandard.ZstdCompressor(
                level=_LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False))

    def classify(self, text: str | None) -> tuple[str, float]:
        """The language and its margin: the share of bytes saved against the runner-up.

        The text goes in as blocks, so that the samples matter to its end.
        """
        cleaned = letters(text or "")
        if not self.languages or not any(map(str.isalpha, cleaned)):
            return UNDETERMINED, 0.0
        data = cleaned.encode()
        blocks = [data[k:k + _BLOCK] for k in range(0, len(data), _BLOCK)]
        sizes = [sum(len(c.compress(b)) for b in blocks) for c in self._by_language]
        best = min(range(len(sizes)), key=sizes.__getitem__)
        others = sizes[:best] + sizes[best + 1:]
        return self.languages[best], 1.0 - sizes[best] / min(others) if others else 1.0


def identify(docs: DataFrame, samples: dict[str, bytes], margin: float = 0.01) -> DataFrame:
    """doc_id, held_out, lang_pred, score and confident for every row.

    ``score`` is the margin over the runner-up, from 0 to 1; below ``margin`` the prediction is
    rejected as not ``confident``.  Null texts and texts without a letter are ``und`` with score 0.
    Equal sizes go to the language that comes first in ``samples``.  Only the text decides.
    """
    schema = "doc_id long, held_out boolean, lang_pred string, score double, confident boolean"
    types = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()),
                       ("score", pa.float64()), ("confident", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(samples)
        for batch in batches:
            found = [compressors.classify(text.as_py()) for text in batch.column(2)]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), pa.array(languages, pa.string()),
                pa.array(scores, pa.float64()), pa.array([s >= margin for s in scores], pa.bool_()),
            ], schema=types)

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, folder)
    return identify(docs, learn_samples(docs))
