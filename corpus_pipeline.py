"""Turn the ``documents`` table into packed training sequences.

Each stage takes the documents that the stages before it kept.  ``run`` writes every stage's result as
Parquet below ``spark.checkpoint.dir`` and reads it back, so that a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm import decontamination, packing, privacy, quality_model, simhash
from loglens.llm.texts import documents
from loglens.session import scratch_path


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality model rejects."""
    scored = quality_model.score(docs, quality_model.reviews(spark, folder))
    return scored.where(~F.col("rejected")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that hold a passage of a benchmark item."""
    return decontamination.without_contamination(docs, decontamination.benchmark(spark, folder))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data, and words that reveal it, inside the texts."""
    return privacy.sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document with their places in sequences of 2048."""
    return packing.pack(docs, packing.default_tokenizer(), with_ids=True)


STAGES = [
    ("quality", drop_bad),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("personal_data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the ``documents`` of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
