from pyspark.sql import functions as F

from loglens.llm import texts
from loglens.llm.decontamination import contamination
from loglens.llm.privacy import report
from loglens.llm.texts import join_words
from tests.conftest import plan_text


def test_long_word_lists_need_one_read(spark, scratch, monkeypatch):
    spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "the").otherwise(F.concat(F.lit("w"), F.col("id") % 50)).alias("word")).write.parquet(f"{scratch}/words")
    rows = spark.read.parquet(f"{scratch}/words")
    listed = spark.createDataFrame([("the", 1), ("w7", 2), ("w7", 3), ("unseen", 4)], "word string, n int")
    keep = ["word", (F.col("id") * 2).alias("twice")]
    short = join_words(rows, listed, "word", keep)
    monkeypatch.setattr(texts, "BROADCAST_BYTES", 0)
    long = join_words(rows, listed, "word", keep)
    assert plan_text(long, "simple").count("FileScan") == 1  # before it runs: a plan that ran is printed twice
    assert long.columns == short.columns == ["word", "twice", "n"]
    assert sorted(long.collect()) == sorted(short.collect()) and long.count() > 1000


def test_results_do_not_depend_on_what_is_broadcast(spark, monkeypatch):
    # names and addresses are made up for this test
    rows = [(i, f"a {w} zorblatt wrote from zorblatt@mail.example {w}", None) for i, w in enumerate(("red", "blue", "green", "grey"))]
    rows += [(i, f"plain words number {i} about boats", None) for i in range(10, 60)] + [(70, "zorblatt alone", None), (71, None, "x"), (71, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    items = spark.createDataFrame([(1, "about boats"), (2, "zorblatt")], "item_id long, text string")

    def found():
        return [sorted(map(str, out.collect())) for out in (report(docs), contamination(docs, items))]

    short = found()
    monkeypatch.setattr(texts, "BROADCAST_BYTES", 0)
    assert found() == short and any("removed" in r or "generalised" in r for r in short[0])
