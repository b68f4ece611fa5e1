from pyspark.sql import functions as F

from loglens.llm.language import document_languages, identify, learn_samples

SCHEMA = "doc_id long, text string, lang string, score string, held_out int"


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 150
    assert sum(r.lang_pred == r.lang for r in rows) > 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    # invented sentences, one language each
    rows = [(i, "the house and the garden of the king " * 3, "en", None, 1) for i in range(8)]
    rows += [(i, "das haus und der garten des königs " * 3, "de", None, 1) for i in range(8, 16)]
    rows += [(20, None, "en", None, 1), (21, "", None, None, 1), (22, "12 ½ !?", "de", None, 1), (None, "und der garten", "en", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    samples = learn_samples(docs)
    assert set(samples) == {"en", "de"}
    long = spark.createDataFrame([(23, "der garten des königs " * 50_000, None, None, 1)], SCHEMA)
    found = {r.doc_id: r for r in identify(docs.union(long), samples).collect()}
    assert {found[i].lang_pred for i in (20, 21, 22)} == {"und"}
    assert found[0].lang_pred == "en" and found[9].lang_pred == found[None].lang_pred == found[23].lang_pred == "de"
    assert identify(docs.limit(0), samples).count() == 0
    assert identify(docs, {}).where(F.col("lang_pred") != "und").count() == 0
