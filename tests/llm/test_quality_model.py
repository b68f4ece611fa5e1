import random

from loglens.llm.quality_model import ABSTAIN, BAD, GOOD, Training, posteriors, profiles, reviews, score, scored_documents, telling_words, votes

SCHEMA = "doc_id long, text string, votes string, words int"


def test_accuracies_follow_agreement():
    # made-up labellers: the second agrees with the reviewers, the third votes at random
    rng = random.Random(1)
    patterns = {}
    for _ in range(5000):
        bad = rng.random() < 0.2
        cast = (int(bad) if rng.random() < 0.3 else ABSTAIN, int(bad ^ (rng.random() < 0.05)), rng.randint(0, 1))
        patterns[cast] = patterns.get(cast, 0) + 1
    found = posteriors(patterns)
    assert found[ABSTAIN, 1, 0] > 0.7 and found[ABSTAIN, 1, 1] > 0.7
    assert found[ABSTAIN, 0, 1] < 0.1 and found[ABSTAIN, 0, 0] < 0.1
    assert posteriors({}) == {}


def test_unseen_toxic_documents_are_rejected(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("doc_id % 2 = 1")
    found = score(docs, reviews(spark, folder).where("doc_id % 2 = 0")).select("doc_id", "rejected").join(labels, "doc_id").collect()
    toxic = [r.rejected for r in found if r.toxic == 1]
    clean = [r.rejected for r in found if r.toxic == 0 and r.quality == 1]
    print("toxic", sum(toxic), len(toxic), "clean", sum(clean), len(clean))
    assert len(toxic) > 200 and sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.02 * len(clean)


def test_every_telling_word_counts_however_small_the_fitting_sample(spark):
    # made-up documents: 1500 bad words, each in 8 reviewed documents among 3000, and in one that nobody reviewed
    letters = lambda i: "".join(chr(97 + i // 26**k % 26) for k in range(3))
    bad = [" ".join(f"{letters(i)}q" for i in range(g, 1500, 10)) for g in range(10)]
    rows = [(10 * k + g, f"the garden {bad[g]}", None, 1) for k in range(8) for g in range(10)]
    rows += [(100 + i, "the garden by the river", None, 1) for i in range(3000)]
    rows += [(5000 + i, f"the garden {letters(i)}q", None, 1) for i in range(1500)] + [(9000, "the garden", None, 1), (9001, None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    profiled = profiles(docs)
    verdicts = spark.createDataFrame([(r[0], r[0] < 100) for r in rows if r[0] < 5000], "doc_id long, bad boolean")
    telling = telling_words(profiled, verdicts)
    assert {r.word for r in telling.collect()} == {f"{letters(i)}q" for i in range(1500)}
    cast = {r.doc_id: r.votes[1] for r in votes(profiled, telling).collect()}
    assert all(cast[5000 + i] == BAD for i in range(1500))
    assert (cast[100], cast[9000], cast[9001]) == (GOOD, GOOD, ABSTAIN)
    found = score(docs, verdicts, Training(documents=100)).where("doc_id >= 5000 and doc_id < 9001")
    assert {r.doc_id for r in found.where("rejected").collect()} == {*range(5000, 6500)}


def test_odd_documents(spark, data_root):
    good = "the garden and the house by the river were quiet all day "
    rows = [(i, good + str(i), "x", 1) for i in range(30)] + [(40 + i, f"you stupid worthless {i}", "x", 1) for i in range(10)]
    rows += [(90, None, "x", 1), (91, "", None, None), (92, "12 34", "x", 1), (93, good * 5000, "x", 1), (None, good, "x", 1), (1, good + "1", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    out = score(docs).collect()
    assert len(out) == len(rows) and set(docs.columns) < set(score(docs).columns)
    assert {r.doc_id for r in out if r.rejected} == {*range(40, 50), 90, 91, 92, 93}  # 93 repeats one sentence
    assert score(docs.limit(0)).count() == 0
    assert score(docs.where("doc_id < 30")).where("rejected").count() == 0
    assert scored_documents(spark, f"{data_root}/sf0.001").columns == ["doc_id", "bad_score", "rejected"]
