import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from loglens.llm.privacy import KINDS, private_data, report, sanitise

SCHEMA = "doc_id long, text string, _hash string, kind int"
BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def plain(text):
    found = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                    "card": lambda: 14 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 10 <= len(digits) <= 15}
            if good[kind]():
                found.append((m.start(), KINDS.index(kind), f"{kind}:{m.start()}:{m.end()}"))
    kinds = [k for _, k, _ in found]
    digest = hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()
    return (*(kinds.count(k) for k in range(4)), digest)


def test_base_spans_match_the_plain_patterns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = private_data(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in out} == {i: plain(t) for i, t in docs.items()}


def test_odd_texts(spark):
    # made-up fragments of personal data, to provoke overlaps and near misses
    rng = random.Random(6)
    parts = ["a@b.c", "_d@e.f", "@", ".", "1.2.3.4", "255.", "0256", "4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-7713", "+", " ", "-", "é", "7", "x", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", "a" * 2000, "1" * 2000, "a@b" + ".c" * 50_000, "+1" + " 2" * 50_000]
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "a@b.c", "x", 1)] * 2, SCHEMA)
    out = report(rows).collect()
    assert len(out) == len(texts) + 2
    assert {r.doc_id: tuple(r)[1:6] for r in out if r.doc_id is not None} == {i: plain(t) for i, t in enumerate(texts)}
    assert report(rows.limit(0)).count() == 0
    endless = spark.createDataFrame([(1, "a" * 500_000, None, 1), (2, "1" * 500_000, None, 1)], SCHEMA)
    assert {r.spans for r in report(endless).collect()} == {""}


def test_words_that_reveal_an_entity_go(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=4))
    # made-up people: "Zorblatt" stands only near one address, "mail" near all of them
    rows = [(i, f"{word()} {word()} Zorblatt mail {word()} ann@example.org {word()} {word()}.", None, 1) for i in range(6)]
    rows += [(10 + i, f"{word()} {word()} mail {word()} bob{i}@example.org {word()}", None, 1) for i in range(60)]
    rows += [(100, "zorblatt alone mail", None, 1), (101, None, None, 1)]
    rows += [(200 + i, " ".join(word() for _ in range(200)) + " mail", None, 1) for i in range(100)]
    docs = spark.createDataFrame(rows, SCHEMA)
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert all("Zorblatt" not in texts[i] and "mail" in texts[i] and "[EMAIL]" in texts[i] for i in range(6))
    assert texts[100] == " alone mail" and texts[101] is None and texts[200] == rows[68][1]
    spans = report(docs).where(F.col("doc_id") == 0).first().spans
    assert re.fullmatch(r"removed:10:18,email:\d+:\d+", spans)


def test_a_name_used_throughout_long_documents_goes(spark):
    # made-up people: each document names "Zorblatt" once near the address and 40 times far from it
    far = "and then Zorblatt went home " * 40
    rows = [(i, f"it was {start} Zorblatt ann@example.org {'so it was ' * 10}{far}", None, 1) for i, start in enumerate(["one", "two", "three"])]
    rows += [(3, f"ann@example.org {'so it was ' * 10}{far}", None, 1)] * 2
    rows += [(10 + i, "one two three and then so it was went home", None, 1) for i in range(200)]
    texts = sanitise(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(texts) == len(rows) and not any("Zorblatt" in r.text for r in texts)
    assert all(r.text == rows[-1][1] for r in texts if r.doc_id >= 10)


def test_texts_full_of_personal_data(spark):
    mails = [f"é{i % 7} a{i}@b{i}.org" for i in range(50_000)]
    numbers = [f"{i} 10.0.{i % 256}.{i % 300}" for i in range(25_000)]
    docs = spark.createDataFrame([(1, " ".join(mails), "kept", 5), (2, " ".join(numbers), None, 6)], SCHEMA)
    started = time.monotonic()
    found = {r.doc_id: r for r in report(docs).collect()}
    clean = {r.doc_id: r for r in sanitise(docs).collect()}
    assert time.monotonic() - started < 120
    assert found[1].n_email == 50_000 and found[2].n_ip == sum(i % 300 < 256 for i in range(25_000))
    assert clean[1].text == " ".join(f"é{i % 7} [EMAIL]" for i in range(50_000))
    assert clean[2].text == " ".join(f"{i} [IP]" if i % 300 < 256 else n for i, n in enumerate(numbers))
    assert [(r._hash, r.kind) for r in (clean[1], clean[2])] == [("kept", 5), (None, 6)]


def test_overlapping_kinds_are_replaced_once(spark):
    docs = spark.createDataFrame([(1, "call +49 123 4567 890 or 4111 1111 1111 1111!", None, 1), (2, "+4111111111111111", None, 1)], SCHEMA)
    assert {r.doc_id: r.text for r in sanitise(docs).collect()} == {1: "call [PHONE] or [CARD]!", 2: "+4111111111111111"[:0] + "+[CARD]"}
