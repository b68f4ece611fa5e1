import random
import re
from collections import Counter

from loglens.llm.quality_rules import judge, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_a_plain_version(spark, data_root):
    folder = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    out = judged_documents(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in out} == {i: plain(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in out)
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good = [r.kept for r in out if labels.get(r.doc_id) == 1 and r.n_words >= 10]
    bad = [r.kept for r in out if labels.get(r.doc_id) == 0]
    print(sum(good), len(good), sum(bad), len(bad), Counter(b for r in out if labels.get(r.doc_id) == 1 for b in r.broke))
    assert sum(good) > 0.97 * len(good) and sum(bad) < 0.5 * len(bad)


def test_thresholds_follow_the_source(spark):
    rng = random.Random(3)
    # made-up sources: prose, and tables that use a bar after every word
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    rows = [(i, " ".join(word() for _ in range(40)), "en", "prose", 1) for i in range(150)]
    rows += [(1000 + i, " | ".join(word() for _ in range(40)), "en", "tables", 1) for i in range(150)]
    rows += [(2000, " | ".join(word() for _ in range(40)), "en", "prose", 1)]
    rows += [(2001, " ".join(word() for _ in range(40)), None, None, 1), (2002, None, "en", "prose", 1), (None, "", None, "x", 1)]
    rows += [(2003, " ".join(str(i) for i in range(60_000)), "en", "rare", 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    out = {r.doc_id: r for r in judge(docs).collect()}
    assert all(out[i].kept for i in range(150)) and all(out[1000 + i].kept for i in range(150))
    assert out[2000].broke == ["symbols_per_word"] and not out[2000].kept
    assert out[2001].kept and out[2003].kept and not out[2002].kept and not out[None].kept
    assert judge(docs).count() == len(rows) and judge(docs.limit(0)).count() == 0
