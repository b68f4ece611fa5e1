import hashlib
import re

from loglens.llm.decontamination import contaminated_documents, contamination, without_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain(docs, items):
    """Every window against every position."""
    windows = {}
    for item, text in items:
        ws = split(text)
        for i in range(max(1, len(ws) - 9) if ws else 0):
            windows.setdefault(tuple(ws[i:i + 10]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    out = []
    for doc_id, text in docs:
        ws, hit, found = split(text), set(), set()
        for n in lengths:
            for i in range(len(ws) - n + 1):
                if ids := windows.get(tuple(ws[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(ws), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=str)


def test_matches_every_window_at_every_position(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    out = sorted((tuple(r)[:6] for r in contaminated_documents(spark, folder).collect()), key=str)
    assert out == plain(docs, items) and any(r[5] for r in out)


def test_odd_documents_and_items(spark):
    ten = "One two three four five six seven eight nine ten"
    items = [(1, f"{ten} eleven"), (2, "Straße é"), (3, None), (4, "..."), (5, "a a a"), (10, ten), (6, "never seen words")]
    docs = [
        (1, None), (2, ""), (3, f"x {ten.upper()}, eleven y"), (3, "strasse"), (4, "straße-É straße é"), (5, "a " * 30_000),
        (None, "a-a-a"), (6, "ten nine eight seven six five four three two one"), (7, ten), (7, ten), (8, "a a"),
    ]
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item_id string, start int")
    bench = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    out = contamination(rows, bench).collect()
    assert sorted((tuple(r)[:6] for r in out), key=str) == plain(docs, items)
    assert [r.n_near_items for r in out if r.doc_id == 6] == [2]
    kept = without_contamination(rows, bench)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 6, 8]
    assert contamination(rows.limit(0), bench).count() == 0
    assert contamination(rows, bench.limit(0)).where("contaminated").count() == 0
