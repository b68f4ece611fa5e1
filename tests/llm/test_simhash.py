import random

import numpy as np
import xxhash

from loglens.llm.components import components
from loglens.llm.simhash import document_groups, fingerprint, links, near_duplicates, one_of_each_group, trie_pairs

SCHEMA = "doc_id long, text string, fingerprint string, component int"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """doc_id -> smallest doc_id reachable, comparing all pairs."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


def test_fingerprints_match_a_plain_version():
    for text in ["", " \t", "a", "A b", "A b\x0bc", "É b c d e", "x " * 9, "\xa0 b c d   e"]:
        assert fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text), text


def test_groups_match_all_pairs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    want = plain_groups(prints)
    out = document_groups(spark, folder).collect()
    assert len(out) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{prints[i]:016x}", want[i]) for i in texts}


def test_links_connect_all_close_fingerprints(spark):
    rng = random.Random(4)
    seeds = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    prints = {s ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) for s in seeds for _ in range(12)}
    prints = {p % 2**64 for p in prints}
    signed = {p - 2**64 if p >= 2**63 else p: p for p in prints}
    found = components(links(spark.createDataFrame([(s,) for s in signed], "fingerprint long"), 3)).collect()
    groups = {r.node: r.component for r in found}
    want = plain_groups(dict(enumerate(sorted(prints))))
    rank = {p: i for i, p in enumerate(sorted(prints))}
    for a in signed:
        for b in signed:
            same = want[rank[signed[a]]] == want[rank[signed[b]]]
            assert same == (groups.get(a, a) == groups.get(b, b))


def test_trie_finds_each_pair_once():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**10, 300, dtype=np.uint64) << np.uint64(54))
    cut = len(prints) // 3
    found = [p for a, b in trie_pairs(prints, np.array([0, cut, len(prints)]), 2) for p in zip(a.tolist(), b.tolist())]
    want = {(i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
            if (i < cut) == (j < cut) and int(prints[i] ^ prints[j]).bit_count() <= 2}
    assert len(found) == len(set(found)) and {tuple(sorted(p)) for p in found} == want


def test_long_chain_and_odd_links(spark):
    rows = [(i, i + 1) for i in range(300)] + [(5, 5), (None, 3), (1000, 1001), (1000, 1001)]
    random.Random(1).shuffle(rows)
    out = components(spark.createDataFrame(rows, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}
    assert len(out) == 303


def test_odd_documents(spark):
    long = " ".join(str(i) for i in range(100_000))
    rows = [(1, None, "x", 1), (2, "", "x", 1), (7, long, None, None), (6, long + " end", "x", 1), (6, long, "x", 1), (None, "alone", "", 0)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in out) == [(0, None), (1, 1), (2, 1), (6, 6), (6, 6), (7, 6)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_each_group_keeps_a_document_where_texts_share_an_id(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(50)) for word in ("river", "house", "garden"))
    rows = [(1, one), (1, one), (2, one), (None, one), (1, two), (3, two), (None, three), (None, three)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    left = one_of_each_group(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted([(1, one), (1, two), (0, three), (0, three)])


def test_extra_columns_keep_their_values(spark):
    rows = [(1, "one text", "a", "b"), (2, "another one", None, "c"), (3, "another one", "d", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _copy string")
    assert sorted(map(tuple, one_of_each_group(docs).collect())) == rows[:2]
