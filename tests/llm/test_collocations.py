"""Phrases and their scores against a plain count of all n-grams."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm.collocations import Rule, collocations
from loglens.llm.phrase_index import PhraseIndex, tokenise

SMALL = Rule(min_count=3, per_language=40, shard_bytes=500, mark_bits=1 << 10)


def pieces(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
        yield [w for w in re.split(r"[\x20\x09]+", piece) if w]


def expected(rows, rule):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for words in pieces(text):
            for size in range(1, rule.max_words + 1):
                for at in range(len(words) - size + 1):
                    counts["und" if lang is None else lang][tuple(words[at:at + size])] += 1
    result = []
    for lang, found in counts.items():
        total = sum(c for p, c in found.items() if len(p) == 1)
        candidates = {p: c for p, c in found.items() if len(p) > 1 and c >= rule.min_count}
        kept = []
        for phrase, a in candidates.items():
            around = [c for p, c in candidates.items() if len(p) > len(phrase)
                      and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * c >= rule.absorbed * a for c in around):
                continue
            cuts = [(1000000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            kept.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:rule.per_language], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(result)


def run(spark, rows, rule):
    docs = spark.createDataFrame(rows, "lang string, text string")
    return sorted(map(tuple, collocations(docs, rule).collect()))


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_equals_a_plain_count(spark, max_words):
    draw = random.Random(max_words)
    words = ["Red", "red", "blue", "é", "İ", "ÀB", "x y", "#", "don't", "漢字"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! "]
    rows = [
        (draw.choice(["en", "de", None, ""]), "".join(draw.choice(words) + draw.choice(ends) for _ in range(draw.randrange(40))))
        for _ in range(120)
    ]
    rows += [("en", None), ("en", ""), ("en", " \t "), ("fr", "..."), *rows[:9]]
    rule = Rule(max_words, 3, 50, 40, 500, 1 << 10)
    found = run(spark, rows, rule)
    assert found == expected(rows, rule) and len(found) > 20


def test_phrases_end_with_texts_and_pieces(spark):
    rows = [("en", "a b"), ("en", "b c")] * 3 + [("en", "b.c")] * 4
    assert [r[2] for r in run(spark, rows, SMALL)] == ["a b", "b c"]


def test_empty_table_and_long_text(spark):
    assert run(spark, [], SMALL) == []
    rows = [("en", "one two three " * 200_000)]
    (best, *_) = run(spark, rows, SMALL)
    assert best[:4] == ("en", 1, "one two three", 200_000) and best[6] == 600_000


def test_extra_columns_and_many_repeats(spark):
    docs = spark.createDataFrame([("en", "big cat", "x", 1)] * 500, "lang string, text string, phrase string, n int")
    assert [tuple(r) for r in collocations(docs, SMALL).collect()] == [("en", 1, "big cat", 500, 500, 500, 1000, 1_000_000)]


def test_index_lists_every_phrase():
    draw = random.Random(5)
    texts = ["".join(draw.choice(["a ", "b ", "c ", ". "]) for _ in range(60)) for _ in range(20)]
    words, numbers = tokenise(pa.array(texts))
    names = [None, *[w.decode() for w in words.to_pylist()]]
    plain = Counter(tuple(p[i:i + n]) for t in texts for p in pieces(t) for n in range(1, 5) for i in range(len(p) - n + 1))
    found, shorter = {}, None
    for phrases in PhraseIndex(numbers, 4).levels():
        keys = [tuple(names[w] for w in column) for column in phrases.words.T]
        found |= dict(zip(keys, phrases.counts.tolist()))
        if shorter:
            assert [shorter[i] for i in phrases.without_last] == [k[:-1] for k in keys]
            assert [shorter[i] for i in phrases.without_first] == [k[1:] for k in keys]
        shorter = keys
    assert found == plain
    assert np.count_nonzero(numbers) == sum(c for p, c in plain.items() if len(p) == 1)
