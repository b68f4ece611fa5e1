import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from loglens.llm.packing import END_ID, Limits, Encoder, cut, default_tokenizer, pack

SCHEMA = "doc_id long, text string, prompt string, sequence_id string"


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(default_tokenizer())


def test_ids_are_those_of_the_tokenizer(tokenizer):
    encode = Encoder(default_tokenizer())
    rng = random.Random(5)
    parts = ["a", "it's", " ", "  ", "\n", "\t", "é", "日本", "x1", "...", "'s", " ", "\0", "The", "!", "<|endoftext|>"]
    for _ in range(2000):
        text = "".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 12)))
        assert encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


@pytest.mark.parametrize("blank", [" ", "\n", "\u2003"])
def test_long_runs_of_white_space(tokenizer, blank):
    text = f"a{blank * 1_000_000}b" if blank != "\u2003" else f"a{blank * 100_000}b"
    assert Encoder(default_tokenizer())(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_pieces_rebuild_every_document(spark, tokenizer):
    rng = random.Random(1)
    texts = [None, "", " ", "one two", "one two", "word " * 5000]
    texts += [" ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.randint(1, 400))) for _ in range(200)]
    rows = [(i, t, None if i % 3 else "Answer this:", "x") for i, t in enumerate(texts)]
    limits = Limits(tokens=256, segments=4, loss_tokens=200, waiting=64)
    out = pack(spark.createDataFrame(rows, SCHEMA).repartition(3), default_tokenizer(), limits, "prompt", True).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text, prompt, _ in rows:
        ids = [j for r in sorted(docs[i], key=lambda r: r.start) for j in r.ids]
        want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in (prompt, text)]
        assert ids == want[0] + want[1] + [END_ID] and {r.doc_tokens for r in docs[i]} == {len(ids)}
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.length for r in pieces) <= 256 and len(pieces) <= 4
        prompts = [0 if r.doc_id % 3 else 3 for r in pieces]
        assert sum(max(0, r.start + r.length - max(r.start, p)) for r, p in zip(pieces, prompts)) <= 200


def test_little_padding(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(1, 3000), None, None) for i in range(400)]
    out = pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), default_tokenizer()).collect()
    used = len({r.sequence_id for r in out}) * 2048
    assert sum(r.length for r in out) > 0.97 * used


def test_cuts_respect_loss_and_empty_table(spark):
    assert list(cut(10, 4, Limits(tokens=8, loss_tokens=3))) == [(0, 7, 3), (7, 3, 3)]
    assert pack(spark.createDataFrame([], SCHEMA), default_tokenizer()).count() == 0
