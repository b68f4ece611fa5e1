"""Pack tokenized documents into fixed-length sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces), and tokens that
bear loss.  An open sequence takes, of the waiting pieces that fit, the one whose
demands have the largest dot product with the room that is left, so it fills
along the dimension that has most room.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.texts import documents

END_ID = 1
#: How byte-level BPE cuts texts before merging.
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Its vocabulary writes printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + k): b for k, b in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))}
#: A run of white space that the faster encoder may have no stack for.
_LONG_BLANK = re.compile(r"(?<!\s)\s{10000}")
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; ``waiting`` pieces are compared at a time."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    waiting: int = 2048


class Encoder:
    """Token ids of a text as little-endian 32-bit integers, special tokens of the file included."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(_BYTES.__getitem__, token)): k for token, k in vocabulary.items() if token not in self._special}
        # The same vocabulary and ids at four times the speed.
        self._plain = tiktoken.Encoding(path, pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        if any(token in text for token in self._special) or len(text) >= 10_000 and _LONG_BLANK.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def cut(tokens: int, prompt: int, limits: Limits) -> Iterator[tuple[int, int, int]]:
    """(start, length, loss tokens) of pieces that each fit an empty sequence.

    The first ``prompt`` tokens of a document bear no loss.
    """
    start = 0
    while start < tokens:
        end = min(tokens, start + limits.tokens, max(start, prompt) + limits.loss_tokens)
        yield start, end - start, max(0, end - max(start, prompt))
        start = end


class Packer:
    """Places pieces into sequences; holds at most about ``limits.waiting`` pieces."""

    def __init__(self, limits: Limits, first_id: int):
        self.limits, self.next_id = limits, first_id
        self.capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self.pieces: list[tuple] = []
        self.demands: list[tuple[int, int, int]] = []

    def add(self, piece: tuple, length: int, loss: int) -> Iterator[tuple]:
        """Takes a piece; yields (piece, sequence, offset) of those placed by it."""
        if length == self.limits.tokens:
            yield piece, self.next_id, 0
            self.next_id += 1
            return
        self.pieces.append(piece)
        self.demands.append((length, 1, loss))
        if len(self.pieces) >= self.limits.waiting:
            yield from self.place(self.limits.waiting // 2)

    def place(self, leave: int = 0) -> Iterator[tuple]:
        """Fills sequences until at most ``leave`` pieces wait."""
        demands = np.array(self.demands, float).reshape(-1, 3) / self.capacity
        waiting = np.ones(len(demands), bool)
        left = len(demands)
        while left > leave:
            room, offset = np.ones(3), 0
            while True:
                fits = waiting & (demands <= room + 1e-9).all(axis=1)
                if not fits.any():
                    break
                best = int(np.argmax(np.where(fits, demands @ room, -1.0)))
                yield self.pieces[best], self.next_id, offset
                offset += self.demands[best][0]
                room -= demands[best]
                waiting[best] = False
                left -= 1
            self.next_id += 1
        keep = np.flatnonzero(waiting)
        self.pieces = [self.pieces[i] for i in keep]
        self.demands = [self.demands[i] for i in keep]


def pack(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), prompt: str | None = None,
         with_ids: bool = False) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    A document is the ids of ``prompt`` (a column, if named; these bear no loss) and of
    ``text``, then the end id.  Every id lies in exactly one piece.  ``with_ids`` adds the ids
    themselves.  Texts of any length are encoded whole.  Null texts count as empty and give the end id alone; repeated rows are packed
    each; an empty table gives no rows; other columns are ignored.

    Each task packs what it reads, so nothing is shuffled, and holds a bounded number of waiting
    pieces.  Only the last sequences of a task can stay partly empty.
    """
    no_prompt = F.lit("") if prompt is None else F.coalesce(F.col(prompt), F.lit(""))
    rows = docs.select("doc_id", no_prompt.alias("prompt"), F.coalesce("text", F.lit("")).alias("text"))
    names = [f.split()[0] for f in _PIECES.split(", ")] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
    schema = pa.schema(list(zip(names, types)))
    end = np.array([END_ID], "<u4").tobytes()

    def as_batch(placed: list[tuple]) -> pa.RecordBatch:
        rows = [(*piece[:5], sequence, offset, *piece[5:]) for piece, sequence, offset in placed]
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_path)
        packer = Packer(limits, TaskContext.get().partitionId() << 32)
        for batch in batches:
            placed: list[tuple] = []
            for doc_id, before, text in zip(*(column.to_pylist() for column in batch.columns)):
                head = encode(before)
                ids = head + encode(text) + end
                n = len(ids) // 4
                for start, length, loss in cut(n, len(head) // 4, limits):
                    part = ids[4 * start:4 * (start + length)]
                    piece = (doc_id, start, length, zlib.crc32(part), n)
                    piece += (np.frombuffer(part, "<i4"),) if with_ids else ()
                    placed.extend(packer.add(piece, length, loss))
                    if len(placed) >= 4096:
                        yield as_batch(placed)
                        placed = []
            yield as_batch(placed)
        yield as_batch(list(packer.place()))

    return rows.mapInArrow(run, _PIECES + ", ids array<int>" * with_ids)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and packed into sequences of 2048 tokens."""
    return pack(documents(spark, folder), default_tokenizer())
