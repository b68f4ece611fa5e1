"""An FM-index over the word ids of one shard of texts, which lists phrases with their counts.

Rows are the shard's suffixes in order of their first words.  A phrase is an interval of rows.  Putting a
word in front of it leads to another interval, found through the Burrows-Wheeler transform; the rows
that share one word more at the end form an interval inside it.  So a phrase of d + 1 words knows both
phrases of d words in it: the one it extends to the right and the one it extends to the left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t"
PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD, _BLANK, _END = 0, 1, 2

_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = _BLANK
_KIND[list(PIECE_ENDS)] = _END
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The different words of UTF-8 texts, A-Z in lower case, and the texts as word numbers from 1.

    A 0 stands before, between and after the pieces into which punctuation and line ends cut the texts.
    """
    binary = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, values = binary.buffers()
    ends = np.frombuffer(offsets, np.int64)[binary.offset:binary.offset + len(binary) + 1]
    data = np.frombuffer(values or b"", np.uint8)[ends[0]:ends[-1]]
    kind = _KIND[data]
    inside = kind == _WORD
    piece_starts = kind == _END
    text_starts = ends[:-1] - ends[0]
    text_starts = text_starts[text_starts < len(data)]
    word_starts = inside.copy()
    word_starts[1:] &= ~inside[:-1]
    word_starts[text_starts] = inside[text_starts]
    piece_starts[text_starts] = True
    at = np.flatnonzero(word_starts)
    if not len(at):
        return pa.array([], pa.large_binary()), np.zeros(1, np.int32)
    letters = _LOWER[data[inside]]
    cuts = np.append(np.cumsum(inside, dtype=np.int32)[at] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(cuts), pa.py_buffer(letters)]).dictionary_encode()
    piece = np.cumsum(piece_starts, dtype=np.int32)[at]
    gaps = np.cumsum(np.append(1, piece[1:] != piece[:-1]))
    numbers = np.zeros(len(at) + gaps[-1] + 1, np.int32)
    numbers[np.arange(len(at)) + gaps] = words.indices.to_numpy() + 1
    return words.dictionary, numbers


@dataclass(frozen=True)
class Phrases:
    """Different phrases of equal length: word numbers (one row for each place), counts and intervals.

    ``without_last`` and ``without_first`` give each phrase's parts as positions among the phrases of one word less.
    """

    words: np.ndarray
    counts: np.ndarray
    without_last: np.ndarray
    without_first: np.ndarray


def _sorting(values: np.ndarray) -> np.ndarray:
    """Where the values stand in ascending order, equal ones as they come."""
    return np.argsort(values, kind="stable").astype(np.int32)


class PhraseIndex:
    """The phrases of up to ``depth`` words in a text of word numbers, in which 0 separates pieces."""

    def __init__(self, numbers: np.ndarray, depth: int):
        rows = np.arange(len(numbers), dtype=np.int32)
        for ahead in reversed(range(depth)):
            rows = rows[_sorting(np.take(numbers, rows + ahead, mode="wrap"))]
        before = numbers[rows - 1]  # the Burrows-Wheeler transform
        self.depth = depth
        self.next_row = _sorting(before)  # row of the suffix that is one word shorter
        self.first = before[self.next_row]

    def levels(self) -> Iterator[Phrases]:
        """Phrases of one word, of two, and so on up to ``depth``."""
        interval = np.zeros(len(self.first), np.int32)  # of each row at the last level; -1: holds a separator
        for size in range(1, self.depth + 1):
            rest = interval[self.next_row]
            new = np.ones(len(rest), bool)
            new[1:] = (self.first[1:] != self.first[:-1]) | (rest[1:] != rest[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(rest)))
            whole = (self.first[starts] != 0) & (rest[starts] >= 0)
            number = np.where(whole, np.cumsum(whole) - 1, -1).astype(np.int32)
            starts = starts[whole]
            words, row = np.empty((size, len(starts)), np.int32), starts
            for place in range(size):
                words[place] = self.first[row]
                row = self.next_row[row]
            yield Phrases(words, counts[whole], interval[starts], rest[starts])
            interval = number[np.cumsum(new, dtype=np.int32) - 1]
