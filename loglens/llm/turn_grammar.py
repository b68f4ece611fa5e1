"""The cheapest repair of a conversation's order of roles, for many conversations at once.

A conversation is a word of symbols, one for each turn (see ``SYMBOLS``).  Its repair walks through
the states of the pattern (system?, then user and assistant in turn).  Every symbol has a matrix with
the cheapest way from state to state, and a sequence has the min-plus product of its symbols' matrices.
Pairs that occur often become symbols of their own (Re-Pair), so that their product is made only once.
Ways are ropes: joining two takes one step, however long they are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import cache

#: A turn by the first letter of its role (o: any other), in capitals if its text breaks off; x must go.
SYMBOLS = "suaoSUAOx"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
BROKEN_OFF = 3

#: States by the last turn: none, system, user, assistant.
NONE, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NONE, ASSISTANT)
_SEPARATOR = "\n"
_FIRST_RULE = 0xF0000
_MAX_RULES = 0xFFFF

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def text(rope: Rope) -> str:
    """The rope's letters."""
    letters, waiting = [], [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            letters.append(part)
        else:
            waiting.extend(reversed(part))
    return "".join(letters)


def _offer(matrix: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    """Keeps the cheaper way; of equally cheap ones the first in alphabetical order.

    No such way is the start of another: both treat the same turns, so the longer one would cost more.
    """
    known = matrix.get(way)
    if known is None or cost < known[0] or cost == known[0] and rope != known[1] and text(rope) < text(known[1]):
        matrix[way] = cost, rope


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest ways through ``a`` and then ``b``."""
    both: Matrix = {}
    for (start, middle), (cost, rope) in a.items():
        for end in range(4):
            if (middle, end) in b:
                more, rest = b[middle, end]
                _offer(both, (start, end), cost + more, (rope, rest))
    return both


def expected(state: int) -> int:
    """The role that may follow, apart from a leading system turn."""
    return ASSISTANT if state == USER else USER


def _insertions() -> Matrix:
    ways: Matrix = {}
    for start in range(4):
        state = start
        for number in range(3):
            _offer(ways, (start, state), number * COSTS[INSERT], INSERT * number)
            state = expected(state)
    return ways


INSERTIONS = _insertions()


def keeps(symbol: str, state: int) -> bool:
    """Whether a turn may stay as it is after ``state``."""
    role = symbol.lower()
    return role == "s" and state == NONE or role == ("a" if expected(state) == ASSISTANT else "u")


@cache
def symbol_matrix(symbol: str) -> Matrix:
    """Ways to treat one turn, with insertions before it."""
    ways: Matrix = {}
    extra = BROKEN_OFF * symbol.isupper()
    for state in range(4):
        _offer(ways, (state, state), COSTS[DELETE], DELETE)
        if symbol != "x":
            _offer(ways, (state, expected(state)), COSTS[REROLE] + extra, REROLE)
            if keeps(symbol, state):
                _offer(ways, (state, SYSTEM if symbol.lower() == "s" else expected(state)), extra, KEEP)
    return product(INSERTIONS, ways)


def _compressed(words: list[str]) -> tuple[list[str], dict[str, str]]:
    """The words over more symbols, and the pair of symbols that each new one stands for."""
    joined, rules = _SEPARATOR.join(words), {}
    enough = max(4, len(joined) // 1000)  # rarer pairs save less than finding them costs
    while len(rules) < _MAX_RULES:
        pairs = Counter(zip(joined, joined[1:]))
        pair, count = max(((p, n) for p, n in pairs.items() if _SEPARATOR not in p), key=lambda x: (x[1], x[0]), default=(None, 0))
        if count < enough:
            break
        symbol = chr(_FIRST_RULE + len(rules))
        rules[symbol] = "".join(pair)
        joined = joined.replace(rules[symbol], symbol)
    return joined.split(_SEPARATOR), rules


def cheapest_repairs(words: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and edits of every different word: the letters of ``COSTS`` in order."""
    different = sorted(set(words) - {""})
    short, rules = _compressed(different)
    matrices = {s: symbol_matrix(s) for s in SYMBOLS}
    for symbol, (first, second) in rules.items():
        matrices[symbol] = product(matrices[first], matrices[second])

    @cache
    def whole(word: str) -> Matrix:
        return matrices[word] if len(word) == 1 else product(whole(word[:len(word) // 2]), whole(word[len(word) // 2:]))

    repairs = {"": (0, "")}
    for word, compressed in zip(different, short):
        ends = product(whole(compressed), INSERTIONS)
        repairs[word] = min((ends[NONE, end][0], text(ends[NONE, end][1])) for end in COMPLETE if (NONE, end) in ends)
    return repairs


def turn_actions(word: str, edits: str) -> list[str]:
    """What becomes of each turn, as the turns that stand in its place afterwards.

    K is the turn itself, U or A the turn as user or assistant, u or a an inserted user or assistant turn.
    """
    actions, state, written = [], NONE, ""
    turns = iter(word)
    for edit in edits:
        follows = expected(state)
        letter = "a" if follows == ASSISTANT else "u"
        if edit == INSERT:
            written += letter
            state = follows
            continue
        turn = next(turns)
        if edit == KEEP:
            written += KEEP
            state = SYSTEM if turn.lower() == "s" else follows
        elif edit == REROLE:
            written += letter.upper()
            state = follows
        actions.append(written)
        written = ""
    if written:
        actions[-1] += written
    return actions
