"""Faults in the structure of conversations, and the cheapest edits that mend them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What each edit costs; a truncated turn that stays costs as much as its missing end.
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED_COST = 3
#: Which role may follow which ("" before the first): at most one system turn, then user and assistant in turn.
NEXT = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
#: The role that an edit may give to the next turn, and the states in which a conversation may end.
GIVEN = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Edits:
    """A sequence of edits: the last one, linked to the sequence before it.

    Sequences share their beginnings.  ``up[k]`` is the sequence 2 ** k edits
    shorter, ``digest`` a rolling hash of all letters.
    """

    __slots__ = ("letter", "size", "digest", "up")

    def __init__(self, letter: str = "", before: Edits | None = None):
        self.letter = letter
        if before is None:
            self.size, self.digest, self.up = 0, 0, ()
            return
        self.size = before.size + 1
        self.digest = (before.digest * BASE + ord(letter)) % MODULUS
        up = [before]
        while len(up[-1].up) >= len(up):
            up.append(up[-1].up[len(up) - 1])
        self.up = tuple(up)

    def cut(self, size: int) -> Edits:
        """The first ``size`` edits."""
        node = self
        while node.size > size:
            node = node.up[(node.size - size).bit_length() - 1]
        return node

    def equals(self, other: Edits) -> bool:
        """Whether two sequences of one size are equal; equal hashes are checked letter by letter."""
        if self.digest != other.digest:
            return False
        x, y = self, other
        while x is not y and x.size:
            if x.letter != y.letter:
                return False
            x, y = x.up[0], y.up[0]
        return True

    def precedes(self, other: Edits) -> bool:
        """Whether the letters come first in ASCII order, by a binary search for the longest common prefix."""
        size = min(self.size, other.size)
        x, y = self.cut(size), other.cut(size)
        if x.equals(y):
            return self.size < other.size
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and not x.up[k].equals(y.up[k]):
                x, y = x.up[k], y.up[k]
        return x.letter < y.letter

    def letters(self) -> str:
        found, node = [], self
        while node.size:
            found.append(node.letter)
            node = node.up[0]
        return "".join(reversed(found))


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that give a well-formed conversation.

    ``turns`` has each turn's role initial, whether it must go and whether it
    is truncated.  Edits are Keep, Rerole, Delete and Insert; of equally cheap
    sequences the first in ASCII order counts.  One path is kept for each
    state, which is the last role so far.
    """
    paths: dict[str, tuple[int, Edits]] = {"": (0, Edits())}

    def offer(to: dict[str, tuple[int, Edits]], state: str, cost: int, before: Edits, letter: str) -> None:
        known = to.get(state)
        if known is None or cost <= known[0]:
            edits = Edits(letter, before)
            if known is None or cost < known[0] or edits.precedes(known[1]):
                to[state] = cost, edits

    def insert() -> None:
        """Offer inserted turns, from the cheapest path on; more than two in a row never help."""
        for _ in range(2):
            for state, (cost, edits) in sorted(paths.items(), key=lambda x: x[1][0]):
                offer(paths, GIVEN[state], cost + COSTS["I"], edits, "I")

    for initial, must_go, truncated in turns:
        insert()
        after: dict[str, tuple[int, Edits]] = {}
        extra = TRUNCATED_COST if truncated else 0
        for state, (cost, edits) in paths.items():
            offer(after, state, cost + COSTS["D"], edits, "D")
            if not must_go:
                offer(after, GIVEN[state], cost + COSTS["R"] + extra, edits, "R")
                if (state, initial) in NEXT:
                    offer(after, initial, cost + COSTS["K"] + extra, edits, "K")
        paths = after
    insert()
    best: tuple[int, Edits] | None = None
    for cost, edits in (paths[s] for s in ENDS if s in paths):
        if best is None or cost < best[0] or cost == best[0] and edits.precedes(best[1]):
            best = cost, edits
    return best[0], best[1].letters()


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The conversation after the edits: roles and texts; inserted turns have no text."""
    out, state, left = [], "", iter(turns)
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(left)
        if letter == "D":
            continue
        if letter != "K":
            role = ROLES[GIVEN[state]]
        state = role[:1]
        out.append({"role": role, "text": text})
    return out


def inspected(turns: list[dict]) -> tuple:
    """Faults of one ordered conversation, its cheapest edits and what they make of it."""
    numbers = {t["turn"] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    spoken = [(t["role"] or "", t["text"] or "") for t in turns]
    seen: set[tuple[str, str]] = set()
    marks, faults = [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in spoken:
        visible = VISIBLE.findall(text[-64:]) or VISIBLE.findall(text)
        fault = ("blank" if not visible else "duplicate" if (role, text) in seen
                 else "truncated" if visible[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        marks.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
    illegal = sum((x[0], y[0]) not in NEXT - {("", "s"), ("", "u")} for x, y in zip(marks, marks[1:]))
    cost, audit = cheapest_edits(marks)
    return gaps, *faults.values(), illegal, cost, audit, edited(spoken, audit)


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults and the cheapest repair of every conversation.

    A well-formed conversation has at most one system turn, at its start, and
    then pairs of a user and an assistant turn.  Roles count by their initial.
    A turn is blank, or else a duplicate of an earlier one, or else truncated
    (its last visible character ends no sentence).

    Returns the conversation's id, ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated``, ``illegal`` (neighbours whose roles may not
    follow each other), ``cost`` and ``audit`` of the cheapest edits (a letter
    each: Keep, Rerole, Delete, Insert), and ``repaired``, its turns after them.

    Turns are ordered by number, those without one first; turns of one number
    by role and text.  Null roles and texts count as empty.  Turns without a
    conversation id take no part.  Other columns are ignored.  A conversation
    is one row of the result and is repaired as a whole by one task.
    """
    said = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).alias("id"),
        F.struct(F.col(turn_col).cast("long").alias("turn"), F.col(role_col).alias("role"),
                 F.col(text_col).alias("text")).alias("said"))
    whole = said.groupBy("id").agg(F.sort_array(F.collect_list("said")).alias("turns"))
    kinds = [pa.int64()] * 6 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(inspected(t.as_py()) for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["id", *names])

    kind = whole.schema["id"].dataType.simpleString()
    numbers = ", ".join(f"{n} long" for n in names[:6])
    return whole.mapInArrow(
        run, f"id {kind}, {numbers}, audit string, repaired array<struct<role: string, text: string>>"
    ).withColumnRenamed("id", conv_col)
