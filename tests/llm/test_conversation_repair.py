"""Conversation repair against a search of every edit sequence, and hand-made conversations."""

import re
from itertools import product

import numpy as np

from tablefeed.llm.conversation_repair import Edits, cheapest_edits, edited, repair_conversations

WELL_FORMED = re.compile("(s?(ua)+)?")


def brute_force(turns):
    """The least (cost, letters) over all edits, with up to two inserted turns before each turn and at the end."""
    best = None
    options = []
    for initial, must_go, truncated in turns:
        kept = [] if must_go else [("K", initial, 3 * truncated), *(("R", r, 3 + 3 * truncated) for r in "ua")]
        options.append([[("D", "", 4)], *([k] for k in kept)])
    inserts = [[], *([("I", r, 3)] for r in "ua"), *([("I", r, 3), ("I", q, 3)] for r in "ua" for q in "ua")]
    steps = [x for o in options for x in (inserts, o)] + [inserts]
    for choice in product(*steps):
        edits = [e for part in choice for e in part]
        if WELL_FORMED.fullmatch("".join(e[1] for e in edits)):
            found = sum(e[2] for e in edits), "".join(e[0] for e in edits)
            best = min(best or found, found)
    return best


def test_cheapest_edits_equal_brute_force():
    random = np.random.default_rng(5)
    cases = [[]] + [[("suat"[random.integers(4)], bool(random.random() < 0.2), bool(random.random() < 0.3))
                     for _ in range(random.integers(1, 4))] for _ in range(80)]
    for turns in cases:
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_order_of_edit_sequences_is_that_of_their_letters():
    random = np.random.default_rng(6)
    made = []
    for _ in range(60):
        start = made[random.integers(len(made))] if made and random.random() < 0.7 else Edits()
        for letter in random.choice(list("KRDI"), random.integers(0, 40), p=[0.9, 0.04, 0.03, 0.03]):
            start = Edits(str(letter), start)
        made.append(start)
    for x in made:
        assert all(x.precedes(y) == (x.letters() < y.letters()) for y in made)


def test_equal_hashes_are_verified():
    start = Edits("K", Edits())
    x, y = Edits("D", start), Edits("R", start)
    y.digest = x.digest
    assert not x.equals(y) and x.precedes(y) and not y.precedes(x)


# The turns below are made up for the test.
def test_faults_and_repair(spark):
    long = [(9, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", "x") for k in range(3000)]
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Hello?", "x"), (1, 3, "assistant", "Well, I", "x"),
            (2, 0, "user", "Hi.", "x"), (2, 0, "user", "Hi.", "x"), (2, 1, "assistant", " \n", "x"),
            (3, None, None, None, None), (4, 5, "assistant", "So.", "x"), (None, 1, "user", "Lost.", "x")]
    schema = "conv_id long, turn int, role string, text string, id string"
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows + long, schema)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 9]
    assert tuple(got[1])[1:8] == (1, 0, 0, 1, 0, 3, "KKK")
    assert tuple(got[2])[1:8] == (0, 1, 1, 0, 1, 11, "KDDI")
    assert [tuple(t) for t in got[2].repaired] == [("user", "Hi."), ("assistant", "")]
    assert tuple(got[3])[1:8] == (0, 1, 0, 0, 0, 4, "D") and got[3].repaired == []
    assert tuple(got[4])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[9].audit == "K" * 3000 and got[9].cost == 0
    assert repair_conversations(spark.createDataFrame([], schema)).count() == 0


def test_edits_are_applied_in_order():
    assert edited([("tool", "a"), ("user", "b"), ("user", "c")], "RIKDI") == [
        {"role": "user", "text": "a"}, {"role": "assistant", "text": ""},
        {"role": "user", "text": "b"}, {"role": "assistant", "text": ""}]
