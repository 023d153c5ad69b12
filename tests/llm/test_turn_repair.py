import random
import re
from heapq import heappop, heappush

from changeflow.llm.turn_repair import cheapest_edits, repaired_conversations


def search(initials, faults):
    """The cheapest edits, then the first in the alphabet, by trying edits in that order."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heappop(heap)
        if i == len(initials) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        place = (i, roles[-1:])
        if place in done:
            continue
        done.add(place)
        steps = [(5, "I", i, r) for r in "ua"]
        if i < len(initials):
            steps.append((2, "D", i + 1, ""))
            if faults[i] != "x":
                extra = 5 * (faults[i] == "t")
                steps += [(extra, "K", i + 1, initials[i])] + [(extra + 1, "R", i + 1, r) for r in "ua"]
        for more, edit, k, role in steps:
            if re.fullmatch("(s?(ua)*u?)?", roles + role):
                heappush(heap, (cost + more, audit + edit, k, roles + role))


def test_edits_equal_a_full_search():
    rng = random.Random(7)
    for _ in range(1500):
        n = rng.randrange(0, 9)
        case = "".join(rng.choice("uuaas ") for _ in range(n)), "".join(rng.choice("---tx") for _ in range(n))
        assert cheapest_edits(*case) == search(*case), case


def test_long_conversations():
    for n in (50, 700):
        assert cheapest_edits("ua" * n, "-" * 2 * n) == (0, "K" * 2 * n)
        assert cheapest_edits("s" + "ua" * n + "u", "-" * (2 * n + 2)) == (2, "K" * (2 * n + 1) + "D")


#: Made-up turns with every kind of fault.
TURNS = [
    (1, None, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "user", "All well?"), (1, 5, "assistant", "Yes and"),
    (2, 0, None, None), (3, 7, "user", "Bye!\n"), (None, 1, "user", "A."), (None, 2, "assistant", "B."),
]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repaired_conversations(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 2)
    assert (one.cost, one.audit) == (5, "KKDRD")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "All well?")]
    assert (found[2].blank, found[2].cost, found[2].audit, found[2].repaired) == (1, 2, "D", [])
    assert (found[3].cost, found[3].audit) == (2, "D")
    assert (found[None].cost, found[None].audit) == (0, "KK")
    assert repaired_conversations(turns.limit(0)).count() == 0
