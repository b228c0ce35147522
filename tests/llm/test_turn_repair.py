"""Repair of conversations, against a search through all edits. All turns are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from agentfold.llm import turn_repair
from tests.llm.helpers import prose


def search(codes):
    """The cheapest (price, audit) for rows given by their codes, from all ways in order of price and audit."""
    ways, seen = [(0, "", 0, "")], set()
    while True:
        price, audit, row, roles = heapq.heappop(ways)
        if row == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return price, audit
        # How a way goes on depends only on its last role, and on whether it has any.
        if (row, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((row, roles[-1:]))
        ways_on = [(5, "I", 0, "u"), (5, "I", 0, "a")]
        if row < len(codes):
            code = codes[row]
            extra = 5 * code.isupper()
            ways_on.append((2, "D", 1, ""))
            if code != "x":
                ways_on += [(extra, "K", 1, code.lower()), (1 + extra, "R", 1, "u"), (1 + extra, "R", 1, "a")]
        for more, letter, step, role in ways_on:
            heapq.heappush(ways, (price + more, audit + letter, row + step, roles + role))


def test_cheapest_repair_equals_a_search(monkeypatch):
    r = random.Random(1)
    cases = ["".join(c) for n in range(5) for c in itertools.product("suaoUx", repeat=n)]
    cases += ["".join(r.choices("suaoSUAOx", [3, 9, 9, 1, 1, 2, 2, 1, 2], k=r.randint(5, 60))) for _ in range(400)]
    want = list(map(search, cases))
    assert [turn_repair.cheapest(c) for c in cases] == want
    # The audits of the blocks make up that of the whole.
    monkeypatch.setattr(turn_repair, "BLOCK", 3)
    assert [turn_repair.cheapest(c) for c in cases] == want


def test_long_conversations_take_time_in_proportion():
    assert turn_repair.cheapest("ua" * 100_000) == (0, "K" * 200_000)


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
        (1, 5, "assistant", "And then?"), (1, 6, "assistant", " \t"), (1, None, "tool", "First."),
        (2, 0, "user", "Cut off in the"), (2, 1, "assistant", "Fine. \n"), (3, 0, None, None),
        (4, 3, "user", "Is anybody there?"), (None, 0, "user", "No id."), (None, 1, "assistant", "None."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    ids = table.select("conv_id").unionByName(spark.createDataFrame([(9,)], "conv_id long"))
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.repair_report(table, ids).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert got[1] == (2, 1, 1, 0, 4, 8, "DKKDDKD", sha("system:Be kind.", "user:Hello?", "assistant:And then?"))
    assert got[2] == (0, 0, 0, 1, 0, 4, "DD", sha(""))
    assert got[3] == (0, 1, 0, 0, 0, 2, "D", sha(""))
    assert got[4] == (0, 0, 0, 0, 0, 2, "D", sha(""))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", sha("user:No id.", "assistant:None."))
    assert got[9] == (0, 0, 0, 0, 0, 0, "", sha(""))


def test_inserted_turns_and_changed_roles(spark):
    texts = [f"{prose(i, 5)}." for i in range(9)]
    roles = ["user", "assistant", "user", "user", "assistant", "user", "assistant", "assistant", "assistant"]
    table = spark.createDataFrame([("c", i, r, t) for i, (r, t) in enumerate(zip(roles, texts))],
                                  "conv_id string, turn int, role string, text string")
    plans = turn_repair.plan_repairs(table)
    turns = turn_repair.repaired_turns(table, plans).orderBy("place").collect()
    assert re.fullmatch("(ua)+", "".join(t.role[0] for t in turns)) and [t.place for t in turns] == list(range(1, len(turns) + 1))
    assert all(t.text == ("" if t.edit == "I" else texts[t.turn]) for t in turns)
    codes = "".join(r[0] for r in roles)
    assert tuple(plans.first())[-2:] == search(codes)


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert turn_repair.repair_report(none, none).count() == 0
