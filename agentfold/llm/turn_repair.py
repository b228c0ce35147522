"""Cheapest repair of damaged conversations.

A sound conversation is empty, or has one optional system turn and then pairs of a user and an assistant turn. Every row
is kept, given another role or deleted, and turns with an empty text may be inserted; each edit has a price. The initials
of all edits in order are the audit of a repair, and of equally cheap repairs the one with the alphabetically first audit
wins.

Price and audit are one integer. Its highest digits are the price; below them, every row has a fixed place for the
initials of its own edits, filled up with zeros at the end. So the smallest sum of integers over all ways through the rows
is the cheapest repair with the first audit, and plain additions and comparisons decide everything.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentfold.llm.base import stored

INSERT, DELETE, CHANGE, TRUNCATED = 5, 2, 1, 5
# What stands before the next turn. Only after START and ASSISTANT may a conversation end.
START, SYSTEM, USER, ASSISTANT, END = range(5)
# Where a turn leads from each of these states; other turns are not allowed there.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
LETTERS = "DIKR"
# Bits of a letter, and letters of a row: two inserted turns at most are of use before it.
BITS, PLACES = 3, 3
# Rows whose audits are held in one integer.
BLOCK = 500


def inserted(state: int) -> str:
    """The only turn that may be inserted after ``state``."""
    return "a" if state == USER else "u"


def edits_of(code: str) -> dict[int, list[tuple[int, int, int]]]:
    """For each state before a row: (state after it, price, letters) of the best ways to edit the row.

    ``code`` is s, u or a after the row's role, o for any other one, in upper case if the text is truncated; x if the row
    has to go, and $ for the end of the conversation.
    """
    ways = {}
    for begin in (START, SYSTEM, USER, ASSISTANT):
        best, state, price, letters = {}, begin, 0, ""
        for _ in range(PLACES):
            after = []
            if code == "$":
                after = [(END, 0, "")] if state in (START, ASSISTANT) else []
            else:
                after.append((state, DELETE, "D"))
                if code != "x":
                    extra = TRUNCATED if code.isupper() else 0
                    after += [(NEXT[r][state], CHANGE + extra, "R") for r in "ua" if state in NEXT[r]]
                    if state in NEXT.get(code.lower(), {}):
                        after.append((NEXT[code.lower()][state], extra, "K"))
            for end, more, letter in after:
                number = 0
                for c in (letters + letter).ljust(PLACES):
                    number = number << BITS | LETTERS.find(c) + 1
                best[end] = min(best.get(end, (price + more, number)), (price + more, number))
            state, price, letters = NEXT[inserted(state)][state], price + INSERT, letters + "I"
        ways[begin] = [(end, *way) for end, way in best.items()]
    return ways


EDITS = {code: edits_of(code) for code in "suaoSUAOx$"}


@lru_cache(50_000)
def cross(codes: str, begins: tuple[tuple[int, int, int], ...]) -> list[tuple[int, int, int, str]]:
    """The cheapest ways through a block of rows, one for each state after it.

    ``begins`` has (state, price, nth) of the ways up to here, with their audits in order of nth, from 0 to 3. Returns
    (state, price, nth of the beginning, audit of the block), in order of the whole audits.
    """
    step = BITS * PLACES
    low = step * len(codes)
    ways = {state: (price << 2 | nth) << low for state, price, nth in begins}
    for i, code in enumerate(codes, 1):
        now = {}
        for state, weight in ways.items():
            for end, price, letters in EDITS[code][state]:
                total = weight + (price << low + 2) + (letters << low - step * i)
                if end not in now or total < now[end]:
                    now[end] = total
        ways = now
    found = []
    for state, weight in sorted(ways.items(), key=lambda way: way[1] & (1 << low + 2) - 1):
        digits = oct(weight & (1 << low) - 1 | 1 << low)[3:]
        audit = digits.translate({48: None, **{49 + i: c for i, c in enumerate(LETTERS)}})
        found.append((state, weight >> low + 2, weight >> low & 3, audit))
    return found


def cheapest(codes: str) -> tuple[int, str]:
    """Price and audit of the best repair of a conversation, given the codes of its rows."""
    codes, ways, blocks = codes + "$", ((START, 0, 0),), []
    for at in range(0, len(codes), BLOCK):
        blocks.append(cross(codes[at : at + BLOCK], ways))
        ways = tuple((state, price, nth) for nth, (state, price, _, _) in enumerate(blocks[-1]))
    price, nth, audit = ways[0][1], 0, []
    for block in reversed(blocks):
        _, _, nth, letters = block[nth]
        audit.append(letters)
    return price, "".join(reversed(audit))


def prepared(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Rows with conv_id as text and null roles and texts as one blank, and the columns that order a conversation."""
    filled = rows.select(
        F.col("conv_id").cast("string").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    return filled.withColumn("_begin", F.substring("text", 1, 32)).withColumn("_hash", F.md5("text")), [
        "turn", "role", "_begin", "_hash"]


def by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Cut batches where conv_id changes: whether the part begins a conversation, conv_id, and the other columns as lists."""
    last = ()
    for rows in batches:
        ids, *columns = (rows[c].tolist() for c in rows)
        cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
        for low, high in zip(cuts, cuts[1:]):
            if low < high:
                yield (ids[low],) != last, ids[low], *(column[low:high] for column in columns)
                last = (ids[low],)


def plan_repairs(rows: DataFrame) -> DataFrame:
    """The faults of each conversation, and its cheapest repair.

    ``rows`` has conv_id, turn, role and text; rows without a turn come first, and those of one turn are in order of role
    and text. A row has one fault at most: blank (nothing but blanks), duplicate (role and text stood earlier) or
    truncated (doesn't end with a full stop, exclamation or question mark). Blank rows and duplicates are deleted.

    Returns conv_id, as text, gaps (turns missing between the first and the last), blank, duplicate, truncated, illegal
    (rows that may not follow the one before), cost and audit. Null roles and texts read as one blank. Rows without
    conv_id form one conversation. An empty table gives an empty table. Texts themselves are not shuffled, only their
    first letters and hashes. One task reads a conversation as a stream and holds a few bytes for each of its rows.
    """
    filled, order = prepared(rows)
    last = F.substring(F.regexp_replace("text", r"[\x20\x09-\x0D]+\z", ""), -1, 1)
    first = F.substring("role", 1, 1)
    # One shuffle serves both the search for duplicates and the order of rows.
    narrow = filled.select(
        "conv_id", *order, F.when(first.isin("s", "u", "a"), first).otherwise("o").alias("initial"),
        F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").alias("fault")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "_hash").orderBy("turn")) > 1
    placed = narrow.withColumn("_earlier", earlier).sortWithinPartitions("conv_id", *order).select(
        "conv_id", "turn", "initial",
        F.when((F.col("fault") == "blank") | ~F.col("_earlier"), F.col("fault")).otherwise("duplicate").alias("fault"))

    def plan(conv_id: str | None, initials: str, faults: dict[str, int], codes: str, turns: list[float]) -> tuple:
        gaps = int(turns[1] - turns[0] + 1 - turns[2]) if turns[2] else 0
        illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        return conv_id, gaps, *faults.values(), illegal, *cheapest(codes)

    def planned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        done, now = [], None
        for new, conv_id, times, initials, faults in by_conversation(batches):
            if new:
                if now:
                    done.append(plan(*now))
                if len(done) >= 1_000:
                    yield pd.DataFrame(done, columns=columns)
                    done = []
                now = [conv_id, "", dict.fromkeys(columns[2:5], 0), "", [0, 0, 0]]
            turns, codes = now[4], []
            for turn, initial, fault in zip(times, initials, faults):
                if fault:
                    now[2][fault] += 1
                codes.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
                if turn == turn and (not turns[2] or turn != turns[1]):
                    now[4] = turns = [turns[0] if turns[2] else turn, turn, turns[2] + 1]
            now[1] += "".join(initials)
            now[3] += "".join(codes)
        if now:
            yield pd.DataFrame([*done, plan(*now)], columns=columns)

    return placed.mapInPandas(planned, "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, "
                              "cost long, audit string")


def repaired_turns(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations of ``rows``, as mended by ``plans``.

    Returns conv_id, place (from 1), turn (null if inserted), role, text and edit (K kept, R another role, I inserted). All
    rows of a conversation are in one partition, in order.
    """
    filled, order = prepared(rows)
    both = filled.withColumn("audit", F.lit(None).cast("string")).unionByName(
        plans.select("conv_id", "audit"), allowMissingColumns=True)
    placed = both.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *order).select("conv_id", "turn", "role", "text", "audit")
    names, columns = {"u": "user", "a": "assistant"}, ["conv_id", "place", "turn", "role", "text", "edit"]

    def mended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for new, conv_id, turns, roles, texts, audits in by_conversation(batches):
            if new:  # The plan comes before the rows.
                audit, at, state, place = audits[0], 0, START, 0
                last = len(audit.rstrip("I"))
            for turn, role, text in list(zip(turns, roles, texts))[int(new):]:
                while True:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        initial = role[:1] if edit == "K" else inserted(state)
                        state, place = NEXT[initial][state], place + 1
                        out.append((conv_id, place, None if edit == "I" or turn != turn else int(turn),
                                    role if edit == "K" else names[initial], "" if edit == "I" else text, edit))
                    if edit != "I":
                        break
                while last <= at < len(audit):  # This was the last row.
                    initial, at, place = inserted(state), at + 1, place + 1
                    state = NEXT[initial][state]
                    out.append((conv_id, place, None, names[initial], "", "I"))
            if len(out) >= 1_000:
                yield pd.DataFrame(out, columns=columns, dtype=object)
                out = []
        yield pd.DataFrame(out, columns=columns, dtype=object)

    return placed.mapInPandas(mended, "conv_id string, place long, turn long, role string, text string, edit string")


def digests(turns: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) of the result of ``repaired_turns``: all ``role:text``, joined by newlines."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done, now = [], None
        for new, conv_id, roles, texts in by_conversation(batches):
            if new:
                if now:
                    done.append((now[0], now[1].hexdigest()))
                if len(done) >= 1_000:
                    yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"])
                    done = []
                now = conv_id, hashlib.sha256()
            lines = "\n".join(map(":".join, zip(roles, texts)))
            now[1].update(("" if new else "\n").encode() + lines.encode("utf-8", "surrogatepass"))
        if now:
            yield pd.DataFrame([*done, (now[0], now[1].hexdigest())], columns=["conv_id", "repaired_sha256"])

    return turns.select("conv_id", "role", "text").mapInPandas(hashed, "conv_id string, repaired_sha256 string")


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and the SHA-256 of the repaired text for each conversation in ``conversations`` (conv_id).

    One without rows has no faults and an empty repair.
    """
    plans = stored(plan_repairs(rows), "repair-plans")
    parts = plans.unionByName(digests(repaired_turns(rows, plans)), allowMissingColumns=True).unionByName(
        conversations.select(F.col("conv_id").cast("string").alias("conv_id")).distinct(), allowMissingColumns=True)
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    nothing = hashlib.sha256().hexdigest()
    return parts.groupBy(F.col("conv_id").cast(conversations.schema["conv_id"].dataType).alias("conv_id")).agg(
        *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in counts], F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
        F.coalesce(F.max("repaired_sha256"), F.lit(nothing)).alias("repaired_sha256"))
