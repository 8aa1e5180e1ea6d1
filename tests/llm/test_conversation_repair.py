"""The conversations here are made up; they hold damaged turns on purpose."""

import hashlib
import random
import re
from heapq import heappop, heappush

from pyspark.sql import functions as F

from labourcost.llm.conversation_repair import WAITING_TURNS, repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def plain_faults(turns: list[tuple]) -> list[str | None]:
    seen, faults = set(), []
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if text.rstrip("\x20\x09\x0a\x0b\x0c\x0d")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest_edits(turns: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Search over whole edit sequences, cheapest first, without any merging."""
    faults = plain_faults(turns)
    queue, most = [(0, "", 0, ())], len(turns) + 3
    while queue:
        cost, edits, at, made = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in made)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, edits, list(made)
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        if edits.count("I") < most:
            for role in ("user", "assistant"):
                heappush(queue, (cost + 2, edits + "I", at, (*made, (role, ""))))
        if at < len(turns):
            (role, text), fault = turns[at], faults[at]
            heappush(queue, (cost + 3, edits + "D", at + 1, made))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heappush(queue, (cost + extra, edits + "K", at + 1, (*made, (role, text))))
                for other in ("user", "assistant"):
                    heappush(queue, (cost + 2 + extra, edits + "R", at + 1, (*made, (other, text))))
    raise AssertionError("deleting every turn is always possible")


def test_repairs_equal_a_full_search(spark):
    draw, rows = random.Random(4), []
    for conv_id in range(300):
        for turn in range(draw.randint(1, 5)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool"])
            rows.append((conv_id, turn, role, draw.choice(["Yes.", "No!", "Why? ", "cut off", " \t", "", "Last.\n"])))
    got = {r.conv_id: r for r in repair_report(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    for conv_id in range(300):
        turns = [(role, text) for i, _, role, text in rows if i == conv_id]
        cost, audit, made = cheapest_edits(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in made).encode()).hexdigest()
        report, faults = got[conv_id], plain_faults(turns)
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, audit, digest), turns
        assert [report.blank, report.duplicate, report.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        steps = [a[:1] + b[:1] for (a, _), (b, _) in zip(turns, turns[1:], strict=False)]
        assert report.illegal == sum(step not in ("su", "ua", "au") for step in steps)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "Hi."),
        (1, 7, None, None),
        (1, 4, "assistant", "Hello."),
        (None, 1, "assistant", "Who?"),
        (None, 1, "assistant", "Who?"),
        (2, None, "user", "A."),
        (2, None, "assistant", "B."),
    ]
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("fault", F.lit("x")).withColumn("edit", F.lit("x"))
    got = {r.conv_id: r for r in repair_report(repair_conversations(turns)).collect()}
    assert (got[1].audit, got[1].gaps, got[1].blank, got[1].cost) == ("KKD", 2, 1, 3)
    assert (got[None].audit, got[None].duplicate, got[None].gaps) == ("IKD", 1, 0)
    assert got[2].gaps == 0 and got[2].audit == "IKKI"
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_very_long_conversation_keeps_its_order(spark):
    n = 40 * WAITING_TURNS + 1
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(n)]
    rows[n // 2] = (1, n // 2, "assistant", "Turned.")
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    found = edits.collect()
    assert [r.turn for r in found if r.edit != "I"] == list(range(n))
    roles = "".join(r.new_role[0] for r in found if r.new_role)
    assert re.fullmatch("(ua)+", roles)
    (report,) = repair_report(edits).collect()
    assert report.audit == "".join(r.edit for r in found) and report.cost <= 6
