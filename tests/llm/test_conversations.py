"""Conversation repair against a search through all edits, on made-up chat turns."""

import hashlib
import random
from functools import lru_cache

from pyspark.sql import functions as F

from carepulse.llm import conversations

rng = random.Random(13)
SCHEMA = "conv_id long, turn long, role string, text string, piece string, id int"  # the last two clash with helpers


def cheapest(initials, faults):
    """Least (cost, edits), by trying every edit at every turn."""
    @lru_cache(None)
    def rest(i, last, inserts=3):
        then = "a" if last == "u" else "u"
        options = [(0, "")] if i == len(initials) and last in ("", "a") else []
        if i < len(initials):
            cost, edits = rest(i + 1, last)
            options.append((cost + 4, "D" + edits))
            if faults[i] in "-t":
                cut, own = 3 * (faults[i] == "t"), initials[i]
                if own == "s" and last == "":
                    cost, edits = rest(i + 1, "s")
                    options.append((cost + cut, "K" + edits))
                cost, edits = rest(i + 1, then)
                options.append((cost + cut + 3 * (own != then), ("K" if own == then else "R") + edits))
        if inserts:
            cost, edits = rest(i, then, inserts - 1)
            options.append((cost + 3, "I" + edits))
        return min(options, default=(1 << 50, ""))

    return rest(0, "")


def random_turns(n, often):
    roles = (("s" * rng.randint(0, 1)) + "ua" * n)[:n]
    return ("".join(rng.choice("sua?") if rng.random() < often else r for r in roles),
            "".join(rng.choice("tbd") if rng.random() < often else "-" for _ in roles))


def test_edits_are_the_cheapest_however_the_turns_are_cut():
    for k in range(400):
        initials, faults = random_turns(rng.randint(0, 24), rng.choice([0.1, 0.5, 1.0]))
        for size in (1, 4, 64):
            pieces = [(initials[i:i + size], faults[i:i + size]) for i in range(0, len(initials), size)] or [("", "")]
            assert conversations.whole_repair(pieces) == cheapest(initials, faults)


def test_repair_of_odd_conversations(spark):
    chats = {
        1: [(0, "system", "Be kind."), (1, "user", "Hi?"), (2, "assistant", "Yes.\n")],
        2: [(3, "user", "Again."), (3, "user", "Again."), (7, "assistant", "cut sho")],
        3: [(None, None, None), (None, "tool", " \t"), (5, "user", "")],
        4: [(1, "assistant", "I begin."), (2, "system", "Late."), (4, "user", "Well!")],
        5: [(i, ("assistant", "user")[i % 2], f"Turn {i}.") for i in range(1, 401)],
        6: [(1, "user", "Same.")] * 150 + [(2, "assistant", "End.")],
    }
    rows = [(i, *turn, "x", 0) for i, turns in chats.items() for turn in turns] + [(None, 1, "user", "Lost.", None, None)]
    rng.shuffle(rows)
    found, mended = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(4), piece_turns=16)
    found = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 0, 1, 1, 1, 7, "KDK"),
        3: (0, 3, 0, 0, 2, 12, "DDD"),
        4: (0 + 1, 0, 0, 0, 1, *cheapest("asu", "---")),
        5: (0, 0, 0, 0, 0, 0, "K" * 400),
        6: (0, 0, 149, 0, 149, 596, "K" + "D" * 149 + "K"),
    }
    lines = {}
    for r in mended.orderBy("conv_id", "piece", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines[2] == ["user:Again.", "assistant:cut sho"] and 3 not in lines and len(lines[5]) == 400
    assert all([x[0] for x in own if x[0] != "s"] == ["u", "a"] * (len(own) // 2) for own in lines.values())
    digests = {r.conv_id: r.sha256 for r in conversations.digests(mended).collect()}
    assert digests == {i: hashlib.sha256("\n".join(own).encode()).hexdigest() for i, own in lines.items()}


def test_no_conversations(spark):
    found, mended = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and mended.count() == 0 and conversations.digests(mended).agg(F.count("*")).first()[0] == 0
