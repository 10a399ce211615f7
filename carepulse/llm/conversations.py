"""Repairing the structure of conversations: turns that are blank, repeated, cut short or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn, or no
turn at all. Turns are aligned to this alternating pattern by edit distance, for every length that the
pattern can have. Long conversations are cut into pieces that are aligned on their own, for each role
that can stand before and at the end of a piece; the best chain of pieces is the best repair of the whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.session import saved

SPACES = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, CUT_SHORT, NEVER = 4, 3, 3, 3, 1 << 40
#: For the role before a piece and the role at its end ("" if none yet): cost and edits.
Repairs = dict[tuple[str, str], tuple[int, str]]


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text", piece_turns: int = 64) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and how to mend it, and the mended turns.

    Turns go by number, null first, those with the same number by role and text. The first table has a row
    for each id: gaps (numbers missing between the least and the greatest), blank, duplicate and truncated
    (turns by their first fault: no text, role and text as in an earlier turn, no full stop, exclamation or
    question mark at the end), illegal (neighbours whose roles can't follow each other), and the cheapest
    edits with their cost: a letter for each turn Kept, given another Role or Deleted, and for each turn
    Inserted; of several, the first in alphabetical order. Blank and repeated turns are always deleted.
    The second table has the id, piece and place (order), role and text of every turn that is left.
    A null role counts as empty, as does a null text; rows with a null id are left out. An empty table
    gives empty results.
    """
    rows = saved(turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"),
    ).withColumn("digest", F.sha2(F.concat_ws("\n", F.length("role"), "role", "text"), 256)), "turns")
    repeated = rows.groupBy("id", "digest").agg(F.min(F.struct("turn", "row")).alias("first"), F.count(F.lit(1)).alias("n"))
    body = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(body == "", "b").when(F.struct("turn", "row") != F.col("first"), "d")
             .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-"))
    order = ["id", "turn", "role", "digest", "row"]
    faulty = rows.join(repeated.filter("n > 1").drop("n"), ["id", "digest"], "left").select(*order, "text", fault.alias("fault"))
    id_type = rows.schema["id"].dataType.simpleString()
    pieces = saved(
        faulty.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "role", "text", "fault")
        .mapInPandas(lambda batches: _cut(batches, piece_turns),
                     f"id {id_type}, piece long, turns array<struct<role: string, text: string>>, initials string, faults string"),
        "conversation_pieces")
    audits = saved(
        pieces.select("id", "piece", "initials", "faults").repartition("id").sortWithinPartitions("id", "piece")
        .mapInPandas(_audit, f"id {id_type}, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                             "pieces array<struct<piece: long, before: string, edits: string>>"), "conversation_audits")
    gaps = rows.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    found = gaps.join(audits.drop("pieces"), "id").withColumnRenamed("id", id_col)
    mended = pieces.select("id", "piece", "turns").join(audits.select("id", F.inline("pieces")), ["id", "piece"]).select(
        F.col("id").alias(id_col), "piece", F.posexplode(_edited("turns", "before", "edits")).alias("place", "t"))
    return found, mended.select(id_col, "piece", "place", F.col("t.role").alias(role_col), F.col("t.text").alias(text_col))


def digests(mended: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(id, sha256) of the ``role:text`` lines of each conversation, read in order without holding them."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for id_, lines in groupby(_rows(batches), lambda row: row[0]):
            state, mark = hashlib.sha256(), b""
            for _, line in lines:
                state.update(mark + line.encode())
                mark = b"\n"
            found.append((id_, state.hexdigest()))
        yield pd.DataFrame(found, columns=["id", "sha256"])

    lines = mended.select(F.col(id_col).alias("id"), "piece", "place", F.concat_ws(":", role_col, text_col).alias("line"))
    id_type = lines.schema["id"].dataType.simpleString()
    return (lines.repartition("id").sortWithinPartitions("id", "piece", "place").select("id", "line")
            .mapInPandas(digest, f"id {id_type}, sha256 string").withColumnRenamed("id", id_col))


def _rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    return (row for batch in batches for row in batch.itertuples(index=False, name=None))


def _cut(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """Pieces of at most ``most`` neighbouring turns of a conversation, numbered in order."""
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        pieces = []
        for id_, own in groupby(batch.itertuples(index=False, name=None), lambda row: row[0]):
            own = list(own)
            for at in range(0, len(own), most):
                _, roles, texts, faults = zip(*own[at:at + most])
                initials = "".join(role[:1] if role[:1] in ("s", "u", "a") else "?" for role in roles)
                pieces.append((id_, number, list(zip(roles, texts)), initials, "".join(faults)))
                number += 1
        yield pd.DataFrame(pieces, columns=["id", "piece", "turns", "initials", "faults"])


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found = []
    for id_, own in groupby(_rows(batches), lambda row: row[0]):
        _, pieces, initials, faults = zip(*own)
        cost, audit = whole_repair(list(zip(initials, faults)))
        roles, all_faults = "".join(initials), "".join(faults)
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        found.append((id_, *map(all_faults.count, "bdt"), illegal, cost, audit, list(_shares(pieces, initials, audit))))
        if len(found) == 10_000:
            yield _audit_frame(found)
            found = []
    yield _audit_frame(found)


def _audit_frame(found: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(found, columns=["id", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "pieces"])


def _shares(pieces: tuple[int, ...], initials: tuple[str, ...], audit: str) -> Iterator[tuple[int, str, str]]:
    """The edits of each piece, with the role before it; turns inserted behind the last one are the last piece's."""
    at, before = 0, ""
    for k, (piece, own) in enumerate(zip(pieces, initials)):
        start, role, turn = at, before, 0
        while at < len(audit) and (turn < len(own) or k == len(pieces) - 1):
            edit = audit[at]
            if edit == "K":
                before = own[turn]
            elif edit != "D":
                before = _next(before)
            turn += edit != "I"
            at += 1
        yield piece, role, audit[start:at]


def _edited(turns: str, before: str, edits: str):
    @F.pandas_udf("array<struct<role: string, text: string>>")
    def edited(turns: pd.Series, before: pd.Series, edits: pd.Series) -> pd.Series:
        out = []
        for given, last, audit in zip(turns, before, edits):
            given, own = iter(given), []
            for edit in audit:
                turn = {"role": "", "text": ""} if edit == "I" else next(given)
                if edit == "D":
                    continue
                last = turn["role"][0] if edit == "K" else _next(last)
                own.append((turn["role"] if edit == "K" else ROLES[last], turn["text"]))
            out.append(own)
        return pd.Series(out, dtype=object)

    return edited(turns, before, edits)


def _next(last: str) -> str:
    """The initial of the role that has to follow ``last``."""
    return "a" if last == "u" else "u"


def whole_repair(pieces: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost and edits of a conversation in pieces of (initials, faults)."""
    repairs = [piece_repairs(*piece) for piece in pieces]
    while len(repairs) > 1:  # neighbours are joined in pairs, so edits are copied a logarithmic number of times
        repairs = [_joined(*repairs[i:i + 2]) for i in range(0, len(repairs), 2)]
    return min(repair for (before, last), repair in repairs[0].items() if before == "" and last in ("", "a"))


def _joined(left: Repairs, right: Repairs | None = None) -> Repairs:
    """Repairs of two neighbouring pieces as one.

    Of equally cheap edits of the same turns none begins another, so the first in order stays first
    whatever follows.
    """
    if right is None:
        return left
    best: Repairs = {}
    for (before, middle), (cost, edits) in left.items():
        for last in ("", "s", "u", "a"):
            if (middle, last) in right:
                more, then = right[middle, last]
                _offer(best, before, last, (cost + more, edits + then))
    return best


def _offer(best: Repairs, before: str, last: str, repair: tuple[int, str]) -> None:
    best[before, last] = min(best.get((before, last), (NEVER, "")), repair)


@lru_cache(1 << 14)
def piece_repairs(initials: str, faults: str) -> Repairs:
    """The cheapest edits of a piece for each role before it and at its end."""
    n = len(initials)
    meet = [{x: NEVER if fault in "bd" else REROLE * (x != own) + CUT_SHORT * (fault == "t") for x in "ua"}
            for own, fault in zip(initials, faults)]
    # Deleting what must go, giving the rest their roles in turn and inserting up to two turns is always possible.
    stay = [m for m, fault in zip(meet, faults) if fault not in "bd"]
    incumbent = DELETE * (n - len(stay)) + max(sum(m["ua"[(i + k) % 2]] for i, m in enumerate(stay)) for k in (0, 1)) + 2 * INSERT
    best: Repairs = {(last, last): (DELETE * n, "D" * n) for last in ("", "s", "u", "a")}
    # A system turn can only be kept, ahead of all others that stay.
    heads = [(DELETE * i + CUT_SHORT * (faults[i] == "t"), i) for i in range(n) if initials[i] == "s" and faults[i] in "-t"]
    for cost, i in heads:
        _offer(best, "", "s", (cost + DELETE * (n - i - 1), "D" * i + "K" + "D" * (n - i - 1)))
    for last in "ua":
        table = Alignment(initials, meet, last, incumbent // min(INSERT, DELETE))
        for before in ("", "s", "u", "a"):
            starts = [(0, 0, "")] + [(cost, i + 1, "D" * i + "K") for cost, i in heads if before == ""]
            options = [(cost + table.cost[at][m], at, m, edits) for cost, at, edits in starts
                       for m in table.lengths(at, _next(before))]
            least = min((option[0] for option in options), default=NEVER)
            for cost, at, m, edits in options:
                if cost == least < NEVER:
                    _offer(best, before, last, (cost, edits + table.edits(at, m)))
    return best


class Alignment:
    """Edit distances of the last turns of a piece to alternating roles that end with ``last``.

    ``cost[i][m]`` is that of the turns from i on to m roles. Only lengths within ``width`` of the number of
    turns are filled: others would take more insertions or deletions than a repair that is known.
    """

    def __init__(self, initials: str, meet: list[dict[str, int]], last: str, width: int):
        self.initials, self.meet, self.width = initials, meet, width
        self.roles = last + "ua".replace(last, "")  # by the number of roles from the end, from one on
        n = len(initials)
        self.cost = [[NEVER] * (n + width + 2) for _ in range(n + 1)]
        for i in range(n, -1, -1):
            own, after = self.cost[i], self.cost[min(i + 1, n)]
            for m in range(max(0, n - i - width), n - i + width + 1):
                least = own[m - 1] + INSERT if m else NEVER
                if i < n:
                    least = min(least, after[m] + DELETE, after[m - 1] + meet[i][self.role(m)] if m else NEVER)
                own[m] = least if i < n or m else 0

    def role(self, m: int) -> str:
        return self.roles[(m - 1) % 2]

    def lengths(self, at: int, first: str) -> range:
        """Numbers of roles that begin with ``first``, for the turns from ``at`` on."""
        turns = len(self.initials) - at
        least = max(1, turns - self.width)
        return range(least + (self.role(least) != first), turns + self.width + 1, 2)

    def edits(self, i: int, m: int) -> str:
        """The cheapest edits traced from the start, the first in alphabetical order."""
        out = []
        while i < len(self.initials) or m:
            here = self.cost[i][m]
            if i < len(self.initials) and here == self.cost[i + 1][m] + DELETE:
                out.append("D")
                i += 1
            elif m and here == self.cost[i][m - 1] + INSERT:
                out.append("I")
                m -= 1
            else:
                out.append("K" if self.initials[i] == self.role(m) else "R")
                i, m = i + 1, m - 1
        return "".join(out)
