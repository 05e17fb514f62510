"""Conversation repair: the cheapest edits that make every conversation alternate between user and assistant.

Each conversation is reduced to a signature, one letter for what matters of each
turn. Signatures with the same ending share the states of one automaton, which
is built from the end: sorted by their reversed text, signatures that share an
ending follow each other. The cheapest way on from each state, with its edits,
is found once, whatever number of conversations comes through it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gridlens.llm.common import SPACES, run_folder, staged

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# What an undeleted turn costs that breaks off.
BROKEN_OFF = 5
ENDINGS = [".", "!", "?"]
# Where a conversation can stand, which role may come next, and where that leads: an optional system turn, then user and assistant in turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
COMPLETE = (START, ASSISTANT)
# The role that may be given to a new or changed turn in each place.
GIVEN = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {"u": "user", "a": "assistant"}
# Signature letters: a turn that has to go, a role that is never right, and s, u, a; capitals for turns that break off.
GONE, OTHER = "x", "o"

# For each place: cost, order of the edits that follow among those of all places, the next edits, and the place they lead to.
Outlook = tuple[tuple[int, int, str, int], ...]


def _ranked(options: list[tuple[int, str, int, int]]) -> Outlook:
    order = {key: k for k, key in enumerate(sorted({(edits, rank) for _, edits, rank, _ in options}))}
    return tuple((cost, order[edits, rank], edits, place) for cost, edits, rank, place in options)


def _with_inserts(direct: list[list[tuple[int, str, int, int]]]) -> Outlook:
    """The best of each place's own options and those after up to three inserted turns."""
    best = []
    for place in range(4):
        options, at = [], place
        for inserts in range(4):
            options += [(cost + inserts * COST[INSERT], inserts * INSERT + edits, rank, to) for cost, edits, rank, to in direct[at]]
            at = NEXT[at, GIVEN[at]]
        best.append(min(options))
    return _ranked(best)


@cache
def at_end() -> Outlook:
    """How to end a conversation from each place."""
    return _with_inserts([[(0, "", 0, place)] if place in COMPLETE else [] for place in range(4)])


@cache
def before(letter: str, after: Outlook) -> Outlook:
    """The outlook before a turn, given the one after it. There are few different ones, because costs are kept relative."""
    direct = []
    for place in range(4):
        edits = [(COST[DELETE], DELETE, place)]
        if letter != GONE:
            extra = BROKEN_OFF if letter.isupper() else 0
            edits.append((COST[REROLE] + extra, REROLE, NEXT[place, GIVEN[place]]))
            if (place, letter.lower()) in NEXT:
                edits.append((COST[KEEP] + extra, KEEP, NEXT[place, letter.lower()]))
        direct.append([(cost + after[to][0], edit, after[to][1], to) for cost, edit, to in edits])
    return _with_inserts(direct)


def cheapest_edits(signatures: DataFrame) -> DataFrame:
    """``cost`` and ``audit`` (the edits' letters in order, first by ASCII among the cheapest) of each distinct ``signature``."""

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ending, states = "", [(0, at_end())]  # one state for each letter from the end, with the cost taken out of its outlook
        for batch in batches:
            costs, audits = [], []
            for signature in batch["signature"]:
                turned = signature[::-1]
                del states[len(os.path.commonprefix([ending, turned])) + 1 :]
                for letter in turned[len(states) - 1 :]:
                    spent, outlook = states[-1]
                    found = before(letter, outlook)
                    least = min(cost for cost, *_ in found)
                    states.append((spent + least, tuple((cost - least, *rest) for cost, *rest in found)))
                ending, place, edits = turned, START, []
                for _, outlook in reversed(states):
                    edits.append(outlook[place][2])
                    place = outlook[place][3]
                costs.append(states[-1][0] + states[-1][1][START][0])
                audits.append("".join(edits))
            yield pd.DataFrame({"signature": batch["signature"], "cost": costs, "audit": audits})

    turned = F.reverse("signature")
    return signatures.repartitionByRange(turned).sortWithinPartitions(turned).mapInPandas(solve, "signature string, cost long, audit string")


def marked_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, its first ``fault`` and its signature ``letter``."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    ordered = W.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    initial = F.substring("role", 1, 1)
    pair = F.concat(F.lag(initial).over(ordered), initial)
    rows = rows.withColumns({
        "place": F.row_number().over(ordered),
        "illegal": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
        "new_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)),
    })
    again = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(ENDINGS), "truncated")
    rows = rows.withColumn("fault", fault)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.withColumn("letter", letter)


def _count(condition: Column) -> Column:
    return F.coalesce(F.count_if(condition), F.lit(0))


def summaries(marked: DataFrame) -> DataFrame:
    """One row per conversation with its counts of faults and its ``signature``."""
    letters = F.array_sort(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", "letter"))))
    return marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - _count(F.col("new_turn")), F.lit(0)).alias("gaps"),
        *[_count(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        _count(F.col("illegal")).alias("illegal"),
        F.array_join(F.transform(letters, lambda x: x["letter"]), "").alias("signature"),
    )


class Repair:
    """Applies the edits of one conversation turn by turn and hashes what is left."""

    def __init__(self, audit: str):
        self.audit, self.at, self.place, self.lines, self.hash = audit, 0, START, 0, hashlib.sha256()

    def _write(self, initial: str, role: str, text: str) -> None:
        self.hash.update(f"{'\n' if self.lines else ''}{role}:{text}".encode("utf-8", "replace"))
        self.lines += 1
        self.place = NEXT[self.place, initial]

    def insert(self) -> None:
        """Apply the inserts that come next."""
        while self.audit[self.at : self.at + 1] == INSERT:
            given = GIVEN[self.place]
            self._write(given, ROLES[given], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        """Apply the edits up to that of this turn."""
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit == KEEP:
            self._write(role[0], role, text)
        elif edit == REROLE:
            given = GIVEN[self.place]
            self._write(given, ROLES[given], text)

    def digest(self) -> str:
        """SHA-256 of the repaired conversation."""
        self.insert()
        return self.hash.hexdigest()


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of each conversation: first comes a row with its edits as ``text``, then its turns in order."""
    conversation, repair = None, None
    for batch in batches:
        ids, digests = [], []
        for key, place, role, text in zip(batch["key"], batch["place"], batch["role"], batch["text"]):
            if place == 0:
                if repair:
                    ids.append(conversation)
                    digests.append(repair.digest())
                conversation, repair = key, Repair(text)
            else:
                repair.turn(role, text)
        yield pd.DataFrame({"key": ids, "repaired_sha256": digests}, dtype="str")
    if repair:
        yield pd.DataFrame({"key": [conversation], "repaired_sha256": [repair.digest()]})


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left aside. ``conversations`` may name further ``conv_id`` to report, which
    have no turns: zeros, no edits and the digest of an empty text. NULL roles and
    texts count as one space, so such texts are blank. Turns without a number
    come first, equal numbers are ordered by role and text, and rows without a
    ``conv_id`` are one conversation.

    A conversation must have an optional system turn, then pairs of user and
    assistant. Turns that are blank or repeat an earlier one have to go. The
    turns of one conversation are read in order by one task, a row at a time.
    """
    folder = run_folder(turns.sparkSession, "conversation-repair")
    marked = staged(marked_turns(turns), folder, "turns")
    named = marked if conversations is None else marked.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    key = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    found = staged(summaries(named).withColumn("key", key), folder, "conversations")
    solved = staged(cheapest_edits(found.select("signature").distinct()), folder, "edits")
    found = staged(found.join(solved, "signature"), folder, "audits")
    heads = found.select("key", F.lit(0).alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = heads.union(marked.select(key, "place", "role", "text"))
    digests = rows.repartition("key").sortWithinPartitions("key", "place").mapInPandas(_repaired, "key string, repaired_sha256 string")
    return found.join(digests, "key").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
