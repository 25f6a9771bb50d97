"""Repair the structure of conversations with the fewest and cheapest edits.

A sound conversation has an optional system message and then pairs of a user's and an
assistant's message, ``(s?(ua)+)?`` by role initials; an empty one is sound too. Rows are faulty
if they are blank, repeat an earlier row's role and text, or break off before the end of a
sentence. The edits are, with their letters in an audit:

* ``K`` keep a row, free; a truncated row that stays costs 5 more
* ``R`` give a row the role user or assistant, 1
* ``D`` delete a row, 2; blank and repeated rows always go
* ``I`` insert an empty message of the user or assistant, 5

The weight of a way through a conversation is one integer. Its high digits are the cost. Below
them each letter has a digit at its own place, in the order of the alphabet, and the places after
the last letter are zero. So the smallest integer is the cheapest repair and, among equally cheap
ones, that with the first audit in the alphabet.

Rows are taken by turn, missing turns first, then by role and by the digest of the text. Missing
roles and texts count as one space.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaglio.llm.common import saved, small_batches

BLANK = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = 1, 2, 3, 4
LETTERS = " DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
#: Role initials a repair may write next, and the state after each, from: nothing yet, a system message, a user's, an assistant's.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NAMES = {"u": "user", "a": "assistant"}
#: Fault of a row, as stored with its role initial.
SOUND, CUT, GONE = 0, 1, 2
INITIALS = "sua "
#: Bits of a letter's digit, and rows whose letters share one integer. Longer conversations go on with the rank that each state has then.
DIGIT, ROWS = 3, 64
WIDTH = DIGIT * (3 * ROWS + 4)


def _insertions() -> dict[int, list[tuple[tuple[int, ...], int, int]]]:
    """For each state, the letters, cost and next state of up to two insertions; more never help."""
    found = {}
    for state in range(4):
        found[state] = ways = [((), 0, state)]
        for _ in range(2):
            letters, cost, last = ways[-1]
            ways.append(((*letters, INSERT), cost + COSTS[INSERT], next(to for role, to in NEXT[last].items() if role != "s")))
    return found


def _row_edges() -> dict[int, list[list[tuple[int, int, int, int]]]]:
    """For each kind of row and state: the letters as a number, how many they are, their cost and the next state."""
    edges = {}
    for fault in (SOUND, CUT, GONE):
        for k, initial in enumerate(INITIALS):
            edges[fault * 4 + k] = by_state = []
            for state in range(4):
                ways = []
                for letters, cost, at in _insertions()[state]:
                    ends = [(DELETE, 0, at)]
                    if fault != GONE:
                        more = TRUNCATED_COST * (fault == CUT)
                        ends += [(KEEP, more, NEXT[at][initial])] if initial in NEXT[at] else []
                        ends += [(REROLE, more, to) for role, to in NEXT[at].items() if role != "s"]
                    for letter, more, to in ends:
                        code = 0
                        for x in (*letters, letter):
                            code = code << DIGIT | x
                        ways.append((code, len(letters) + 1, cost + COSTS[letter] + more, to))
                by_state.append(ways)
    return edges


_EDGES = _row_edges()
#: Letters that end a conversation from each state: a system message alone lacks both others, a user's its answer.
_ENDS = (0, 2, 1, 0)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and audit of the best repair of a conversation, given the kind of each of its rows (fault * 4 + initial)."""
    return _short_edits(kinds) if len(kinds) <= ROWS else _edits(kinds)


def _edits(kinds: bytes) -> tuple[int, str]:
    weights = [(n * COSTS[INSERT] << WIDTH) + sum(INSERT << (WIDTH - DIGIT * (k + 1)) for k in range(n)) for n in _ENDS]
    low = (1 << WIDTH) - 1
    chosen = []
    for place, kind in enumerate(reversed(kinds)):
        if place and place % ROWS == 0:
            order = sorted({w & low for w in weights})
            weights = [(w >> WIDTH << WIDTH) + (order.index(w & low) << (WIDTH - DIGIT)) for w in weights]
        best = []
        for ways in _EDGES[kind]:
            best.append(
                min(
                    ((cost + (weights[to] >> WIDTH) << WIDTH) + (code << (WIDTH - DIGIT * n)) + ((weights[to] & low) >> (DIGIT * n)), k)
                    for k, (code, n, cost, to) in enumerate(ways)
                )
            )
        weights = [w for w, _ in best]
        chosen.append(bytes(k for _, k in best))
    letters, state = [], 0
    for kind, choice in zip(kinds, reversed(chosen)):
        code, n, _, state = _EDGES[kind][state][choice[state]]
        letters += [LETTERS[code >> (DIGIT * (n - k - 1)) & 7] for k in range(n)]
    return weights[0] >> WIDTH, "".join(letters) + LETTERS[INSERT] * _ENDS[state]


_short_edits = lru_cache(maxsize=1 << 16)(_edits)


def repaired_messages(rows: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of each message that an audit leaves of a conversation's rows."""
    rows, state = iter(rows), 0
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rows)
        if letter == "D":
            continue
        initial = role[:1] if letter == "K" else next(x for x in NEXT[state] if x != "s")
        state = NEXT[state][initial]
        yield (role if letter == "K" else NAMES[initial]), text


def _in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, digest`` of every row; the digest orders and compares texts."""
    own = conversations.select(F.col("conv_id").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return own.withColumn("digest", F.unhex(F.md5("text")))


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Consecutive rows of the same conversation, read batch by batch."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, itemgetter(0))


def audits(conversations: DataFrame) -> DataFrame:
    """``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit`` of every conversation.

    ``gaps`` counts the turns that are missing between the first and the last one, ``blank``,
    ``duplicate`` and ``truncated`` the rows by their first fault, and ``illegal`` the neighbours
    whose roles may not follow each other. Only a row's role, faults and digest travel, and a task
    holds a byte for each row of a conversation, whose audit is as long.
    """
    small_batches(conversations.sparkSession)
    ending = F.substring(F.rtrim(F.col("text"), F.lit(BLANK)), -1, 1)
    narrow = _in_order(conversations).select("conv_id", "turn", "role", "digest", ending.alias("ending")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    ordered = narrow.withColumn("earlier", earlier).sortWithinPartitions("conv_id", "turn", "role", "digest")
    results = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    kind = dict(conversations.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv_id, rows in _grouped(batches):
            kinds, faults = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            turns, illegal, before, first, last = 0, 0, None, None, None
            for _, turn, role, ending, earlier in rows:
                fault = "blank" if not ending else "duplicate" if earlier else "truncated" if ending not in ".!?" else None
                if fault:
                    faults[fault] += 1
                kinds.append(4 * (CUT if fault == "truncated" else GONE if fault else SOUND) + (INITIALS.find(role[:1]) if role[:1] in ("s", "u", "a") else 3))
                illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
                before = role[:1]
                if turn is not None and turn != last:
                    turns, last = turns + 1, turn
                    first = turn if first is None else first
            cost, audit = cheapest_edits(bytes(kinds))
            found.append((conv_id, last - first + 1 - turns if turns else 0, *faults.values(), illegal, cost, audit))
            if len(found) >= 1000:
                yield _batch(found)
                found = []
        yield _batch(found)

    names = ["conv_id", *(x.split()[0] for x in results.split(", "))]
    kinds_of = {"string": pa.string(), "long": pa.int64()}
    types = [_arrow_type(kind), *(kinds_of[x.split()[1]] for x in results.split(", "))]

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=names)

    return ordered.select("conv_id", "turn", "role", "ending", "earlier").mapInArrow(run, f"conv_id {kind}, {results}")


def _arrow_type(kind: str) -> pa.DataType:
    return {"string": pa.string(), "int": pa.int32()}.get(kind, pa.int64())


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """``conv_id, position, role, text``: the messages that the audits in ``found`` leave, in order.

    Every conversation's audit comes before its rows in the same task, so the rows are read once
    and never held. The messages of one conversation stay together and in order.
    """
    small_batches(conversations.sparkSession)
    plan = found.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"), F.lit(0).alias("part"))
    both = plan.union(_in_order(conversations).withColumn("part", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest").select("conv_id", "role", "text")
    kind = dict(conversations.dtypes)["conv_id"]
    types = [_arrow_type(kind), pa.int64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv_id, rows in _grouped(batches):
            audit = next(rows)[2]
            for position, (role, text) in enumerate(repaired_messages((r[1:] for r in rows), audit)):
                held.append((conv_id, position, role, text))
                size += len(text)
                if len(held) >= 1000 or size > 1 << 24:
                    yield _batch(held)
                    held, size = [], 0
        yield _batch(held)

    def _batch(held: list[tuple]) -> pa.RecordBatch:
        columns = zip(*held) if held else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=["conv_id", "position", "role", "text"])

    return ordered.mapInArrow(run, f"conv_id {kind}, position long, role string, text string")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The :func:`audits` of all conversations, saved, and the :func:`repaired` messages."""
    found = saved(audits(conversations), "conversation_audits")
    return found, repaired(conversations, found)


def message_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of the ``role:text`` lines of each conversation in :func:`repaired` messages."""
    kind = dict(messages.dtypes)["conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, rows in _grouped(batches):
            digest = sha256()
            for k, (_, role, text) in enumerate(rows):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([conv_id], _arrow_type(kind)), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return messages.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")


def conversation_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The :func:`audits` with the digest ``repaired_sha256`` of the repaired messages, for every conv_id in ``ids``.

    A conversation without rows has nothing to repair: zeros, an empty audit and the digest of no text.
    """
    found, messages = repair(conversations)
    digests = message_digests(messages).withColumnRenamed("conv_id", "_id")
    known = found.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").withColumnRenamed("conv_id", "_id")
    all_ids = ids.select("conv_id").distinct()
    joined = all_ids.join(known, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(sha256().hexdigest())
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", nothing).alias("repaired_sha256"))
