"""Repair conversations so that they alternate between user and assistant, with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Every turn is kept (free), given the other
role (2) or deleted (3), and an empty user or assistant turn can be inserted
anywhere (2). Blank and repeated turns have to go, and keeping a turn whose
text breaks off costs 1 more.

Each conversation is read once, in order of its turns. What has been read so
far matters only through four states: nothing kept, or the last role kept. For
each of them the cheapest edits are known, and every turn adds four bytes that
say where they came from; these lead back from the end of the conversation to
its edits. A conversation may go on over any number of Arrow batches: turns
that wait for its end are written to a temporary file once they exceed a set
size, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = range(4)
EDITS = ["Keep", "Rerole", "Delete", "Insert"]
EDIT_COSTS = [0, 2, 3, 2]
FAULTS = [None, "truncated", "blank", "duplicate"]

_SPACE = " \t\n\x0b\x0c\r"

# What the conversation kept so far ends with, and which states a turn of each role can follow.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_MAY_FOLLOW = {_SYSTEM: (_NOTHING,), _USER: (_NOTHING, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_COMPLETE = (_NOTHING, _ASSISTANT)

_START = ((0, 0), None, None, None)


@lru_cache(maxsize=None)
def _read_turn(best: tuple, role: int, fault: int) -> tuple[tuple, int, int]:
    """Extend the cheapest edits of each state by one turn.

    ``best`` holds for each state None or (cost, place), the place being that of
    its edits in alphabetical order. Costs are relative to the lowest, so there
    are few different values and each step is worked out once. Two inserted
    turns in one gap never pay: they lead back to where they started, or cost
    more than deleting the system turn before them. Returns the new ``best``,
    the new lowest cost over the old one, and four bytes: for each state the
    edit, whether a turn is inserted before it, and the state before both.
    """
    found: dict[int, tuple[int, int, str, int]] = {}
    for before, entry in enumerate(best):
        if entry is None:
            continue
        for inserted in (0, 1):
            at = _NEXT[before] if inserted else before
            edits = [(DELETE, at)]
            if fault < 2:
                edits.append((REROLE, _NEXT[at]))
                if at in _MAY_FOLLOW.get(role, ()):
                    edits.append((KEEP, role))
            for edit, after in edits:
                cost = entry[0] + EDIT_COSTS[INSERT] * inserted + EDIT_COSTS[edit] + (fault == 1 and edit != DELETE)
                option = cost, entry[1], "I" * inserted + EDITS[edit][0], before | inserted << 2 | edit << 3
                found[after] = min(found.get(after, option), option)
    lowest = min(cost for cost, *_ in found.values())
    places = {state: place for place, state in enumerate(sorted(found, key=lambda state: found[state][1:3]))}
    links = sum(link << 8 * state for state, (*_, link) in found.items())
    return tuple((found[s][0] - lowest, places[s]) if s in found else None for s in range(4)), lowest, links


@lru_cache(maxsize=None)
def _last_state(best: tuple) -> tuple[int, int]:
    """The state in which the cheapest edits end, and 1 if an assistant turn is inserted after the last."""
    options = [
        (entry[0] + EDIT_COSTS[INSERT] * inserted, entry[1], state, inserted)
        for state, entry in enumerate(best) if entry is not None
        for inserted in (0, 1) if (_NEXT[state] if inserted else state) in _COMPLETE
    ]
    return min(options)[2:]


def _trace_back(links: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """For each turn its edit, with 4 added where a turn is inserted before it and 8 for a user turn; and the state before all.

    8 says which role the edit gives, 16 which role the inserted turn has.
    """
    edits = bytearray(len(links))
    for i in range(len(links) - 1, -1, -1):
        link = int(links[i]) >> 8 * state & 0xFF
        before, inserted = link & 3, link >> 2 & 1
        edits[i] = link >> 3 | inserted << 2 | (state == _USER) << 3 | (_NEXT[before] == _USER) << 4
        state = before
    return np.frombuffer(edits, np.uint8), state


class _Waiting:
    """Turns of one conversation that wait for its end, on disk once they exceed ``most_bytes``."""

    def __init__(self, most_bytes: int) -> None:
        self.most_bytes, self.batches, self.bytes, self.files = most_bytes, [], 0, []

    def add(self, turns: pa.RecordBatch, links: list[int]) -> None:
        self.batches.append(turns.append_column("links", pa.array(links, pa.uint32())))
        self.bytes += turns.nbytes
        if self.bytes > self.most_bytes:
            file = tempfile.TemporaryFile()
            with pa.ipc.new_file(file, self.batches[0].schema) as writer:
                for batch in self.batches:
                    writer.write_batch(batch)
            self.files.append(file)
            self.batches, self.bytes = [], 0

    def _parts(self, order: int) -> Iterator[pa.RecordBatch]:
        stored = [lambda file=file: pa.ipc.open_file(file) for file in self.files]
        for part in [*stored, None][::order]:
            if part is None:
                yield from self.batches[::order]
            else:
                reader = part()
                for i in range(reader.num_record_batches)[::order]:
                    yield reader.get_batch(i)

    def finish(self, best: tuple) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """All turns in order, each with its edit and whether a turn is inserted after it."""
        state, inserted = _last_state(best)
        edits = []
        for batch in self._parts(-1):
            codes, state = _trace_back(batch["links"].to_numpy(), state)
            edits.append(codes)
        for batch in self._parts(1):
            codes = edits.pop()
            after = np.zeros(len(codes), np.uint8)
            after[-1] = inserted if not edits else 0
            yield batch.drop_columns(["links"]), codes, after
        for file in self.files:
            file.close()


def _edited(turns: pa.RecordBatch, codes: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """The turns with their edits, and inserted turns between them."""
    before, after = (codes >> 2 & 1).astype(np.int64), after.astype(np.int64)
    source = np.repeat(np.arange(len(codes)), 1 + before + after)
    row_at = np.arange(len(codes)) + np.cumsum(before + after) - after
    is_turn = np.zeros(len(source), bool)
    is_turn[row_at] = True
    edit = np.where(is_turn, codes[source] & 3, INSERT)
    user = np.where(is_turn, codes[source] & 8, codes[source] & 16) > 0
    user &= ~(np.arange(len(source)) > row_at[source])  # after the last turn, only an assistant's is missing
    given = pc.if_else(pa.array(user), "user", "assistant")
    turn, there = turns.take(pa.array(source)), pa.array(is_turn)
    unedited = pa.array((edit == KEEP) | (edit == DELETE))
    return pa.RecordBatch.from_arrays([
        turn["conv_id"],
        pc.if_else(there, turn["turn"], None),
        pc.if_else(unedited, turn["role"], given),
        pc.if_else(there, turn["text"], ""),
        pa.array(EDITS).take(pa.array(edit)),
        pc.if_else(there, turn["role"], None),
        pa.array(FAULTS, pa.string()).take(pc.if_else(there, turn["fault"], 0)),
    ], ["conv_id", "turn", "role", "text", "edit", "old_role", "fault"])


def _starts(ids: pa.Array) -> np.ndarray:
    """Where a run of equal ids begins; null ids are equal to each other."""
    codes = ids.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))


def _repair(most_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edit sorted turns; a conversation's turns are handed on when its end is known."""
    waiting, best, open_id = None, _START, None
    for batch in batches:
        if not batch.num_rows:
            continue
        starts = _starts(batch["conv_id"]).tolist()
        if waiting is not None and batch["conv_id"][0].as_py() != open_id:
            yield from (_edited(*part) for part in waiting.finish(best))
            waiting, best = None, _START
        turns = batch.drop_columns(["role_code"])
        roles, faults = batch["role_code"].to_pylist(), batch["fault"].to_pylist()
        codes, after, done = [], np.zeros(batch.num_rows, np.uint8), 0
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            links = []
            for i in range(start, end):
                best, _, link = _read_turn(best, roles[i], faults[i])
                links.append(link)
            if end == batch.num_rows:  # the next batch may go on with it
                waiting = waiting or _Waiting(most_bytes)
                if codes:
                    yield _edited(turns[done:start], np.concatenate(codes), after[done:start])
                waiting.add(turns[start:end], links)
            elif waiting is not None:
                waiting.add(turns[start:end], links)
                yield from (_edited(*part) for part in waiting.finish(best))
                waiting, best, done = None, _START, end
            else:
                state, after[end - 1] = _last_state(best)
                codes.append(_trace_back(links, state)[0])
                best = _START
        open_id = batch["conv_id"][-1].as_py()
    if waiting is not None:
        yield from (_edited(*part) for part in waiting.finish(best))


def _without_space(text: Column) -> Column:
    return F.rtrim(text, F.lit(_SPACE))


def _marked(turns: DataFrame) -> DataFrame:
    """The turns with the number of their first fault, and that of their role."""
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *[
        F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")
    ])
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = _without_space(F.col("text"))
    fault = (
        F.when(said == "", FAULTS.index("blank"))
        .when(F.row_number().over(copies) > 1, FAULTS.index("duplicate"))
        .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), FAULTS.index("truncated"))
        .otherwise(0)
    )
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(_NOTHING)
    return turns.withColumns({"fault": fault, "role_code": role})


def repair_conversations(turns: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """All turns with their edits, in the order of the repaired conversation.

    ``turns`` has conv_id, turn, role and text; other columns are not read. A
    conversation's turns are taken by turn number, nulls first, and equal
    numbers by role and text. A turn is blank without a character other than
    white space, a duplicate if role and text occurred before, and truncated if
    it does not end in ``.``, ``!`` or ``?``. Null roles and texts count as a
    space, so such texts are blank and such roles are replaced; a null conv_id
    is one conversation of its own. Of equally cheap edits the ones whose
    initials come first alphabetically are taken.

    Returns conv_id, turn, role, text, ``edit`` (Keep, Rerole, Delete or
    Insert), ``old_role`` and ``fault`` (blank, duplicate, truncated or null).
    The repaired conversation is all of it but the deleted turns. Inserted
    turns have no turn number: rows keep their order within a partition, and
    each conversation lies in one. Turns beyond ``most_bytes`` of one
    conversation wait on disk.
    """
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    in_order = _marked(turns).repartition("conv_id").sortWithinPartitions(*order)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, turn bigint, role string, text string, edit string, old_role string, fault string"
    return in_order.mapInArrow(lambda batches: _repair(most_bytes, batches), schema)


class _Summary:
    """Counts and digests of one conversation, gathered turn by turn."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.faults, self.audit, self.kept = conv_id, dict.fromkeys(FAULTS, 0), bytearray(), 0
        self.cost = self.illegal = self.numbers = 0
        self.first = self.last = self.role_before = None
        self.digest = hashlib.sha256()

    def add(self, turn: int | None, role: str, text: str, edit: str, old_role: str | None, fault: str | None) -> None:
        self.audit += edit[0].encode()
        self.cost += EDIT_COSTS[EDITS.index(edit)] + (fault == "truncated" and edit != "Delete")
        if edit != "Insert":
            self.faults[fault] += 1
            self.illegal += self.role_before is not None and self.role_before + old_role[:1] not in ("su", "ua", "au")
            self.role_before = old_role[:1]
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        if edit != "Delete":
            self.digest.update(("\n" * (self.kept > 0) + f"{role}:{text}").encode())
            self.kept += 1

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        counts = [self.faults[fault] for fault in ("blank", "duplicate", "truncated")]
        return self.conv_id, gaps, *counts, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


_SUMMARY = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _summarise(kind: pa.DataType, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", *[part.split()[0] for part in _SUMMARY.split(", ")]]
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    now = None
    for batch in batches:
        rows, columns = [], [column.to_pylist() for column in batch.columns]
        for conv_id, *turn in zip(*columns, strict=True):
            if now is None or conv_id != now.conv_id:
                rows += [now.row()] if now else []
                now = _Summary(conv_id)
            now.add(*turn)
        yield table(rows)
    if now is not None:
        yield table([now.row()])


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: what was wrong with it, what its repair costs, and a digest of the result.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns with such a fault first, ``illegal`` neighbours
    whose roles must not follow each other, ``cost`` the edits. ``audit`` has the
    initials of all edits in order, and ``repaired_sha256`` is the digest of the
    repaired turns as ``role:text`` lines. Conversations that only
    ``conversations`` (conv_id) names have no turns: zeros and an empty result.
    """
    repaired = repair_conversations(turns)
    conv_id = repaired.schema["conv_id"].dataType.simpleString()
    kind = pa.int64() if conv_id == "bigint" else pa.int32() if conv_id == "int" else pa.string()
    report = repaired.mapInArrow(lambda batches: _summarise(kind, batches), f"conv_id {conv_id}, {_SUMMARY}")
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").alias("_id")).distinct()
    empty = hashlib.sha256().hexdigest()
    return every.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(empty)).alias("repaired_sha256"),
    )
