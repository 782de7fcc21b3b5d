"""Repairs cost as little as any edits can, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from railyard.llm.conversations import repair_conversations, repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string"


def _cheapest(turns):
    """Cost, audit and digest of the best of all ways to edit (role, text) turns."""
    seen, faults = set(), []
    for role, text in turns:
        said = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)
        faults.append("gone" if not said or (role, text) in seen else "cut" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    ways = []
    gaps = [(), (("I", "user", ""),), (("I", "assistant", ""),), (("I", "user", ""), ("I", "assistant", ""))]
    for edits in itertools.product("KuaD", repeat=len(turns)):
        if any(fault == "gone" and edit != "D" for fault, edit in zip(faults, edits)):
            continue
        for added in itertools.product(gaps, repeat=len(turns) + 1):
            steps = list(added[0])
            for (role, text), edit, more in zip(turns, edits, added[1:]):
                role = {"u": "user", "a": "assistant"}.get(edit, role)
                steps += [("R" if edit in "ua" else edit, role, text), *more]
            kept = [(role, text) for edit, role, text in steps if edit != "D"]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
                audit = "".join(edit for edit, *_ in steps)
                cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[edit] for edit in audit)
                cost += sum(fault == "cut" and edit != "D" for fault, edit in zip(faults, edits))
                ways.append((cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()))
    return min(ways)


def test_equals_the_best_of_all_edits(spark):
    dice = random.Random(5)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", " "], ["Yes.", "No?", "Well", " \n", "", "So! "]
    talks = {i: [(dice.choice(roles), dice.choice(texts)) for _ in range(1 + i % 3)] for i in range(90)}
    talks[90] = [("user", "a."), ("user", "b."), ("assistant", "c."), ("assistant", "d.")]
    rows = [(i, turn, *said) for i, talk in talks.items() for turn, said in enumerate(talk)]
    found = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    for i, talk in talks.items():
        assert found[i] == _cheapest(talk), talk


def test_faults_and_gaps(spark):
    rows = [
        (1, 2, "system", "Be brief."), (1, 3, "user", "Why?"), (1, 3, "user", "Why?"), (1, 6, "assistant", None), (1, 9, "user", "Well, "),
        (2, None, None, "x."), (2, None, "user", "Hi."), (None, 4, "assistant", "Lost."),
    ]
    every = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "conv_id bigint")
    found = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, TURNS), every).collect()}
    assert len(found) == 4
    assert tuple(found[1])[1:8] == (4, 1, 1, 1, 1, 3 + 3 + 2 + 1, "KKDDR")
    assert tuple(found[2])[1:8] == (0, 0, 0, 0, 1, 2 + 2, "RR")
    assert found[None].audit == "IK"
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


@pytest.mark.parametrize("most_bytes", [1, 1 << 30])
def test_long_conversations_wait_on_disk_or_in_memory(spark, most_bytes):
    """A conversation over many Arrow batches alternates after its repair and keeps all but its faulty turns."""
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        talk = [(8, i, ["user", "assistant"][i // 2 % 2], f"Turn {i}.") for i in range(200)] + [(9, 0, "user", "Bye.")]
        steps = repair_conversations(spark.createDataFrame(talk, TURNS).coalesce(1), most_bytes).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert [s.turn for s in steps if s.conv_id == 8 and s.turn is not None] == list(range(200))
    for conv_id in (8, 9):
        roles = [s.role[:1] for s in steps if s.conv_id == conv_id and s.edit != "Delete"]
        assert re.fullmatch("(ua)+|", "".join(roles))


def test_empty_table_and_clashing_columns(spark):
    clashing = spark.createDataFrame([], TURNS + ", edit int, fault int, role_code int, links int")
    assert repair_report(clashing).collect() == [] and repair_conversations(clashing).count() == 0
