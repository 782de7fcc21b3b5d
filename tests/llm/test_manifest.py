"""The tree over documents equals one built by hand, and changed copies are found."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from railyard.llm import manifest
from railyard.llm.manifest import document_proofs


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root over ``nodes`` and, for each, the joined siblings of every level."""
    place, siblings = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
        for i, at in enumerate(place):
            run = runs[at // 16]
            siblings[i] += "".join(run[: at % 16] + run[at % 16 + 1 :])
            place[i] = at // 16
        nodes = [_digest(*run) for run in runs]
    return nodes[0], siblings


def _expected(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: _digest(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, r.text)))
    groups = {}
    for row in rows:
        groups.setdefault(row.source, []).append(((row.doc_id is not None, row.doc_id or 0, leaf(row)), row))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: _tree([key[2] for key, _ in sorted(groups[source], key=lambda pair: pair[0])]) for source in order}
    root, above = _tree([trees[source][0] for source in order])
    result = []
    for source, up in zip(order, above):
        for (key, row), own in zip(sorted(groups[source], key=lambda pair: pair[0]), trees[source][1]):
            result.append((row.doc_id, key[2], trees[source][0], root, _digest(own + up)))
    return result


def _compare(documents, folder):
    found = document_proofs(documents, folder)
    rows = [tuple(r) for r in found.select("doc_id", "leaf", "subroot", "root", "proof_sha256").collect()]
    key = lambda row: tuple(map(str, row))
    assert sorted(rows, key=key) == sorted(_expected(documents.collect()), key=key)
    assert found.filter("not verified or folded_root <> root").count() == 0


def test_equals_a_tree_built_by_hand(spark, documents, scratch):
    """Sources of 1, 16, 17 and 300 documents, one without a name and one with an empty name, nulls and repeated rows."""
    sizes = {"a": 1, "b": 16, "ä": 17, "big": 300, None: 3, "": 2}
    rows = [(i * 7 % 400, f"Text {i}" if i % 9 else None, source) for source, size in sizes.items() for i in range(size)]
    rows += [(None, "No id", "b"), (1, "", "b"), (3, "Twice", "b"), (3, "Twice", "b")]
    _compare(documents(rows), scratch)


def test_trees_higher_than_a_block(spark, documents, scratch):
    """With blocks of one level there are several steps up and down, for sources as for their groups."""
    table = documents([(i, f"Text {i}", "big" if i < 290 else f"s{i}") for i in range(330)])
    leaf = manifest.row_digest("doc_id", "source", "lang", "n_chars", "text")
    stored = manifest.build_manifest(table, leaf, leaf, "doc_id", "source", scratch, block_levels=1)
    assert (len(stored.levels), len(stored.groups)) == (4, 3)
    rows = manifest.prove_rows(stored).collect()
    found = [(r.doc_id, r.leaf, r.subroot, r.root, _digest(*r.siblings)) for r in rows if r.verified]
    assert sorted(found) == sorted(_expected(table.collect()))


def test_finds_changed_copies(spark, documents, scratch):
    table = documents([(i, None if i == 4 else f"Text {i}", "web" if i % 3 else "books") for i in range(40)])
    received = F.when(F.col("doc_id") % 4 == 0, F.upper("text")).otherwise(F.col("text"))
    found = {r.doc_id: r for r in document_proofs(table, scratch, received).collect()}
    assert [i for i, r in found.items() if not r.verified] and len(found) == 40
    assert {i for i, r in found.items() if not r.verified} == {i for i in range(0, 40, 4)} - {4}
    assert len({r.root for r in found.values()}) == 1


def test_empty_table_and_extra_columns(spark, documents, scratch):
    extra = documents([]).withColumns({"digest": F.lit(1), "position": F.lit(1), "tree": F.lit(1)})
    assert document_proofs(extra, scratch).collect() == []
