"""A Merkle tree over a dataset: one digest for all of it, and a proof for every row.

Rows are leaves. Those of a group, ordered by key, form a tree in which each
node is the digest of up to sixteen nodes below; the groups' roots, ordered by
group, form another one above them. Three levels at a time are worked out for
blocks of 4,096 neighbours, in as many tasks as there are blocks, until every
tree has one node left. Going back down, each block learns the path from its
top to the root, and with it proves its own nodes.

To check a changed row, the digests above it are worked out anew. A parent keeps
copies of its SHA-256 state from before each of its children: the copy of the
changed child's place goes on with the new digest and the siblings right of it,
so what lies left of it is never read again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.operators.ranking import rank_globally
from railyard.sources.store import materialize

FANOUT = 16
_WIDTH = 64  # letters of a digest in hexadecimal

#: Where a block hangs: for every level above it the place in its run, and the digests of the whole run.
_PATH = "slots array<int>, runs array<string>, subroot string, root string"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 of a row: ``-`` for a null, and the length in bytes, ``:`` and the text of any other value."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """The digest over a run of nodes, with a copy of the SHA-256 state from before each of them."""

    def __init__(self, run: str) -> None:
        self.run, self.before = run.encode(), []
        state = hashlib.sha256()
        for at in range(0, len(self.run), _WIDTH):
            self.before.append(state.copy())
            state.update(self.run[at : at + _WIDTH])
        self.digest = state.hexdigest()

    def replace(self, slot: int, digest: str) -> str:
        """The digest with another node at ``slot``."""
        state = self.before[slot].copy()
        state.update(digest.encode())
        state.update(self.run[(slot + 1) * _WIDTH :])
        return state.hexdigest()


def _levels(digests: list[str], block: int, height: int) -> list[list[Parent]]:
    """The parents above a block's nodes, ``height`` levels at most.

    A later block has others beside it, so it is folded as far as blocks go;
    the first one only until one node is left, as it may be the whole tree. If
    it is not, it is full and ends at the same height.
    """
    levels = []
    while len(levels) < height and (block > 0 or len(digests) > 1):
        levels.append([Parent("".join(digests[i : i + FANOUT])) for i in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _block_top(height: int, key: tuple, nodes: pa.Table) -> pa.Table:
    """The one node that is left of a block."""
    tree, block = (value.as_py() for value in key)
    digests = nodes.sort_by("position")["digest"].to_pylist()
    levels = _levels(digests, block, height)
    return pa.table({"tree": [tree], "position": [block], "digest": [levels[-1][0].digest if levels else digests[0]]})


def _block_of_node(height: int) -> Column:
    return F.floor(F.col("position") / FANOUT**height).alias("block")


def _nodes_above(nodes: DataFrame, height: int) -> DataFrame:
    blocks = nodes.select("tree", "position", "digest").groupBy("tree", _block_of_node(height))
    return blocks.applyInArrow(lambda key, block: _block_top(height, key, block), "tree string, position bigint, digest string")


def _paths_within(height: int, key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """The path of every node of a block: its own levels, then those above the block."""
    nodes, above = nodes.sort_by("position"), above.to_pylist()[0]
    levels = _levels(nodes["digest"].to_pylist(), key[1].as_py(), height)
    slots, runs = [], []
    for i in range(len(nodes)):
        slots.append([i // FANOUT**level % FANOUT for level in range(len(levels))] + above["slots"])
        runs.append([parents[i // FANOUT ** (level + 1)].run.decode() for level, parents in enumerate(levels)] + above["runs"])
    return pa.table({
        "tree": nodes["tree"], "position": nodes["position"],
        "slots": pa.array(slots, pa.list_(pa.int32())), "runs": pa.array(runs, pa.list_(pa.string())),
        "subroot": pa.array([above["subroot"]] * len(nodes), pa.string()), "root": [above["root"]] * len(nodes),
    })


def _prove(height: int, key: tuple, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """For every leaf of a block, its siblings on the way to the root, and the root that the received leaf leads to."""
    leaves, above = leaves.sort_by("position"), above.to_pylist()[0]
    levels = _levels(leaves["digest"].to_pylist(), key[1].as_py(), height)
    parents_above = [(slot, Parent(run)) for slot, run in zip(above["slots"], above["runs"], strict=True)]
    siblings_above = [run[: slot * _WIDTH] + run[(slot + 1) * _WIDTH :] for slot, run in zip(above["slots"], above["runs"], strict=True)]
    siblings, folded = [], []
    for i, digest in enumerate(leaves["received"].to_pylist()):
        own = []
        for level, parents in enumerate(levels):
            parent, slot = parents[i // FANOUT ** (level + 1)], i // FANOUT**level % FANOUT
            digest = parent.replace(slot, digest)
            own.append((parent.run[: slot * _WIDTH] + parent.run[(slot + 1) * _WIDTH :]).decode())
        for slot, parent in parents_above:
            digest = parent.replace(slot, digest)
        siblings.append(own + siblings_above)
        folded.append(digest)
    return pa.table({
        "key": leaves["key"], "leaf": leaves["digest"], "subroot": [above["subroot"]] * len(leaves), "root": [above["root"]] * len(leaves),
        "siblings": pa.array(siblings, pa.list_(pa.string())), "folded_root": pa.array(folded, pa.string()),
    })


@dataclass(frozen=True)
class Manifest:
    """The stored nodes of a dataset's tree: ``levels[0]`` has the rows, and each further table a thousandth of the last."""

    key: str
    block_levels: int
    levels: list[DataFrame]
    groups: list[DataFrame]

    def root(self) -> DataFrame:
        """One row with the ``digest`` of the whole dataset; none for an empty one."""
        return self.groups[-1].select("digest")


def _store_levels(leaves: DataFrame, height: int, folder: str) -> list[DataFrame]:
    """Store the nodes, those above their blocks, and so on until no tree has two nodes."""
    levels = [materialize(leaves, f"{folder}/level-0")]
    while levels[-1].filter("position > 0").limit(1).count() or len(levels) == 1:
        levels.append(materialize(_nodes_above(levels[-1], height), f"{folder}/level-{len(levels)}"))
    return levels


def build_manifest(
    rows: DataFrame, digest: Column, received: Column, key: str, group: str, folder: str, block_levels: int = 3
) -> Manifest:
    """Store the tree over ``rows`` below ``folder``.

    ``digest`` is the leaf of a row and ``received`` that of the copy to check
    against it. Leaves are ordered by ``key`` within each ``group``, null first
    in both, and equal keys by digest. Groups are ordered as UTF-8. Each task works
    on blocks of ``block_levels`` levels.
    """
    # A null group has the empty name, and every other one begins with a sign, so the order stays the same.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(F.col(key).alias("key"), tree, digest.alias("digest"), received.alias("received"))
    in_order = [F.col(c).asc_nulls_first() for c in ("key", "digest", "received")]
    placed = rank_globally(leaves, in_order, within=["tree"]).withColumn("position", F.col("position") - 1)
    levels = _store_levels(placed, block_levels, f"{folder}/rows")
    tops = levels[-1].select(F.col("tree").alias("group"), "digest")
    tops = rank_globally(tops, [F.col("group")]).select(
        F.lit("").alias("tree"), (F.col("position") - 1).alias("position"), "digest", "group"
    )
    return Manifest(key, block_levels, levels, _store_levels(tops, block_levels, f"{folder}/groups"))


def _step_down(nodes: DataFrame, paths: DataFrame, height: int, work: Callable[..., pa.Table], schema: str) -> DataFrame:
    """Give each block of ``nodes`` the path of its top."""
    blocks = nodes.groupBy("tree", _block_of_node(height))
    return blocks.cogroup(paths.groupBy("tree", "position")).applyInArrow(
        lambda key, block, above: work(height, key, block, above), schema
    )


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row with its proof, and whether the received copy leads to the same root.

    Returns the key, ``leaf``, ``subroot`` (the group's), ``root``, ``siblings``
    (for every level from the leaf up, the digests of the others in its run),
    ``folded_root`` (worked out from the received copy and the siblings) and
    ``verified``, whether both roots are equal.
    """
    schema = f"tree string, position bigint, {_PATH}"
    nothing = [F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs")]
    *lower, top, height = *manifest.groups, manifest.block_levels
    paths = top.select("tree", "position", *nothing, F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(lower):
        paths = _step_down(nodes.select("tree", "position", "digest"), paths, height, _paths_within, schema)
    groups = manifest.groups[0].select("position", "group", F.col("digest").alias("top"))
    paths = paths.drop("subroot").join(groups, "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("position"), "slots", "runs", F.col("top").alias("subroot"), "root"
    )
    leaves, *upper = manifest.levels
    for nodes in reversed(upper[:-1]):
        paths = _step_down(nodes, paths, height, _paths_within, schema)
    kind = leaves.schema["key"].dataType.simpleString()
    proof = f"key {kind}, leaf string, subroot string, root string, siblings array<string>, folded_root string"
    proven = _step_down(leaves, paths, height, _prove, proof)
    return proven.withColumnRenamed("key", manifest.key).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_proofs(documents: DataFrame, folder: str, received_text: Column | None = None) -> DataFrame:
    """``prove_rows`` for documents grouped by source, with a digest of each proof.

    ``received_text`` is the text of the copy to check, by default the
    documents' own. All rows take part: null and empty values differ, repeated
    rows are leaves of their own, and columns beyond doc_id, source, lang,
    n_chars and text are not read.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    digest = row_digest(*columns, "text")
    received = digest if received_text is None else row_digest(*columns, received_text)
    proven = prove_rows(build_manifest(documents, digest, received, "doc_id", "source", folder))
    return proven.withColumn("proof_sha256", F.sha2(F.array_join("siblings", ""), 256))
