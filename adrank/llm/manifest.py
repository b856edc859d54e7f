"""Merkle manifest of a table: one digest for all rows, and a proof for each that needs no other row.

Rows are leaves of a binary hash tree per language; the trees' roots, ordered by language, are the
leaves of a last tree. Trees are built in aligned blocks of 4096 nodes, so a block is a whole subtree:
its root goes on to the next round, and the number of rounds grows with the logarithm of the rows.

A changed row gets a version of its own of the tree. The version copies the nodes between the leaf and
the root and shares all others, so it costs one new node a level. Inside a block it grows on the block's
nodes. Above the block it goes on from the shared nodes beside the block's way to the root, which the
later rounds hand down: versions are finished where their rows lie, and no task sees all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adrank.llm.batches import record, stored
from adrank.operators.ranks import position_within

BLOCK_LEVELS = 12  # a block has up to 2**12 nodes of its lowest level
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a row's fields, each as its UTF-8 length, a colon and its value, or ``-`` for null.

    ``changed`` replaces fields by other columns.
    """
    texts = [changed.get(c, F.col(c)).cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class HashTree:
    """A binary hash tree whose nodes never change: a new leaf makes a version that shares the other nodes.

    A node is its digest and its children. A node without a neighbour is hashed alone.
    """

    def __init__(self, leaves: list[str], levels: int):
        self.levels = levels
        nodes: list[tuple] = [(leaf, None, None) for leaf in leaves]
        for _ in range(levels):
            pairs = [(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
            nodes = [self.joined(*pair) for pair in pairs]
        self.root, = nodes

    @staticmethod
    def joined(left: tuple, right: tuple | None) -> tuple:
        return digest(left[0], right[0] if right else ""), left, right

    def way(self, at: int) -> list[tuple]:
        """The nodes from the root down to leaf ``at``, without the leaf: (node, does the way go right?)."""
        out, node = [], self.root
        for level in reversed(range(self.levels)):
            right = bool(at >> level & 1)
            out.append((node, right))
            node = node[2 if right else 1]
        return out

    def with_leaf(self, at: int, leaf: str) -> tuple:
        """The root of the version that has ``leaf`` at place ``at``; only that leaf's ancestors are copied."""
        node: tuple = (leaf, None, None)
        for (_, left, right), went_right in reversed(self.way(at)):
            node = self.joined(left, node) if went_right else self.joined(node, right)
        return node

    def beside(self, at: int) -> str:
        """The shared nodes beside leaf ``at``'s way up, lowest first: ``L`` or ``R`` and the digest, ``-`` where none is."""
        signs = []
        for (_, left, right), went_right in reversed(self.way(at)):
            signs.append("L" + left[0] if went_right else "R" + right[0] if right else "-")
        return "".join(signs)


def steps(beside: str) -> Iterator[tuple[str, str]]:
    at = 0
    while at < len(beside):
        size = 1 if beside[at] == "-" else 65
        yield beside[at], beside[at + 1:at + size]
        at += size


def continued(node: str, beside: str) -> str:
    """The root of the version that has ``node`` below the shared nodes ``beside`` its way."""
    for side, other in steps(beside):
        node = digest(other, node) if side == "L" else digest(node, other)
    return node


def levels_of(n: int) -> int:
    return (n - 1).bit_length()


BLOCK = ["_tree", "_block"]


def numbered(nodes: DataFrame, order: Column) -> DataFrame:
    """``nodes`` with their place (``_at``, from 0) in their ``_tree`` and its size, and their block."""
    placed = position_within(nodes.withColumn("_order", order), ["_tree"], "_order", "_at").drop("_order")
    return placed.withColumnRenamed("_at_n", "_size").withColumn("_at", F.col("_at") - 1).withColumn("_block", in_block("_at"))


def in_block(at: str) -> Column:
    return F.shiftright(at, BLOCK_LEVELS)


def block_roots(nodes: DataFrame) -> DataFrame:
    """One node a block: the next round's (_tree, _at, _size, _block, node)."""

    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        size = rows["_size"][0].as_py()
        tree = HashTree(rows["node"].to_pylist(), min(BLOCK_LEVELS, levels_of(size)))
        return pa.Table.from_batches([record({"_tree": rows["_tree"][:1].combine_chunks(), "_at": rows["_block"][:1].combine_chunks(),
                                              "_size": pa.array([-(-size // 2**BLOCK_LEVELS)], pa.int64()), "node": [tree.root[0]]})])

    up = nodes.select(*BLOCK, "_at", "_size", "node").groupBy(*BLOCK).applyInArrow(root, "_tree string, _at bigint, _size bigint, node string")
    return up.withColumn("_block", in_block("_at"))


def with_ways(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """(_tree, _at, root, beside) of every node; ``above`` holds root and beside of each block's root."""

    def ways(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        tree = HashTree(rows["node"].to_pylist(), min(BLOCK_LEVELS, levels_of(rows["_size"][0].as_py())))
        rest = block["beside"][0].as_py()
        return pa.table({"_tree": rows["_tree"], "_at": rows["_at"], "root": pa.array([block["root"][0].as_py()] * len(rows)),
                         "beside": pa.array([tree.beside(i) + rest for i in range(len(rows))])})

    return nodes.select(*BLOCK, "_at", "_size", "node").groupBy(*BLOCK).cogroup(above.groupBy(*BLOCK)) \
        .applyInArrow(ways, "_tree string, _at bigint, root string, beside string")


def above_blocks(nodes: DataFrame) -> DataFrame:
    """(_tree, _block, root, beside) of every block of ``nodes``: the way from the block's root to its tree's root."""
    roots = stored(block_roots(nodes), "nodes")
    if roots.where("_size > 1").limit(1).count():
        ways = with_ways(roots, above_blocks(roots))
    else:
        ways = roots.select("_tree", "_at", F.col("node").alias("root"), F.lit("").alias("beside"))
    return ways.withColumnRenamed("_at", "_block")


PROOF = ("doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def proofs(docs: DataFrame, **found: Column) -> DataFrame:
    """Manifest of ``docs`` (doc_id, source, lang, n_chars, text) and a check of each row against it.

    ``found`` names fields whose present content is another column: those rows are checked as found, with
    the nodes recorded for all others. Returns per row its leaf, its language's root, the root of all,
    the digest of its proof (the nodes beside its way up), the root that the row as found leads to, and
    whether that is the recorded one.

    Rows of a language are ordered by doc_id (null first), equal ones by their leaf; the null language
    comes first. Equal rows get leaves of their own. No rows: no result.
    """
    changed = leaf_digest(**found) if found else F.lit(None).cast("string")
    # A tree is named by its language with a sign before it, since null is a language too.
    rows = docs.select("doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("_tree"), leaf_digest().alias("node"), changed.alias("found"))
    rows = stored(rows.withColumn("_row", F.monotonically_increasing_id()), "leaves")
    leaves = stored(numbered(rows, F.struct("doc_id", "node", "_row")), "leaves")
    languages = above_blocks(leaves)
    languages = stored(languages, "ways")
    tops = languages.where("_block = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), F.col("root").alias("node"))
    tops = stored(numbered(tops, F.col("_name")), "languages")
    top = with_ways(tops, above_blocks(tops)).join(tops.select("_at", "_name"), "_at") \
        .select(F.col("_name").alias("_tree"), F.col("root").alias("top"), F.col("beside").alias("top_beside"))
    above = languages.join(top, "_tree")

    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("_at")
        at_top = {c: block[c][0].as_py() for c in ("root", "beside", "top", "top_beside")}
        rest = at_top["beside"] + at_top["top_beside"]
        leaves = rows["node"].to_pylist()
        tree = HashTree(leaves, min(BLOCK_LEVELS, levels_of(rows["_size"][0].as_py())))
        unchanged = continued(tree.root[0], rest)
        shared = "".join(other for _, other in steps(rest))
        proof, folded = [], []
        for i, (leaf, now) in enumerate(zip(leaves, rows["found"].to_pylist())):
            proof.append(digest("".join(other for _, other in steps(tree.beside(i))), shared))
            folded.append(unchanged if now is None or now == leaf else continued(tree.with_leaf(i, now)[0], rest))
        same = lambda value: pa.array([value] * len(leaves), pa.string())
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": same(at_top["root"]), "root": same(at_top["top"]),
                         "proof_sha256": pa.array(proof), "folded_root": pa.array(folded),
                         "verified": pa.array([f == at_top["top"] for f in folded])})

    return leaves.select(*BLOCK, "_at", "_size", "doc_id", "node", "found").groupBy(*BLOCK) \
        .cogroup(above.groupBy(*BLOCK)).applyInArrow(check, PROOF)
