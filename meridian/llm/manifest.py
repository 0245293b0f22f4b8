"""A Merkle manifest of a dataset, kept as a persistent tree.

Rows are the leaves. Every two neighbouring nodes are hashed into one until a single root is left; a
node without a neighbour is hashed alone. Each group of rows (for example one language) has a tree of
its own, and the trees' roots are the leaves of the top tree.

A changed row does not build a second tree. Its version copies only the nodes between that row and the
root and shares all others. Trees are cut into aligned blocks of ``2 ** BLOCK_LEVELS`` nodes: a block
is one row that one task can hold, its root is a node of the next layer of blocks, and so on to the
top. On the way down every block learns the neighbours of its own root, so each version goes on to the
root from within its block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meridian.llm.shared import stored

#: Levels of a tree inside one block, which holds up to ``2 ** BLOCK_LEVELS`` nodes.
BLOCK_LEVELS = 10
PROOF = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: for each value its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def node_hash(*nodes: str) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels_of_block(nodes: list[str], total: int, height: int) -> list[list[str]]:
    """Levels of a block, from its nodes to its root, in a layer where the tree has ``total`` nodes."""
    levels = [nodes]
    for _ in range(min(height, (total - 1).bit_length())):
        below = levels[-1]
        levels.append([node_hash(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def neighbours(levels: list[list[str]], place: int) -> Iterator[dict[str, str]]:
    """For each level below the block's root, what stands before and after the node on the way up."""
    for level in levels[:-1]:
        first = place - place % 2
        yield {"before": "".join(level[first:place]), "after": "".join(level[place + 1 : first + 2])}
        place //= 2


def copied_path(leaf: str, proof: Iterable[Mapping[str, str]]) -> list[str]:
    """The nodes above ``leaf`` that a version with this leaf holds on its own, the root last."""
    nodes = [leaf]
    for step in proof:
        nodes.append(node_hash(step["before"], nodes[-1], step["after"]))
    return nodes[1:]


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):  # a row is a whole block
            yield from batch.slice(i, 1).to_pylist()


def _block_roots(height: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _rows(batches):
            root = levels_of_block([m["node"] for m in block["members"]], block["total"], height)[-1]
            yield pa.RecordBatch.from_pydict(
                {"tree": pa.array([block["tree"]], pa.string()), "place": [block["block"]], "total": [-(-block["total"] // 2**height)], "node": root}
            )

    return run


def _opened_blocks(height: int):
    text, texts = pa.string(), pa.list_(pa.string())
    step = pa.struct([("before", text), ("after", text)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.schema.field("members").type.value_type.field("key").type
            fields = pa.schema(
                [
                    ("tree", text), ("key", key), ("node", text), ("proof", pa.list_(step)), ("copied", texts),
                    ("version_root", text), ("subroot", text), ("root", text),
                ]
            )
            for block in _rows([batch]):
                levels = levels_of_block([m["node"] for m in block["members"]], block["total"], height)
                rows = []
                for i, member in enumerate(block["members"]):
                    proof = [*neighbours(levels, i), *block["proof"]]
                    leaf = member["changed"] or member["node"]
                    path = copied_path(leaf, proof)
                    rows.append(
                        {
                            "tree": block["tree"], "key": member["key"], "node": member["node"], "proof": proof,
                            "copied": path if member["changed"] else [], "version_root": path[-1] if path else leaf,
                            "subroot": block["subroot"], "root": block["root"],
                        }
                    )
                yield pa.RecordBatch.from_pylist(rows, fields)

    return run


def _placed(rows: DataFrame) -> DataFrame:
    """Rows of ``tree``, ``key``, ``node`` with their ``place`` in the tree and the tree's ``total``.

    Places come from sorted ranges: each range numbers its rows from the count of all rows before it.
    """
    ranges = stored(rows.repartitionByRange("tree", "key", "node").withColumn("range", F.spark_partition_id()), "leaves")
    by_range = Window.partitionBy("tree").orderBy("range")
    earlier = F.coalesce(F.sum("rows").over(by_range.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.groupBy("tree", "range").agg(F.count("*").alias("rows")).select(
        F.col("tree").alias("start_tree"), F.col("range").alias("start_range"), earlier.alias("start"), F.sum("rows").over(Window.partitionBy("tree")).alias("total")
    )
    same = F.col("tree").eqNullSafe(F.col("start_tree")) & (F.col("range") == F.col("start_range"))
    number = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "node"))
    return ranges.withColumn("number", number).join(starts, same).withColumn("place", F.col("start") + F.col("number") - 1)


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """One row per aligned block, its nodes in order."""
    member = F.struct("place", "key", "node", "changed")
    return stored(
        nodes.groupBy("tree", "total", F.shiftright("place", height).alias("block")).agg(F.array_sort(F.collect_list(member)).alias("members")), "blocks"
    )


def _layers(rows: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every layer, the leaves' first, and the root of each tree."""
    layers = [_blocks(_placed(rows), height)]
    widest = layers[0].agg(F.max("total")).first()[0] or 0
    while True:
        roots = layers[-1].mapInArrow(_block_roots(height), "tree string, place long, total long, node string")
        if widest <= 2**height:
            return layers, roots
        layers.append(_blocks(roots.withColumns({"key": F.col("place"), "changed": F.lit(None).cast("string")}), height))
        widest = -(-widest // 2**height)


def _opened(layers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """All leaves of the trees with the way to the root; ``above`` holds what stands over each tree."""
    for blocks in reversed(layers):
        kind = blocks.schema["members"].dataType.elementType["key"].dataType.simpleString()
        opened = f"tree string, key {kind}, node string, proof {PROOF}, copied array<string>, version_root string, subroot string, root string"
        b, a = blocks.alias("b"), above.alias("a")
        held = b.join(a, F.col("b.tree").eqNullSafe(F.col("a.tree")) & (F.col("block") == F.col("a.key"))).select(
            "b.tree", "total", "members", "proof", "subroot", "root"
        )
        above = held.mapInArrow(_opened_blocks(height), opened)
    return above


def manifest_versions(
    rows: DataFrame, key: str, group: str, columns: Sequence[str], changes: Mapping[str, Column] | None = None, height: int = BLOCK_LEVELS
) -> DataFrame:
    """The manifest of ``rows`` and the version that each changed row makes.

    A row's leaf digests ``columns`` (see :func:`row_digest`). Rows of the same ``group`` form a tree in
    ascending order of ``key``; the groups' roots, in ascending order too, form the top tree. Nulls come
    first. ``changes`` gives new values for some columns; a row whose digest they alter makes a version.

    Returns one row for each of ``rows``:

    - ``key`` under its own name, ``leaf``, and the roots of its group and of all (``subroot``, ``root``);
    - ``proof``: for each step to the root, the nodes hashed before and after its own;
    - ``copied``: the nodes above the row that its version does not share, empty for unchanged rows;
    - ``version_root``: the root that follows from the row's present digest and ``proof``.

    A null group is a group of its own. Repeated rows are leaves of their own; rows that share a key are
    ordered by their digest. An empty table gives an empty result. Other columns are ignored.
    """
    leaf = row_digest([F.col(c) for c in columns])
    changed = row_digest([(changes or {}).get(c, F.col(c)) for c in columns])
    leaves = rows.select(F.col(group).cast("string").alias("tree"), F.col(key).alias("key"), leaf.alias("node"), changed.alias("changed"))
    layers, subroots = _layers(leaves.withColumn("changed", F.when(F.col("changed") != F.col("node"), F.col("changed"))), height)
    nothing = F.lit(None).cast("string")
    top, roots = _layers(stored(subroots.select(nothing.alias("tree"), F.col("tree").alias("key"), "node", nothing.alias("changed")), "subroots"), height)
    start = roots.select("tree", F.lit(0).alias("key"), F.array().cast(PROOF).alias("proof"), nothing.alias("subroot"), F.col("node").alias("root"))
    over_trees = _opened(top, start, height).select(F.col("key").alias("tree"), F.lit(0).alias("key"), "proof", F.col("node").alias("subroot"), "root")
    return _opened(layers, over_trees, height).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "proof", "copied", "version_root"
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all neighbours on the way to the root, lowest first and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
