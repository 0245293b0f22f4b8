"""The manifest equals a plain Python tree, whatever the size of its blocks."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from meridian.llm.manifest import manifest_versions, proof_digest

SCHEMA = "doc_id long, lang string, text string, tree string, place string"
COLUMNS = ["doc_id", "lang", "text"]


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def root_and_proofs(nodes: list[str]) -> tuple[str, list[str]]:
    """Root of a tree and, for each node, its neighbours on the way up, joined."""
    proofs, places = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            other = place ^ 1
            proofs[i] += nodes[other] if other < len(nodes) else ""
            places[i] = place // 2
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple]) -> dict[str, tuple]:
    """By leaf: subroot, root and digest of the proof."""
    def nulls_first(value):
        return value is not None, value

    trees = {}
    for lang in sorted({r[1] for r in rows}, key=nulls_first):
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (nulls_first(r[0]), leaf(r)))
        trees[lang] = ([leaf(r) for r in own], *root_and_proofs([leaf(r) for r in own]))
    root, above = root_and_proofs([t[1] for t in trees.values()])
    return {
        (node, digest(proof + rest)): (subroot, root)
        for (nodes, subroot, proofs), rest in zip(trees.values(), above, strict=True)
        for node, proof in zip(nodes, proofs, strict=True)
    }


def rows_of(n: int) -> list[tuple]:
    langs = [None, "de", "en", "en", "en", "fr", "é"]
    return [(i * 7 % n, langs[i % 7], None if i % 11 == 0 else f"text ü {i}", "clash", "clash") for i in range(n)]


@pytest.mark.parametrize(("n", "height"), [(1, 10), (2, 1), (90, 1), (90, 2), (90, 10)])
def test_equals_a_plain_tree(spark, n, height):
    rows = rows_of(n)
    changed = F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest_versions(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", COLUMNS, {"text": changed}, height)
    found = found.withColumn("proof_sha256", proof_digest(F.col("proof"))).collect()
    assert {(r.leaf, r.proof_sha256): (r.subroot, r.root) for r in found} == plain_manifest(rows)
    assert len(found) == n
    texts = {r[0]: r for r in rows}
    for r in found:
        altered = r.doc_id % 5 == 0 and texts[r.doc_id][2] is not None
        assert bool(r.copied) == (altered and len(r.proof) > 0)
        assert (r.version_root == r.root) == (not altered)


def test_a_version_is_the_tree_of_the_changed_rows(spark):
    rows = rows_of(40)
    changes = {"text": F.when(F.col("doc_id") == 13, F.lit("new")).otherwise(F.col("text"))}
    found = manifest_versions(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", COLUMNS, changes, 2)
    version = found.filter("doc_id = 13").first()["version_root"]
    altered = [(*r[:2], "new", *r[3:]) if r[0] == 13 else r for r in rows]
    assert {root for _, root in plain_manifest(altered).values()} == {version}


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, None, None, "", ""), (None, None, None, "", ""), (1, "en", "", "", ""), (1, "en", "x" * 300_000, "", ""), (1, "en", "", "", "")]
    found = manifest_versions(spark.createDataFrame(rows, SCHEMA), "doc_id", "lang", COLUMNS).collect()
    assert len(found) == 5 and all(r.version_root == r.root and not r.copied for r in found)
    assert {r.leaf for r in found} == {leaf(r) for r in rows}
    assert manifest_versions(spark.createDataFrame([], SCHEMA), "doc_id", "lang", COLUMNS).collect() == []
