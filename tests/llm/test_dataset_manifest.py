"""Manifest trees and proofs against a tree built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mailyard.llm import dataset_manifest as manifest

SCHEMA = "id long, part string, leaf string, pos int, digest string, root string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves):
    """Root and, for each leaf, its siblings from the bottom up."""
    level, at, proofs = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            proof.append(level[i ^ 1] if i ^ 1 < len(level) else "")
        at = [i // 2 for i in at]
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
    return level[0], proofs


def expected(rows):
    parts = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        parts.setdefault(row[1], []).append(row)
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {name: tree([r[2] for r in parts[name]]) for name in names}
    root, tops = tree([trees[name][0] for name in names])
    return sorted(
        (str(row[:3]), trees[name][0], root, tuple(proof + top))
        for name, top in zip(names, tops)
        for row, proof in zip(parts[name], trees[name][1])
    )


@pytest.mark.parametrize("stride", [1, 8])
def test_proofs_equal_those_of_a_plain_tree(spark, monkeypatch, stride):
    monkeypatch.setattr(manifest, "STRIDE", stride)
    sizes = {"a": 300 if stride == 8 else 37, "é": 1, "Z": 2, None: 5, "": 3}
    rows = [(i * 7 % n, p, sha(f"{p}{i}"), 1, "x", "y") for p, n in sizes.items() for i in range(n)]
    rows += [(None, "a", sha("no id"), 1, "x", "y"), rows[0], rows[0]]
    found = manifest.prove(spark.createDataFrame(rows, SCHEMA), "part", "id", "leaf")
    got = found.withColumn("folded", manifest.fold("row.leaf", "proof")).collect()
    assert all(r.folded == r.root for r in got)
    assert all(r.row.digest == "x" and r.row.root == "y" for r in got)
    assert expected(rows) == sorted(
        (str(tuple(r.row)[:3]), r.subroot, r.root, tuple(s.digest for s in r.proof)) for r in got
    )


def test_a_lone_row_is_the_root_and_no_rows_have_none(spark):
    one = spark.createDataFrame([(1, None, sha("a"), 1, "", "")], SCHEMA)
    (row,) = manifest.prove(one, "part", "id", "leaf").collect()
    assert (row.subroot, row.root, row.proof) == (sha("a"), sha("a"), [])
    assert manifest.prove(one.limit(0), "part", "id", "leaf").count() == 0


def test_row_digests_tell_nulls_lengths_and_long_texts_apart(spark):
    long = "é" * 300_000
    rows = [(1, None, "ab"), (1, "", "ab"), (1, "a", "b"), (None, "-", long)]
    got = spark.createDataFrame(rows, "a int, b string, c string").select(manifest.row_digest(["a", "b", "c"]))
    assert [r[0] for r in got.collect()] == [
        sha("1:1-2:ab"), sha("1:10:2:ab"), sha("1:11:a1:b"), sha("-1:-600000:", long),
    ]


def test_a_changed_document_fails_its_proof(spark, data_dir):
    got = manifest.document_manifest(spark, f"{data_dir}/sf0.001")
    wrong = got.where(F.col("verified") == (F.crc32(F.col("doc_id").cast("string")) % 7 == 0))
    assert wrong.count() == 0
    assert got.where("verified").count() > 0
