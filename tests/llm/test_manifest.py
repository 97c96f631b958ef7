"""The Merkle manifest against a tree that is built node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest
from tidewater.llm.manifest import build_manifest, field_digest, fold


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """(root, per leaf the siblings before and after it on every level) of a list of nodes."""
    paths, leaves = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for j in run:
                for leaf in leaves[j]:
                    paths[leaf].append(("".join(nodes[run[0]:j]), "".join(nodes[j + 1:run[-1] + 1])))
        nodes, leaves = ([digest("".join(nodes[j] for j in run)) for run in runs],
                         [[leaf for j in run for leaf in leaves[j]] for run in runs])
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 7])
def test_proofs_are_those_of_the_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)  # with one level, every level is sorted anew
    monkeypatch.setattr(manifest, "BUCKET", 3 ** levels)
    sizes = {None: 2, "": 1, "a": 31, "b": 9, "é": 10, "z": 3, "zz": 1}
    rows = [(i * 7 % 101, s, None if i % 5 == 0 else f"text {i}", "old") for i, s in
            enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5000, "b", "twice", "old")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    leaves = docs.withColumn("leaf", field_digest("doc_id", "source", "text"))
    got = build_manifest(leaves).withColumn("folded", fold(F.col("leaf"), F.col("siblings"))).collect()

    def leaf(row):
        values = [None if v is None else str(v) for v in row[:3]]
        return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    groups = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in
              sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))}
    trees = [tree([leaf(r) for r in group]) for group in groups.values()]
    root, tops = tree([t[0] for t in trees])
    expected = sorted((r[0], leaf(r), subroot, root, path + top) for group, (subroot, paths), top in
                      zip(groups.values(), trees, tops) for r, path in zip(group, paths))
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.siblings]) for r in got) == expected
    assert all(r.folded == root for r in got)


def test_manifest_of_few_rows(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, leaf string")
    row = build_manifest(one).first()
    assert (row.subroot, row.root, row.siblings) == ("", "", [])
    assert build_manifest(one.limit(0)).count() == 0


def test_a_change_is_told_apart(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "'s' AS source", "string(id) AS text")
    made = build_manifest(docs.withColumn("leaf", field_digest("doc_id", "text")))
    found = made.selectExpr("*", "if(doc_id = 7, 'changed', text) AS now").withColumn("now", field_digest("doc_id", "now"))
    broken = found.where(fold(found.now, found.siblings) != found.root)
    assert [r.doc_id for r in broken.collect()] == [7]
