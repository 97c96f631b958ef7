"""N-gram Jaccard join of documents with signature trees.

A document is the set of its word n-grams. Its signature is a token bitmap and the set's size. A
signature tree holds signatures in its leaves and, in every inner node, the OR of the bitmaps
below and the range of their sizes. Two trees are joined by a dual traversal: a pair of nodes
bounds the overlap of any two sets below it, and is dropped where that cannot reach the
threshold. What is left is compared set by set.

The forest is spread over the cluster by minimum hashes: sets with a Jaccard similarity of s share
each of their ``CELLS`` minimum hashes with probability s, so a pair at 0.85 has no cell in common
once in 8 billion times. Cells are joined in rounds. The first rounds, over one minimum hash each,
link most copies; later ones only look at cells whose members are not yet in one group.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sinks.workspace import stager
from ..sources.tables import read_table, spread
from .bytescan import Powers, mix, prefix_sums, span_hashes, text_blocks, word_spans

CELLS = 12
ROUNDS = ((0,), (1,), tuple(range(2, CELLS)))
BITS = 2048
FANOUT = 16
TREE_ROWS = 4096
STEP = np.uint64(0xD1342543DE82EF95)


def shingle_sets(texts: pa.Array, n: int):
    """Yields (first row, list of sorted distinct n-gram hashes per text) in blocks of rows.

    Words are runs of bytes other than ASCII white space, with A-Z as a-z. A text of fewer than n
    words has one n-gram, all its words; one without words has none."""
    powers = Powers()
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    is_space = np.zeros(256, bool)
    is_space[[32, *range(9, 14)]] = True
    for first, data, edges in text_blocks(texts):
        starts, ends = word_spans(data, edges, is_space)
        words = span_hashes(prefix_sums(fold[data], powers), starts, ends, powers)
        owner = np.searchsorted(edges, starts, side="right") - 1
        count = np.bincount(owner, minlength=len(edges) - 1)
        grams = words.copy()
        for k in range(1, n):
            grams[:-k] = grams[:-k] * STEP + words[k:]
        grams = mix(grams)
        offsets = np.concatenate([[0], np.cumsum(count)])
        sets = []
        for a, b in zip(offsets, offsets[1:]):
            if 0 < b - a < n:
                whole = np.array([b - a], np.uint64)
                for i in range(a, b):
                    whole = whole * STEP + words[i:i + 1]
                sets.append(mix(whole))
            else:
                sets.append(np.unique(grams[a:max(a, b - n + 1)]))
        yield first, sets


def bitmap(grams: np.ndarray) -> bytes:
    bits = np.zeros(BITS, bool)
    bits[grams % np.uint64(BITS)] = True
    return np.packbits(bits).tobytes()


def signatures(docs: DataFrame, n: int) -> DataFrame:
    """(id, n, key, bits, cells) of all documents (id, text): the size of the set, a 128-bit hash
    of it, its bitmap and its minimum hashes."""
    def sign(batches):
        seeds = mix(np.arange(1, CELLS + 1, dtype=np.uint64))
        for batch in batches:
            rows = {"id": batch.column(0), "n": [], "key": [], "bits": [], "cells": []}
            for _, sets in shingle_sets(batch.column(1), n):
                for s in sets:
                    rows["n"].append(len(s))
                    rows["key"].append(mix(s).sum().tobytes() + mix(s ^ STEP).sum().tobytes())
                    rows["bits"].append(bitmap(s))
                    cells = ((s ^ seeds[:, None]) * STEP).min(1).view(np.int64) if len(s) else seeds[:0]
                    rows["cells"].append(cells.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array(rows["n"], pa.int64()), pa.array(rows["key"], pa.binary()),
                 pa.array(rows["bits"], pa.binary()), pa.array(rows["cells"], pa.list_(pa.int64()))],
                names=list(rows))

    return spread(docs).mapInArrow(sign, "id long, n long, key binary, bits binary, cells array<long>")


class SignatureTree:
    """Levels of nodes over signatures sorted by size, from the leaves up. ``group`` is the known
    component of everything below a node, or -1 if there are several."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray, groups: np.ndarray):
        extra = sizes - np.bitwise_count(bits).sum(1)  # tokens that share a bit with another
        self.levels = [(bits, sizes, sizes, extra, groups)]
        while len(self.levels[-1][0]) > FANOUT:
            bits, low, high, extra, groups = self.levels[-1]
            at = np.arange(0, len(bits), FANOUT)
            same = np.minimum.reduceat(groups, at) == np.maximum.reduceat(groups, at)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at),
                                np.where(same, groups[at], -1)))

    def possible(self, other: "SignatureTree", level: int, a: np.ndarray, b: np.ndarray, percent: int):
        """Which node pairs may have an unlinked pair of sets below them that reaches the threshold."""
        (bits, low, high, extra, group), (bits2, low2, high2, extra2, group2) = self.levels[level], other.levels[level]
        overlap = np.bitwise_count(bits[a] & bits2[b]).sum(1) + np.minimum(extra[a], extra2[b])
        overlap = np.minimum(overlap, np.minimum(high[a], high2[b]))
        return ((group[a] != group2[b]) | (group[a] == -1)) & (
            (100 + percent) * overlap >= percent * (low[a] + low2[b])) & (
            100 * high[a] >= percent * low2[b]) & (100 * high2[b] >= percent * low[a])

    def join(self, other: "SignatureTree", percent: int, chunk: int = 2048):
        """Yields arrays of leaf pairs that pass every bound on the way down."""
        top = min(len(self.levels), len(other.levels)) - 1
        sizes = [(len(self.levels[i][0]), len(other.levels[i][0])) for i in range(top + 1)]
        a, b = (x.ravel() for x in np.indices(sizes[top]))
        stack = [(top, a[i:i + chunk], b[i:i + chunk]) for i in range(0, len(a), chunk)]
        children = np.arange(FANOUT)
        while stack:
            level, a, b = stack.pop()
            keep = self.possible(other, level, a, b, percent)
            a, b = a[keep], b[keep]
            if level == 0:
                yield a, b
                continue
            for i in range(0, len(a), chunk // FANOUT):
                below = np.broadcast_arrays((a[i:i + chunk // FANOUT, None] * FANOUT + children)[:, :, None],
                                            (b[i:i + chunk // FANOUT, None] * FANOUT + children)[:, None, :])
                x, y = (z.ravel() for z in below)
                real = (x < sizes[level - 1][0]) & (y < sizes[level - 1][1])
                stack.append((level - 1, x[real], y[real]))


def deal_cells(members: DataFrame, every_pair: bool) -> DataFrame:
    """Members (cell, id, ...) with their task. Small cells share a task. A crowded cell is cut into
    blocks, each joined with itself or, with ``every_pair``, with all others in a task per pair."""
    sizes = members.groupBy("cell").agg(F.expr(f"ceil(count(*) / {TREE_ROWS})").alias("blocks"))
    tasks = max(1, members.count() // TREE_ROWS)
    other = "explode(sequence(0L, blocks - 1))" if every_pair else "own"
    return (members.join(sizes, "cell").withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
            .withColumn("other", F.expr(other))
            .withColumns({"x": F.expr("least(own, other)"), "y": F.expr("greatest(own, other)"),
                          "task": F.expr(f"if(blocks = 1, pmod(cell, {tasks}), cell)")}).drop("blocks", "other"))


def cell_pairs(frame: pd.DataFrame, percent: int):
    """Yields, cell by cell, the rows of two blocks (or twice one) and their possible pairs."""
    for _, cell in frame.sort_values(["cell", "n"]).groupby("cell", sort=False):
        sides = [cell[cell.own == own] for own in dict.fromkeys((cell.x.iloc[0], cell.y.iloc[0]))]
        if all(map(len, sides)):
            trees = [SignatureTree(np.frombuffer(b"".join(side.bits), np.uint64).reshape(-1, BITS // 64),
                                   side.n.to_numpy(), side.component.to_numpy()) for side in sides]
            yield sides[0], sides[-1], trees[0].join(trees[-1], percent)


def join_cells(members: DataFrame, docs: DataFrame, n: int, percent: int, every_pair: bool) -> DataFrame:
    """Links (a, b) that connect all members (cell, id, n, bits, component) of a cell which reach the
    threshold, and no more than that. A first pass over the signatures finds the members with a
    possible partner; only their sets are read."""
    stage = stager(docs.sparkSession, "ngram-cells")
    dealt = deal_cells(members, every_pair)
    place = ["cell", "id", "n", "component", "own", "x", "y", "task"]

    def find(frame: pd.DataFrame) -> pd.DataFrame:
        found = [frame.iloc[:0]]
        for left, right, pairs in cell_pairs(frame, percent):
            marks = np.zeros(len(left), bool), np.zeros(len(right), bool)
            for a, b in pairs:
                marks[0][a] = marks[1][b] = True
            found += [left[marks[0] | marks[1]]] if left is right else [left[marks[0]], right[marks[1]]]
        return pd.concat(found)[place]

    possible = stage(dealt.groupBy("task", "x", "y").applyInPandas(find, dealt.select(*place).schema))

    def read(batches):
        for batch in batches:
            sets = [s.tobytes() for _, block in shingle_sets(batch.column(1), n) for s in block]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "grams"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        links = []
        frame["bits"] = [bitmap(np.frombuffer(g, np.uint64)) for g in frame.grams]
        for left, right, pairs in cell_pairs(frame, percent):
            sets = {i: np.frombuffer(g, np.uint64) for side in (left, right) for i, g in zip(side.id, side.grams)}
            group = dict(zip(left.id, left.component)) | dict(zip(right.id, right.component))
            ids, others = left.id.to_numpy(), right.id.to_numpy()
            root = {c: c for c in group.values()}

            def top(c):
                while root[c] != c:
                    root[c] = c = root[root[c]]
                return c

            for a, b in pairs:
                for i, j in zip(ids[a].tolist(), others[b].tolist()):
                    one, two = top(group[i]), top(group[j])
                    if one != two:
                        both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                        if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                            root[one] = two
                            links.append((i, j))
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    sets = docs.join(possible.select("id").distinct(), "id", "left_semi").mapInArrow(read, "id long, grams binary")
    return possible.join(sets, "id").groupBy("task", "x", "y").applyInPandas(compare, "a long, b long")


def group_near_copies(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Groups all documents whose n-gram sets have a Jaccard similarity of ``percent`` / 100 or more,
    directly or through others.

    Returns the id, ``n_shingles`` (size of the set) and ``component_id`` (smallest id in the
    group). A null, empty or blank text has an empty set and is a group of its own. Ids are
    integers, unique and not null. Other columns are not read; an empty input gives no rows."""
    stage = stager(docs.sparkSession, "ngram-join")
    docs = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    signed = stage(signatures(docs, n))
    # Equal sets have the smallest of their ids as representative; only that is compared.
    classes = stage(signed.where("n > 0").groupBy("key").agg(F.min("id").alias("rep")))
    reps = signed.join(classes.selectExpr("rep AS id"), "id", "left_semi")
    cells = stage(reps.select("id", F.posexplode("cells").alias("i", "value")).selectExpr(
        "id", "i", "xxhash64(i, value) AS cell"))
    links, groups = None, stage(reps.selectExpr("id AS node", "id AS component").limit(0))
    for hashes in ROUNDS:
        members = cells.where(F.col("i").isin(*hashes)).join(groups, F.col("id") == F.col("node"), "left").selectExpr(
            "cell", "id", "coalesce(component, id) AS component")
        mixed = members.groupBy("cell").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = stage(members.join(mixed.where("low < high").select("cell"), "cell")
                        .join(reps.select("id", "n", "bits"), "id"))
        found = stage(join_cells(members, docs, n, percent, every_pair=hashes == ROUNDS[-1]))
        links = found if links is None else links.union(found)
        groups = stage(connected_components(links))
    return (signed.join(classes, "key", "left").join(groups, F.col("rep") == F.col("node"), "left")
            .selectExpr(f"id AS `{id_column}`", "n AS n_shingles", "coalesce(component, rep, id) AS component_id"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents, by four-word shingles at 0.85."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), n=4, percent=85)
