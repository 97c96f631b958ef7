"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each of them.

Rows of a source are the leaves of a tree in which every three consecutive nodes have one parent.
Leaves are numbered, and a node stands on the row of its first leaf. So the siblings of a node lie
a fixed number of rows away, and ``lag`` and ``lead`` fetch them for all nodes of a level at once.
The row of a first child hashes the parent and carries it on to the next level. Seven levels share
one sort, in buckets of 3 ** 7 rows; the few rows left over then go through the same steps.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sinks.workspace import stager

LEVELS = 7
BUCKET = 3 ** LEVELS


def field_digest(*columns: str) -> Column:
    """SHA-256, in lower-case hex, of the columns' values. Each is written as its number of bytes,
    a colon and the value, and null as a dash, so no two different rows are written alike."""
    text = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to, given the siblings on its way up."""
    return F.aggregate(siblings, leaf, lambda node, at: F.sha2(F.concat(at["before"], node, at["after"]), 256))


def numbered(leaves: DataFrame, stage) -> DataFrame:
    """Adds ``i``, the place within the tree by ``position`` from 0 on, and ``n``, the tree's size.
    Rows are dealt by ranges, so that a large tree is sorted by many tasks."""
    keys = [F.col("tree").asc_nulls_first(), F.col("position").asc_nulls_first(), F.col("node")]
    row = F.monotonically_increasing_id()  # the partition's number above bit 33, then the row's
    placed = stage(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("row", row).withColumn("part", F.shiftright("row", 33)))
    counts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("held")
    counts = counts.select(F.col("tree").alias("t"), F.col("part").alias("p"), (before - F.col("first")).alias("shift"),
                           F.sum("held").over(tree).alias("n"))
    return (placed.join(counts, F.expr("tree <=> t AND part = p"))
            .withColumn("i", F.expr("row + shift")).drop("row", "part", "t", "p", "shift"))


def climb(nodes: DataFrame) -> DataFrame:
    """Hashes ``LEVELS`` levels of the trees. Adds ``siblings``, what stands before and after the
    row's node at each level, and ``top``, the node that its bucket has become."""
    nodes = nodes.withColumn("bucket", F.expr(f"i div {BUCKET}"))
    order = Window.partitionBy("tree", "bucket").orderBy("i")
    nodes = nodes.withColumn("h", F.col("node"))
    for level in range(LEVELS):
        step = 3 ** level
        near = {f"s{k}": (F.lag if k < 0 else F.lead)("h", abs(k) * step).over(order) for k in (-2, -1, 1, 2)}
        nodes = nodes.withColumns(near).withColumn("slot", F.expr(f"i div {step} % 3"))
        siblings = F.expr("""named_struct('before', concat(if(slot = 2, `s-2`, ''), if(slot > 0, `s-1`, '')),
            'after', concat(if(slot < 2, coalesce(s1, ''), ''), if(slot = 0, coalesce(s2, ''), '')))""")
        # A tree of one node is done.
        nodes = nodes.withColumn(f"at{level}", F.when(F.expr(f"i % {step} = 0 AND n > {step}"), siblings))
        parent = F.when(F.col("n") > step, F.sha2(F.concat("h", F.col(f"at{level}.after")), 256)).otherwise(F.col("h"))
        nodes = nodes.withColumn("h", F.when(F.expr(f"i % {3 * step} = 0"), parent))
    # Every leaf takes over what the first leaf of its node knows.
    known = order.rowsBetween(Window.unboundedPreceding, 0)
    found = {f"at{level}": F.last(f"at{level}", ignorenulls=True).over(known) for level in range(LEVELS)}
    nodes = nodes.withColumns(found | {"top": F.first("h").over(known)})
    path = F.filter(F.array(*found), lambda at: at.isNotNull())
    return nodes.withColumn("siblings", path).drop("slot", "h", *found, "s-2", "s-1", "s1", "s2")


def grow(leaves: DataFrame, stage, above=None) -> DataFrame:
    """Adds to rows of (tree, position, node) their tree's root as ``top`` and the ``siblings`` on the
    way to it. ``above`` may go on from the roots before they are handed down."""
    floors = [stage(climb(numbered(leaves, stage)))]
    while (floors[-1].agg(F.max("n")).first()[0] or 0) > BUCKET:
        rest = floors[-1].where(f"i % {BUCKET} = 0").selectExpr(
            "tree", "bucket AS i", f"(n + {BUCKET - 1}) div {BUCKET} AS n", "top AS node")
        floors.append(stage(climb(rest)))
    upper = above(floors.pop()) if above else floors.pop()
    while floors:
        handed = [c for c in upper.columns if c not in ("tree", "i", "n", "node", "bucket", "siblings", "position", "row")]
        higher = upper.select(F.col("tree").alias("t"), F.col("i").alias("b"), F.col("siblings").alias("more"), *handed)
        upper = (floors.pop().drop("top").join(higher, F.expr("tree <=> t AND bucket = b"))
                 .withColumn("siblings", F.concat("siblings", "more")).drop("t", "b", "more"))
    return upper


def build_manifest(leaves: DataFrame, id_column: str = "doc_id", source_column: str = "source",
                   leaf_column: str = "leaf") -> DataFrame:
    """Adds ``subroot`` (of the row's source), ``root`` (of the dataset) and ``siblings`` to all rows.

    ``leaf_column`` holds a digest of each row, such as ``field_digest`` gives. Leaves stand in the
    order of their ids within a source, and subroots in the order of the sources; nulls come first,
    and rows of equal ids in the order of their digests. ``fold`` leads from a leaf and its siblings
    to the root, so that one row can be verified without the others.

    Input columns of the added names are replaced. A null leaf counts as an empty digest. An
    empty input gives no rows. Pass narrow rows: they are written to the shared folder."""
    added = ["subroot", "root", "siblings"]
    stage = stager(leaves.sparkSession, "manifest")
    rows = leaves.select(F.col(source_column).alias("tree"), F.col(id_column).alias("position"),
                         F.coalesce(leaf_column, F.lit("")).alias("node"), F.struct("*").alias("row_"))

    def join_sources(floor: DataFrame) -> DataFrame:
        subroots = floor.where("i = 0").selectExpr("0 AS tree", "tree AS position", "top AS node")
        roots = grow(subroots, stage).selectExpr("position AS s", "top AS root", "siblings AS last")
        return (floor.withColumnRenamed("top", "subroot").join(roots, F.expr("tree <=> s"))
                .withColumn("siblings", F.concat("siblings", "last")).drop("s", "last"))

    kept = [F.col("row_").getField(c).alias(c) for c in leaves.columns if c not in added]
    return grow(rows, stage, join_sources).select(*kept, *added)
