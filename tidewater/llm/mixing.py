"""Interleaving of sources to target weights by Pfair scheduling.

Each source's documents are dealt into blocks of equal size. With weight w, its k-th block is
released at slot floor(k / w) and due at slot ceil((k + 1) / w). Running the released block with
the earliest deadline in every slot keeps each source less than one block away from its target
share at any point of the order. Weights are held as whole numbers of slots in a frame, so the
schedule repeats, and one frame of it is enough to place any block of any source.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

DOCUMENTS_PER_SHARD = 8192

# One frame of the schedule: state is the blocks run so far per source and the order of sources.
EARLIEST_DEADLINE_FIRST = """
aggregate(sequence(0L, frame - 1),
  named_struct('done', transform(sources, s -> 0L), 'run', cast(array() AS array<int>)),
  (state, slot) -> transform(
    array(array_min(transform(state.done, (k, i) -> if(
      k < sources[i].quota AND k * frame div sources[i].quota <= slot,
      named_struct('due', ceil((k + 1) * frame / sources[i].quota), 'i', i), null))).i),
    next -> named_struct('done', transform(state.done, (k, i) -> if(i = next, k + 1, k)),
                         'run', concat(state.run, array(next))))[0]).run"""


def tempered_quotas(sizes: DataFrame, power: float, resolution: int) -> DataFrame:
    """Slots per frame for each source, in proportion to its size to the given power."""
    share = F.expr(f"pow(bytes, {power}) / sum(pow(bytes, {power})) OVER ()")
    return sizes.select("source", F.greatest(F.lit(1), F.round(share * resolution)).cast("long").alias("quota"))


def frame_slots(quotas: DataFrame) -> DataFrame:
    """(source, quota, frame, slots): the slots of one frame that each source runs in."""
    frame = (quotas.agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("sources"),
                        F.sum("quota").alias("frame"))
             .where("frame > 0").withColumn("run", F.expr(EARLIEST_DEADLINE_FIRST)))
    return (frame.selectExpr("frame", "run", "posexplode(sources) AS (i, s)")
            .selectExpr("s.source", "s.quota", "frame",
                        "filter(transform(run, (r, slot) -> if(r = i, slot, null)), x -> x IS NOT NULL) AS slots"))


def mix_sources(docs: DataFrame, quotas: DataFrame | None = None, power: float = 0.5,
                block_bytes: int = 1 << 16, resolution: int = 1000, seed: int = 0,
                id_column: str = "doc_id", source_column: str = "source",
                size: str = "octet_length(text)") -> DataFrame:
    """Orders all documents so that sources follow their target weights from start to end.

    ``quotas`` (source, quota) sets the slots of each source in a frame; a
    source without a quota is an error. By default they follow the source's size to ``power``, in ``resolution`` slots.
    Within a source documents come in a seeded random order. When a source runs out, the
    others go on in their proportions; nothing is dropped or repeated.

    Returns the input's columns and ``slot``, ``block``, ``place`` (bytes of the source before
    the document), sorted by slot and place. An input column of such a name is replaced. A null
    source is a source of its own, and a null or empty text takes one byte. Rows with equal ids
    are placed one by one; an empty input gives no rows."""
    draw = F.xxhash64(F.lit(seed), F.col(id_column))
    shards = max(1, docs.count() // DOCUMENTS_PER_SHARD)
    dealt = docs.select(
        F.struct("*").alias("doc"), F.col(source_column).alias("source"), draw.alias("draw"),
        F.expr(f"greatest(coalesce({size}, 0), 1)").cast("long").alias("bytes"),
        F.pmod(F.shiftright(draw, 20), F.lit(shards)).alias("shard"))
    sums = dealt.groupBy("source", "shard").agg(F.sum("bytes").alias("bytes"))
    before = sums.selectExpr("source AS s", "shard AS d", """
        sum(bytes) OVER (PARTITION BY source ORDER BY shard ROWS UNBOUNDED PRECEDING) - bytes AS before""")
    if quotas is None:
        quotas = tempered_quotas(sums.groupBy("source").agg(F.sum("bytes").alias("bytes")), power, resolution)
    else:
        listed = quotas.where("quota > 0").selectExpr("source AS s")
        missing = sums.select("source").distinct().join(listed, F.expr("source <=> s"), "left_anti").take(5)
        if missing:
            raise ValueError(f"sources without a quota: {[r.source for r in missing]}")
    slots = frame_slots(quotas).withColumnRenamed("source", "s")
    placed = dealt.withColumn("upto", F.expr("""
        sum(bytes) OVER (PARTITION BY source, shard ORDER BY draw ROWS UNBOUNDED PRECEDING)"""))
    placed = (placed.join(before, F.expr("source <=> s AND shard = d")).drop("s", "d")
              .withColumn("place", F.expr("before + upto - bytes"))
              .withColumn("block", F.expr(f"place div {block_bytes}"))
              .join(slots, F.expr("source <=> s"))
              .withColumn("slot", F.expr("block div quota * frame + slots[cast(block % quota AS int)]")))
    added = ["slot", "block", "place"]
    kept = [F.col("doc").getField(c).alias(c) for c in docs.columns if c not in added]
    return placed.orderBy("slot", "source", "place").select(*kept, *added)


def mixed_document_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training order of all documents, with sources mixed by the square root of their size."""
    docs = read_table(spark, tables_dir, "documents")
    return mix_sources(docs.selectExpr("doc_id", "source", "octet_length(text) AS n_bytes"), size="n_bytes")
