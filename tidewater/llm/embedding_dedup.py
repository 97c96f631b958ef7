"""Near-duplicate embeddings by an exact metric range join.

On unit vectors a cosine of at least c is a distance of at most r = sqrt(2 - 2c). Pivots partition
the vectors of each label into cells, each vector at home with its nearest pivot. The triangle
inequality tells which other cells could hold a partner within r; the vector is replicated there.
Cells then join independently, so every link is found in the home cell of both its ends.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sinks.workspace import stager
from ..sources.tables import read_table, spread

CELL_VECTORS = 2048
MOST_PIVOTS = 4096


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def cells_within_reach(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(home cell of each vector, matrix of the cells it must visit, home included).

    A partner that lies nearer to pivot p than to the vector's own pivot h is beyond the plane
    midway between them, whose distance from the vector is (d(v,p)^2 - d(v,h)^2) / (2 d(p,h));
    within ``reach`` the vector visits p's cell. This is the triangle inequality applied along
    the line between the pivots, and is never looser than applying it to the distances."""
    squares = 2 - 2 * vectors @ pivots.T
    home = squares.argmin(1)
    own = squares[np.arange(len(vectors)), home][:, None]
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    visits = squares - own <= 2 * gaps * (reach + 1e-9)
    visits[np.arange(len(vectors)), home] = True
    return home, visits


def choose_pivots(vectors: DataFrame) -> dict[tuple, np.ndarray]:
    """Unit pivots per (label, length): a random vector for every ``CELL_VECTORS`` of a group, or
    fewer where that would exceed about ``MOST_PIVOTS`` in all, which bounds what the driver
    holds. Fewer pivots mean larger cells, not fewer links."""
    spacing = max(CELL_VECTORS, vectors.count() // MOST_PIVOTS)
    chosen = vectors.where(f"pmod(xxhash64(id, 1), {spacing}) = 0").select("label", "dim", "v").toPandas()
    return {key: unit(np.stack(group.v.to_numpy())) for key, group in chosen.groupby(["label", "dim"])}


def spanning_links(near: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever the matrix of near pairs connects, at most one per vector."""
    links, open_rows, open_columns = [], near.any(1), near.any(0)
    while open_rows.any():
        root = int(np.flatnonzero(open_rows)[0])
        edge = np.array([root])
        open_rows[root] = False
        while len(edge):
            reached = near[edge].any(0) & open_columns
            open_columns &= ~reached
            links += [(rows[root], c) for c in columns[reached] if c != rows[root]]
            edge = np.flatnonzero(near[:, reached].any(1) & open_rows) if reached.any() else edge[:0]
            open_rows[edge] = False
            links += [(rows[root], r) for r in rows[edge] if r != rows[root]]
    return links


def link_vectors(vectors: DataFrame, min_cosine: float = 0.98, id_column: str = "vec_id",
                 vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Links all vectors of equal label whose cosine, in double precision, is ``min_cosine`` or
    more. Returns per row: the id, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id that links reach, its own included) and ``kept`` (it is that smallest id).

    A vector that is null, empty or zero, or has null or non-finite components, links with
    nothing, nor does one without a label or one of another length. Ids are integers, unique and
    not null. Other columns are not read; an empty input gives no rows."""
    spark = vectors.sparkSession
    stage = stager(spark, "embeddings")
    reach = math.sqrt(2 - 2 * min_cosine)
    rows = vectors.selectExpr(f"`{id_column}` AS id", f"`{label_column}` AS label",
                              f"cast(`{vector_column}` AS array<double>) AS v")
    valid = ("label IS NOT NULL AND size(v) > 0 AND exists(v, x -> x != 0) AND "
             "forall(v, x -> coalesce(x < double('infinity') AND x > double('-infinity'), false))")
    # Copies of a vector link with each other and share all other links: one of them stands for all.
    copies = rows.where(valid).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    distinct = stage(copies.withColumn("dim", F.size("v")))
    pivots = choose_pivots(distinct)

    def assign(frames):
        for frame in frames:
            for key, group in frame.groupby(["label", "dim"]):
                home, visits = np.zeros(len(group), int), np.ones((len(group), 1), bool)
                if key in pivots:
                    home, visits = cells_within_reach(unit(np.stack(group.v.to_numpy())), pivots[key], reach)
                at, cell = np.nonzero(visits)
                yield group.iloc[at].assign(cell=cell, home=home[at] == cell)

    label_type = rows.schema["label"].dataType.simpleString()
    placed = stage(spread(distinct).mapInPandas(assign, f"""
        label {label_type}, v array<double>, id long, n long, dim int, cell long, home boolean"""))
    # A crowded cell is joined block by block: home vectors in rows, all its vectors in columns.
    blocks = placed.groupBy("label", "dim", "cell").agg(F.expr(f"ceil(count(*) / {CELL_VECTORS})").alias("blocks"))
    own, other = "pmod(xxhash64(id), blocks)", "sequence(0L, blocks - 1)"
    sides = placed.join(blocks, ["label", "dim", "cell"])
    sides = sides.where("home").selectExpr("*", f"{own} AS r", f"explode({other}) AS c", "true AS is_row").unionByName(
        sides.selectExpr("*", f"explode({other}) AS r", f"{own} AS c", "false AS is_row"))

    def join(frame: pd.DataFrame) -> pd.DataFrame:
        a, b = frame[frame.is_row], frame[~frame.is_row]
        if a.empty or b.empty:
            return pd.DataFrame({"id": [], "linked": [], "other": []}, dtype=np.int64)
        near = unit(np.stack(a.v.to_numpy())) @ unit(np.stack(b.v.to_numpy())).T >= min_cosine
        ids, others = a.id.to_numpy(), b.id.to_numpy()
        near &= ids[:, None] != others[None, :]
        links = spanning_links(near, ids, others)
        counts = zip(ids, near @ b.n.to_numpy(), ids)
        return pd.DataFrame([*counts, *((a, 0, b) for a, b in links)], columns=["id", "linked", "other"], dtype=np.int64)

    joined = stage(sides.select("label", "dim", "cell", "r", "c", "id", "n", "v", "is_row")
                   .groupBy("label", "dim", "cell", "r", "c")
                   .applyInPandas(join, "id long, linked long, other long"))
    counts = joined.groupBy("id").agg(F.sum("linked").alias("linked"))
    components = connected_components(joined.selectExpr("id AS a", "other AS b"))
    classes = (distinct.join(counts, "id", "left").join(components, F.col("id") == F.col("node"), "left")
               .selectExpr("label", "v", "n - 1 + coalesce(linked, 0) AS n_links", "coalesce(component, id) AS component"))
    return (rows.join(classes, ["label", "v"], "left")
            .selectExpr(f"id AS `{id_column}`", "coalesce(n_links, 0L) AS n_links",
                        "coalesce(component, id) AS component_id", "coalesce(component, id) = id AS kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their labels."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"))
