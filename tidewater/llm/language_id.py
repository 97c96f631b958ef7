"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed byte 1- to 3-grams. Each language is described by several
centroids, found by clustering its training texts, because a language has more than one kind of
text. A document takes the language of the nearest centroid by cosine, unless even that one is
farther away than nearly all texts of the language are that the centroids were not fitted on. Where
texts of other languages are farther away still, the limit lies halfway between the two.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import read_table, spread
from .bytescan import small_batches, text_blocks

DIMENSIONS = 4096
UNKNOWN = "und"
FOLDS = 4
BLOCK_ROWS = 256  # texts counted at once, as each takes DIMENSIONS numbers


def gram_counts(texts: pa.Array):
    """Yields (first row, counts of hashed byte 1-, 2- and 3-grams per text) in blocks of rows.
    A-Z count as a-z, and digits and ASCII punctuation as blanks, so that layout and numbers do
    not decide the language."""
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[[b for b in range(128) if not chr(b).isalpha()]] = 32
    for first, data, starts in text_blocks(texts, block_rows=BLOCK_ROWS):
        rows = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        counts = np.zeros((len(starts) - 1) * DIMENSIONS)
        codes = fold[data]
        gram = codes
        for n in range(3):
            if n:
                gram = (gram[:-1] << np.uint32(8)) | codes[n:]
            buckets = (gram + np.uint32(n << 24)) * np.uint32(0x9E3779B1) >> np.uint32(20)
            inside = rows[:len(gram)] == rows[n:]
            at = rows[:len(gram)] * DIMENSIONS + buckets
            counts += np.bincount(at[inside], minlength=len(counts))
        yield first, counts.astype(np.float32).reshape(-1, DIMENSIONS)


def normalised(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of at most ``k`` clusters, by spherical k-means from spread-out starts.
    Clusters of fewer than one text in fifty are left out: they hold oddities, such as texts partly
    in another language, and would draw that language in."""
    centroids = [vectors.mean(0)]
    nearest = vectors @ centroids[0]
    for _ in range(k - 1):
        centroids.append(vectors[nearest.argmin()])
        nearest = np.maximum(nearest, vectors @ centroids[-1])
    centroids = np.stack(centroids)
    for _ in range(rounds):
        owner = (vectors @ centroids.T).argmax(1)
        sums = np.stack([vectors[owner == i].sum(0) for i in np.unique(owner)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    sizes = np.bincount((vectors @ centroids.T).argmax(1), minlength=len(centroids))
    return centroids[sizes >= min(len(vectors) / 50, sizes.max())]


def train_centroids(docs: DataFrame, sample: int = 1000, clusters: int = 4) -> tuple[np.ndarray, pd.DataFrame]:
    """(IDF weights, table of language, centroid and floor) from ``text`` and ``lang`` of docs.

    Fits on about ``sample`` random documents of each language, or all if there are fewer. Texts
    under the floor are too far from a language to be in it. It is the cosine that all but one in a
    hundred of its texts exceed when they are held out of the fit, or, if that is lower, the middle
    between this cosine and the one that only one in a hundred texts of other languages exceeds, of
    those that would take this language if theirs were unknown."""
    docs = docs.select("lang", "text", F.xxhash64("text").alias("h"))
    sizes = docs.groupBy("lang").agg(F.approx_count_distinct("h").alias("n"))
    texts = (docs.join(F.broadcast(sizes), "lang").where(f"pmod(h, 1000000) < 1000000D * {sample} / n")
             .dropDuplicates(["lang", "h"]).select("lang", "text"))

    def count(batches):
        for batch in batches:
            for first, counts in gram_counts(batch.column(1)):
                flat = pa.array(counts.ravel())
                rows = pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * DIMENSIONS, flat)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(counts)), rows], names=["lang", "counts"])

    # Texts are counted where they lie, so that however long they are, each takes the same room.
    chosen = stager(docs.sparkSession, "languages")(texts.mapInArrow(count, "lang string, counts array<float>"))

    def matrix_of(column):
        return column.flatten().to_numpy().reshape(-1, DIMENSIONS)

    def frequencies(batches):
        total, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            total += (matrix_of(batch.column(1)) > 0).sum(0)
            n += batch.num_rows
        yield pa.RecordBatch.from_pydict({"n": [n], "total": [total.tolist()]})

    parts = chosen.mapInArrow(frequencies, "n long, total array<double>").where("n > 0").coalesce(8).toPandas()
    if parts.empty:
        return np.ones(DIMENSIONS), pd.DataFrame({"lang": [], "centroid": [], "floor": []})
    weights = np.log((1 + parts.n.sum()) / (1 + np.stack(parts.total.to_numpy()).sum(0))) + 0.1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        vectors = normalised(np.stack(group.counts.to_numpy()), weights)
        centroids = cluster(vectors, min(clusters, len(vectors)))
        fold, near = np.arange(len(vectors)) % FOLDS, (vectors @ centroids.T).max(1)
        for i in range(FOLDS if len(vectors) > 1 else 0):
            rest = vectors[fold != i]
            near[fold == i] = (vectors[fold == i] @ cluster(rest, min(clusters, len(rest))).T).max(1)
        floor = np.quantile(near, 0.01)
        return pd.DataFrame({"lang": group.lang.iloc[0], "centroid": list(centroids), "floor": floor})

    fitted = chosen.groupBy("lang").applyInPandas(fit, "lang string, centroid array<double>, floor double").toPandas()
    names, owner = np.unique(fitted.lang, return_inverse=True)
    matrix = np.stack(fitted.centroid.to_numpy()).T

    def compare(batches):
        for batch in batches:
            own = np.searchsorted(names, np.array(batch.column(0).to_pylist(), object))
            cosines = normalised(matrix_of(batch.column(1)), weights) @ matrix
            cosines[own[:, None] == owner] = -1
            yield pa.RecordBatch.from_arrays([pa.array(names[owner[cosines.argmax(1)]].tolist(), pa.string()),
                                              pa.array(cosines.max(1))], names=["lang", "near"])

    foreign = chosen.mapInArrow(compare, "lang string, near double").where("near >= 0")
    reach = dict(foreign.groupBy("lang").agg(F.expr("percentile(near, 0.99)")).collect())
    middle = (fitted.floor + fitted.lang.map(reach).astype(float)) / 2
    return weights, fitted.assign(floor=np.fmin(fitted.floor, middle))


def identify_languages(docs: DataFrame, weights: np.ndarray, centroids: pd.DataFrame,
                       text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to all documents, from whole texts.

    A text that is null or has no letter is ``und`` with score 0, and rejected. So is, with the
    language it is nearest to, a text whose cosine is under the language's floor. Input columns of
    these names are replaced; an empty input gives no rows; without any trained language all texts
    are ``und``."""
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    names = np.array([*centroids.lang.unique(), UNKNOWN])
    matrix = np.stack(centroids.centroid.to_numpy()).T if len(centroids) else np.zeros((DIMENSIONS, 0))
    owner = np.array([list(names).index(x) for x in centroids.lang], int)
    floors = np.array([*centroids.groupby("lang", sort=False).floor.first(), 0.0])

    def predict(batches):
        for batch in small_batches(batches):
            best = np.full(batch.num_rows, len(names) - 1)
            score, near = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for first, counts in gram_counts(batch.column(sent)) if len(names) > 1 else ():
                cosines = normalised(counts, weights) @ matrix
                by_name = np.stack([cosines[:, owner == i].max(1) for i in range(len(names) - 1)], 1)
                rows = slice(first, first + len(counts))
                best[rows], near[rows] = by_name.argmax(1), by_name.max(1)
                score[rows] = 1 / np.exp(20 * (by_name - by_name.max(1, keepdims=True))).sum(1)
            none = ~batch.column("_letters").to_numpy(zero_copy_only=False)
            best[none], score[none] = len(names) - 1, 0
            rejected = (best == len(names) - 1) | (near < floors[best])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(names[best].tolist(), pa.string()), pa.array(score),
                 pa.array(rejected)], names=[*kept, "lang_pred", "score", "rejected"])

    schema = docs.select(*kept).withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(True)}).schema
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    # The text goes to Python once, under its own name if it is returned.
    sent = text_column if text_column in kept else "_text"
    rows = docs.select(*kept, *[F.col(text_column).alias("_text")] * (sent == "_text"), has_letter.alias("_letters"))
    return spread(rows).mapInArrow(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents. One document in four is held out of training by its id."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", F.expr("crc32(string(doc_id)) % 4 = 2"))
    model = train_centroids(docs.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), *model).drop("text")
