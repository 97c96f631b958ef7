"""I-Match fingerprints of documents with randomised lexicons.

Terms that most documents hold say little, and terms that few hold are often typing errors, so
only terms within a band of inverse document frequency count. A fingerprint hashes the sorted
distinct terms of a document that lie in each of several random subsets of that lexicon. An edit
changes only the subsets it touches. Subsets come in several densities: those that keep about one
term of a document tell most about it, whether it is a short or a long one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, spread

TERM_IDS = 1 << 18  # terms are counted under hashed ids, so the lexicon has a fixed size
SUBSETS = 32  # per density
DENSITIES = ((20, 6), (26, 8), (34, 10), (44, 12))  # hash bits that choose a term's subset: of 2**6 and so on
IDS_PER_RUN = 2048

TERMS = r"array_distinct(transform(split(lower({text}), '[^\\p{{L}}\\p{{N}}]+'), t -> xxhash64(t)))"


def frequency_band(docs: DataFrame, text_column: str, least: float, most: float) -> DataFrame:
    """One row with the lexicon as a bitmap over term ids: those in more than ``least`` and at
    most ``most`` of all documents."""
    terms = docs.selectExpr(f"explode({TERMS.format(text=f'`{text_column}`')}) AS hash").selectExpr(
        f"cast(hash & {TERM_IDS - 1} AS int) AS term")
    share = f"n / (SELECT greatest(count(*), 1) FROM {{docs}})"
    return docs.sparkSession.sql(f"""
        WITH band AS (SELECT term FROM (SELECT term, count(*) AS n FROM {{terms}} GROUP BY term)
                      WHERE {share} > {least} AND {share} <= {most}),
             words AS (SELECT term div 64 AS i, bit_or(shiftleft(1L, term % 64)) AS bits FROM band GROUP BY 1
                       UNION ALL SELECT id AS i, 0L AS bits FROM range({TERM_IDS // 64}))
        SELECT transform(sort_array(collect_list(struct(i, bits))), w -> w.bits) AS lexicon
        FROM (SELECT i, bit_or(bits) AS bits FROM words GROUP BY i)""",
        docs=docs.select(F.lit(1)), terms=terms)


def subset_hashes(text: str) -> str:
    """SQL for a text's hashes, one int per subset, 0 where the subset holds none of its terms.
    A text without a term of the band uses all its terms. Needs a column ``lexicon``."""
    kept = (f"transform(array({TERMS.format(text=text)}), terms -> transform(array(filter(terms, h -> "
            f"shiftrightunsigned(lexicon[cast((h & {TERM_IDS - 1}) div 64 AS int)], cast(h & 63 AS int)) & 1 = 1)), "
            "band -> sort_array(if(size(band) > 0, band, terms)))[0])[0]")
    # The terms of any subset of a density are picked first, then dealt to the subsets.
    hashes = ", ".join(
        f"transform(array(filter(terms, h -> shiftrightunsigned(h, {first}) & {(1 << bits) - 1} < {SUBSETS})), "
        f"some -> transform(sequence(0, {SUBSETS - 1}), i -> transform(array(filter(some, h -> "
        f"shiftrightunsigned(h, {first}) & {(1 << bits) - 1} = i)), s -> if(size(s) = 0, 0, hash(s)))[0]))[0]"
        for first, bits in DENSITIES)
    return f"transform(array({kept}), terms -> concat({hashes}))[0]"


def likeness(a: str, b: str) -> str:
    """SQL for the likeness (0 to 1) of two hash arrays: the share of equal hashes among the
    subsets that are not empty in both, at the lowest density where enough of them are left."""
    shares = []
    for k in reversed(range(len(DENSITIES))):
        part = f"{k * SUBSETS + 1}, {SUBSETS}"
        same = (f"filter(zip_with(slice({a}, {part}), slice({b}, {part}), "
                "(x, y) -> if(x = 0 AND y = 0, null, x = y)), p -> p IS NOT NULL)")
        least = SUBSETS // 4 if k else 1
        shares.append(f"transform(array({same}), p -> if(size(p) >= {least}, "
                      "size(filter(p, x -> x)) / size(p), null))[0]")
    return f"if({a} = {b}, 1D, coalesce({', '.join(shares)}, 0D))"


def in_runs(docs: DataFrame) -> DataFrame:
    """Cuts documents into runs of ids of fixed width. Each run also gets, marked ``extra``, the
    first document of the following run, and the last run that of the first, so that the next
    document can be found within a run."""
    run = F.expr(f"floor(id / {IDS_PER_RUN})")
    heads = docs.groupBy(run.alias("run")).agg(F.min("id").alias("head"))
    heads = heads.withColumn("last", F.expr("max(run) OVER ()")).selectExpr(
        "lag(run, 1, last) OVER (ORDER BY run) AS run", "head")
    extra = docs.join(heads, F.col("id") == F.col("head")).withColumn("extra", F.lit(1)).drop("head")
    return docs.withColumn("run", run).withColumn("extra", F.lit(0)).unionByName(extra)


def fingerprint_documents(docs: DataFrame, least: float = 0.002, most: float = 0.01,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints all documents and tests how well the fingerprints stand an edit.

    The edited text of a document has its last quarter replaced by the beginning of the next
    document, by ascending id. Returns the id, ``n_chars``, ``edited_sha256``, ``fingerprint``
    and ``edited_fingerprint`` (hex, equal for equal texts), ``near_edited`` (likeness to the
    edited text) and ``near_next`` (to the next document's text).

    A null text counts as empty; two texts without any term have equal fingerprints. Ids are
    integers, unique and not null. Other columns are not read; an empty input gives no rows."""
    texts = spread(docs.selectExpr(f"`{id_column}` AS id", f"coalesce(`{text_column}`, '') AS text"))
    lexicon = frequency_band(texts, "text", least, most)

    def hashed(rows, text, name):
        return (rows.withColumn("lexicon", lexicon.scalar())
                .withColumn(name, F.expr(subset_hashes(text))).drop("lexicon"))

    rows = hashed(in_runs(texts), "text", "hashes")
    following = "lead({0}) OVER (PARTITION BY run ORDER BY extra, id) AS next_{0}"
    rows = rows.selectExpr("*", following.format("text"), following.format("hashes")).where("extra = 0")
    rows = rows.selectExpr("*", "char_length(text) AS n").selectExpr(
        "id", "cast(n AS long) AS n_chars", "hashes", "next_hashes",
        "concat(left(text, n - cast(n div 4 AS int)), left(next_text, cast(n div 4 AS int))) AS edited")
    rows = hashed(rows, "edited", "edited_hashes")
    as_text = "array_join(transform({}, h -> lpad(hex(h & 16777215), 6, '0')), '')"
    return rows.selectExpr(
        f"id AS `{id_column}`", "n_chars", "sha2(edited, 256) AS edited_sha256",
        f"{as_text.format('hashes')} AS fingerprint", f"{as_text.format('edited_hashes')} AS edited_fingerprint",
        f"{likeness('hashes', 'edited_hashes')} AS near_edited", f"{likeness('hashes', 'next_hashes')} AS near_next")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, for near-duplicate lookup across corpora."""
    return fingerprint_documents(read_table(spark, tables_dir, "documents"))
