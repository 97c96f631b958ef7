"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents its predecessor kept and returns documents with the same columns,
except the last, which returns the pieces of the packed sequences.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.language_id import identify_languages, train_centroids
from tidewater.llm.mixing import mix_sources
from tidewater.llm.ngram_join import group_near_copies
from tidewater.llm.packing import pack_documents
from tidewater.llm.repeated_text import remove_repeated_text
from tidewater.llm.tokenizer import default_vocabulary
from tidewater.sinks.workspace import stager
from tidewater.sources.tables import read_table


def column(row: str, name: str) -> Column:
    """A column that travels inside ``row``, where an operator's own columns can't clash with it."""
    return F.col(row).getField(name).alias(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents in no known language, and fills in the language where it is missing. A null
    text, or one without letters, has none. A document that is far from its language's usual texts
    stays if that language is the one it was given."""
    model = train_centroids(docs.where("lang IS NOT NULL AND text IS NOT NULL"))
    others = [c for c in docs.columns if c != "text"]
    found = identify_languages(docs.select(F.struct(*others).alias("doc"), "text"), *model)
    known = found.where("NOT rejected OR doc.lang = lang_pred")
    new = {"text": F.col("text"), "lang": F.coalesce("doc.lang", "lang_pred").alias("lang")}
    return known.select(*(new.get(c, column("doc", c)) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near copies."""
    first = group_near_copies(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds, and drops documents of nothing else. Null and
    empty texts stay as they are."""
    others = [c for c in docs.columns if c != "text"]
    cut = (remove_repeated_text(docs.select(F.struct(*others).alias("doc"), "doc_id", "text"))
           .where("n_removed = 0 OR trim(text) != ''"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    return cut.select(*(new.get(c, column("doc", c)) for c in docs.columns))


def order_by_source_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Puts documents into an order in which sources follow their target weights. A null source is
    a source of its own."""
    mixed = mix_sources(docs.select(F.struct("*").alias("doc"), "doc_id", "source",
                                    F.octet_length("text").alias("n_bytes")), size="n_bytes")
    return mixed.select(*(column("doc", c) for c in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents' token ids into training sequences, which follow the order of the rows. A
    null or empty text takes one token."""
    task = F.spark_partition_id().cast("long")
    try:  # Spark reads large files first, so written rows are in order only by file and block.
        file = F.regexp_extract(F.input_file_name(), "part-([0-9]+)[^/]*$", 1).try_cast("long")
        part = F.coalesce(F.shiftleft(file, 40) + F.input_file_block_start(), task)
        placed = docs.withColumn("_part", part)
    except AnalysisException:  # not read from one folder, but computed: partitions are in order
        placed = docs.withColumn("_part", task)
    return pack_documents(placed, default_vocabulary(), with_ids=True, part_column="_part")


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", order_by_source_weights),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage."""
    stage, docs = stager(spark, "corpus-pipeline"), read_table(spark, tables_dir, "documents")
    for _, step in STAGES:
        docs = stage(step(spark, docs, tables_dir))
    return docs
