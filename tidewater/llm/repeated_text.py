"""Removal of long passages that occur earlier in the corpus, byte for byte.

A run-length index makes repetitive text cheap: where all occurrences of a string have the same
neighbours, one sampled occurrence answers for the whole run, and only ends of runs need a closer
look. Here the index is spread over the cluster by anchors. Every string of ``length`` bytes
contains an anchor chosen by its content alone, so equal strings meet under equal anchors.
Occurrences of an anchor with the same surroundings form a run. All but the first of a run are
repeats as they stand. Only the firsts of anchors with several runs, which lie at the ends of
copied passages, are read again, and their strings matched.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import read_table, spread
from .bytescan import Powers, mix, prefix_sums, small_batches, span_hashes, text_blocks


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Minimum or maximum of every ``width`` neighbouring values, from running ones in blocks."""
    n = len(values) - width + 1
    padded = np.concatenate([values, np.repeat(values[-1:], -len(values) % width)]).reshape(-1, width)
    after = pick.accumulate(padded, axis=1).ravel()
    before = pick.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(before[:n], after[width - 1:width - 1 + n])


def anchors(data: np.ndarray, edges: np.ndarray, length: int, size: int, powers: Powers):
    """(positions, hashes, prefix sums) of the anchors of a block: the substrings of ``size``
    bytes with the smallest hash in some string of ``length`` bytes inside one text."""
    sums = prefix_sums(data, powers)
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), sums
    hashes = mix((sums[size:] - sums[:-size]) * powers.down[:len(data) - size + 1])
    width = length - size + 1
    least = sliding(hashes, width, np.minimum)
    for end in edges[1:]:  # strings that cross into the next text choose nothing
        least[max(0, end - length + 1):end] = 0
    reach = np.zeros(width - 1, np.uint64)
    chosen = sliding(np.concatenate([reach, least, reach]), width, np.maximum) == hashes
    at = np.flatnonzero(chosen)
    return at, hashes[at], sums


def anchor_rows(docs: DataFrame, length: int, size: int) -> DataFrame:
    """(anchor, around, id, pos): every anchor, and a hash of all strings of ``length`` bytes that
    contain it."""
    def scan(batches):
        powers = Powers()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, edges in text_blocks(batch.column(1)):
                at, hashes, sums = anchors(data, edges, length, size, powers)
                row = np.searchsorted(edges, at, side="right") - 1
                left = np.minimum(at - edges[row], length - size)
                around = span_hashes(sums, at - left, np.minimum(at + length, edges[row + 1]), powers)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(mix(around + left.astype(np.uint64)).view(np.int64)),
                     pa.array(ids[first + row]), pa.array((at - edges[row]).astype(np.int32))],
                    names=["anchor", "around", "id", "pos"])

    return spread(docs).mapInArrow(scan, "anchor long, around long, id long, pos int")


def split_runs(rows: DataFrame, key: str, around: str, place: str) -> DataFrame:
    """Rows that need a decision, with ``repeat``. Rows with equal ``key`` and ``around`` form a run, of
    which all but the earliest (by id and ``place``) are repeats. The earliest ones stay where their
    key has several runs."""
    return rows.repartition(key).selectExpr(
        "*", f"rank() OVER (PARTITION BY {key}, {around} ORDER BY id, {place}) > 1 AS repeat",
        f"min({around}) OVER (PARTITION BY {key}) < max({around}) OVER (PARTITION BY {key}) AS several"
    ).where("repeat OR several").drop("several")


def match_strings(places: DataFrame, docs: DataFrame, length: int, size: int) -> DataFrame:
    """(id, lo, hi) of the repeated strings that contain one of the given anchors (id, pos).

    The strings around an anchor are cut into three blocks of neighbouring starts. The bytes that all
    strings of a block share are its core. Blocks whose core is found nowhere else are done, and equal
    blocks are repeats as a whole. Only strings of the others are compared one by one. Rows stay
    narrow and may spill, so a passage can be in any number of documents."""
    step = -(-(length - size + 1) // 3)
    reach, before = step - 1, 3 * step - 1
    core = length - reach
    stage = stager(docs.sparkSession, "repeated-strings")

    def cut(batches):
        for batch in small_batches(batches):
            ids, at, passages = [], [], []
            for i, text, pos in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode()
                ids += [i] * len(pos)
                at += pos
                passages += [data[max(0, p - before):p + length] for p in pos]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(at, pa.int32()), pa.array(passages, pa.binary())],
                names=["id", "pos", "passage"])

    texts = docs.join(places.groupBy("id").agg(F.collect_list("pos").alias("pos")), "id").select("id", "text", "pos")
    blocks = (texts.mapInArrow(cut, "id long, pos int, passage binary")
              .selectExpr("*", f"explode(array(0, {step}, {2 * step})) AS back").where("back <= pos")
              .selectExpr("id", "pos - back AS at", f"least(pos - back, {reach}) AS left", "passage",
                          f"least(pos, {before}) - back AS skip")  # bytes of the passage before the core
              .where(f"octet_length(passage) >= skip + {core}")
              .selectExpr(f"xxhash64(substring(passage, skip + 1, {core})) AS core", "id", "at", "left",
                          f"""concat(substring(passage, skip - left + 1, left),
                                     substring(passage, skip + {core + 1}, {reach})) AS rest""")
              .where(f"octet_length(rest) >= {reach}"))
    found = stage(split_runs(blocks, "core", "struct(left, rest)", "at"))
    whole = found.where("repeat").selectExpr(
        "id", "cast(at - left AS long) AS lo", f"cast(at - left + octet_length(rest) + {core} AS long) AS hi")
    strings = (found.where("NOT repeat")
               .selectExpr("*", f"explode(sequence({reach} + left - octet_length(rest), left)) AS back")
               .selectExpr("core", f"xxhash64(back, substring(rest, left - back + 1, {reach})) AS string",
                           "id", "cast(at - back AS long) AS lo"))
    again = strings.selectExpr("id", "lo", "rank() OVER (PARTITION BY core, string ORDER BY id, lo) > 1 AS repeat")
    return whole.unionByName(again.where("repeat").selectExpr("id", "lo", f"lo + {length} AS hi"))


def repeated_passages(docs: DataFrame, length: int = 100, size: int = 50) -> DataFrame:
    """(id, lo, hi) byte ranges of documents (id, text) that cover every string of ``length`` bytes
    which also starts earlier: in a document with a smaller id, or before in the same one."""
    stage = stager(docs.sparkSession, "repeated-text")
    found = stage(split_runs(anchor_rows(docs, length, size), "anchor", "around", "pos").select("id", "pos", "repeat"))
    whole = found.where("repeat").selectExpr(
        "id", f"cast(greatest(pos - {length - size}, 0) AS long) AS lo", f"cast(pos + {length} AS long) AS hi")
    return whole.unionByName(match_strings(found.where("NOT repeat").select("id", "pos"), docs, length, size))


def remove_repeated_text(docs: DataFrame, length: int = 100, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Removes from every text each byte covered by a string of ``length`` bytes that also starts
    earlier in the corpus. Strings are judged on the input, and never cross documents.

    Returns the input's columns, the text without the removed bytes (a character cut in half goes
    whole), and ``n_bytes`` (before), ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` (of the bytes kept). Columns of these names are replaced. A null text counts as
    empty and stays null. Ids are integers, unique and not null; an empty input gives no rows."""
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*added)
    columns = docs.columns
    texts = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    spans = (repeated_passages(texts, length).groupBy(F.col("id").alias("_span_id"))
             .agg(F.collect_list("lo").alias("_lo"), F.collect_list("hi").alias("_hi")))

    def clean(batches):
        for batch in small_batches(batches):
            texts, out = batch.column(text_column), {name: [] for name in (text_column, *added)}
            for text, lo, hi in zip(texts.to_pylist(), batch.column("_lo").to_pylist(), batch.column("_hi").to_pylist()):
                data = (text or "").encode()
                kept, end, removed, runs = [], 0, 0, 0
                for a, b in sorted(zip(lo or (), hi or ())):
                    if a > end or not runs:
                        kept.append(data[end:a])
                        runs += 1
                        removed -= a
                        removed += min(b, len(data))
                    elif b > end:
                        removed += min(b, len(data)) - end
                    end = max(end, min(b, len(data)))
                kept = b"".join([*kept, data[end:]])
                out[text_column].append(text if text is None or not runs else kept.decode(errors="ignore"))
                for name, value in zip(added, (len(data), removed, runs, hashlib.sha256(kept).hexdigest())):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[c], texts.type) if c == text_column else batch.column(c) for c in columns]
                + [pa.array(out[c], pa.string() if c == "kept_sha256" else pa.int64()) for c in added],
                names=[*columns, *added])

    schema = docs.withColumns({c: F.lit("") if c == "kept_sha256" else F.lit(0).cast("long") for c in added}).schema
    joined = docs.join(spans, F.col(id_column) == F.col("_span_id"), "left").select(*columns, "_lo", "_hi")
    return joined.mapInArrow(clean, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 100 bytes that occur earlier leaves of all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).drop("text")
