"""Best-fit packing of documents into training sequences by bin completion.

How well pieces fit together depends only on their lengths, and there are no more lengths than
tokens in a sequence. So the search runs on the histogram of lengths, whose size does not grow
with the corpus: it completes a sequence around the longest piece left, tries the undominated
fillings, bounds the waste, and starts from a best-fit solution. Its result is a short table of
patterns ("this filling, so many times"). Spark then gives every piece its rank among the
pieces of its length, and the rank tells its sequence and place.
"""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import read_table, spread
from .bytescan import small_batches
from .tokenizer import build_encoder, default_vocabulary, encode, read_vocabulary


def fillings(room: int, lengths: list[int], width: int) -> list[tuple[int, ...]]:
    """The best ``width`` undominated ways to fill ``room`` from the lengths (descending, each
    as often as listed): least waste first, then the longest pieces. One filling dominates
    another if it comes from it by swapping a piece for a longer one, so each filling is closed
    greedily with the longest piece that still fits."""
    found, budget = [], 64 * width

    def extend(left, start, taken):
        nonlocal budget
        budget -= 1
        i, branches, previous = start, 0, None
        while i < len(lengths) and branches < 3 and budget > 0 and len(taken) < 12:
            if lengths[i] <= left and lengths[i] != previous:
                previous = lengths[i]
                branches += 1
                extend(left - lengths[i], i + 1, (*taken, lengths[i]))
                if found[-1][0] == 0 and len(found) >= width:
                    return
            i += 1
        if not branches:  # close with whatever still fits, the longest first
            rest = []
            for length in lengths[start:]:
                if length <= left:
                    rest.append(length)
                    left -= length
            found.append((left, (*taken, *rest)))

    extend(room, 0, ())
    found.sort(key=lambda f: (f[0], [-x for x in f[1]]))
    return list(dict.fromkeys(f[1] for f in found))[:width]


def complete_bins(histogram: dict[int, int], capacity: int, width: int = 4,
                  steps: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Patterns (piece lengths, times used) that pack all pieces into few bins.

    Depth-first over fillings of the bin with the longest piece left, each used as often as the
    pieces allow, or once. Filling best first makes the first leaf a best-fit solution; later
    branches are cut when the waste so far already rules out a better one. The search ends at the
    lower bound or after ``steps`` fillings."""
    total = sum(length * n for length, n in histogram.items())
    bound = -(-total // capacity)
    best: list = []
    best_bins = None
    stack = [(histogram, (), 0, None, 0, 0)]  # pieces, filling to use, times; chain, bins, waste so far
    while stack and (best_bins is None or (steps > 0 and best_bins > bound)):
        left, filling, times, chain, bins, waste = stack.pop()
        if times:
            use = Counter(filling)
            left = {x: n - times * use[x] for x, n in left.items() if n > times * use[x]}
            chain, bins = (chain, filling, times), bins + times
            waste += times * (capacity - sum(filling))
        if best_bins is not None and -(-(total + waste) // capacity) >= best_bins:
            continue
        if not left:
            best_bins, best = bins, chain
            continue
        longest = max(left)
        room = capacity - longest
        pool = []
        for length in sorted((x for x in left if x <= room), reverse=True):
            n = left[length] - (length == longest)
            pool += [length] * min(n, room // length)
        branches = []
        for filling in fillings(room, pool, width):
            steps -= 1
            filling = (longest, *filling)
            most = min(left[x] // n for x, n in Counter(filling).items())
            branches += [(left, filling, times, chain, bins, waste) for times in sorted({most, 1}, reverse=True)]
        stack += reversed(branches)
    patterns = []
    while best:
        best, pattern, times = best
        patterns.append((pattern, times))
    return patterns[::-1]


def slot_table(patterns: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where pieces go by rank: the pieces of ``length`` with ranks from ``first_rank`` lie
    ``per_bin`` to a sequence, from ``first_bin`` on, at ``place`` and after."""
    rows, used, bins = [], Counter(), 0
    for pattern, times in patterns:
        place = 0
        for length, n in sorted(Counter(pattern).items(), reverse=True):
            rows.append((length, used[length], n, bins, place))
            used[length] += n * times
            place += n * length
        bins += times
    columns = ["length", "first_rank", "per_bin", "first_bin", "place"]
    return pd.DataFrame(rows, columns=columns, dtype=np.int64).sort_values(columns[:2])


def cut_documents(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int,
                  id_column: str, text_column: str, with_ids: bool,
                  part_column: str | None = None) -> DataFrame:
    """Tokenises documents and cuts those over the capacity; every piece knows its part of the input,
    its turn in the part and its rank among the part's pieces of the same length. A part is what one
    task reads, or the rows with one value of ``part_column``, which must follow each other."""
    sent = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long, "
              "part long, rank long, turn long" + ", ids array<int>" * with_ids)

    def cut(batches):
        encoder, part = build_encoder(sent.value), None
        for batch in small_batches(batches):
            rows, keep = [], []
            for i, (text, its_part) in enumerate(zip(batch.column(1), batch.column(2).to_pylist())):
                if its_part != part:
                    part, turn, seen = its_part, 0, np.zeros(capacity + 1, np.int64)
                ids = np.array([*encode(encoder, text.as_py() or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((i, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), part, seen[b - a], turn))
                    turn += 1
                    seen[b - a] += 1
                    if with_ids:
                        keep.append(ids[a:b].astype(np.int32))
            if not rows:
                continue
            owner, piece, *others = map(np.array, zip(*rows))
            arrays = [batch.column(0).take(pa.array(owner)), pa.array(piece, pa.int32()),
                      *(pa.array(x, pa.int64()) for x in others)]
            names = [id_column, "piece", "start", "length", "ids_crc32", "part", "rank", "turn"]
            if with_ids:
                arrays.append(pa.array(keep, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    columns = [F.col(f"`{id_column}`"), F.col(f"`{text_column}`")]
    if part_column is None:
        return spread(docs.select(*columns)).select("*", F.spark_partition_id().cast("long")).mapInArrow(cut, schema)
    return docs.select(*columns, F.col(f"`{part_column}`").cast("long")).mapInArrow(cut, schema)


def number_in_order(heads: DataFrame) -> DataFrame:
    """(sequence_id, number): sequences numbered by the part and turn of their first pieces."""
    before = heads.groupBy("part").agg(F.count("*").alias("n")).selectExpr(
        "part", "sum(n) OVER (ORDER BY part ROWS UNBOUNDED PRECEDING) - n AS before")
    turns = heads.selectExpr("sequence_id", "part", "row_number() OVER (PARTITION BY part ORDER BY turn) - 1 AS nth")
    return turns.join(before, "part").selectExpr("sequence_id", "before + nth AS number")


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text",
                   with_ids: bool = False, part_column: str | None = None) -> DataFrame:
    """Packs all documents into few sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Only documents over the capacity are cut, into full pieces after a first one that may be
    shorter. Returns per piece: the id, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset``, and with ``with_ids`` the ids. Each sequence is filled from
    offset 0 without gaps. Rows with equal ids are packed one by one; other columns are not read; an
    empty input gives no rows.

    With ``part_column`` sequences follow the order of the documents. It numbers the parts of the
    input, such as its files; a task must read the rows of a part one after the other and in order.
    Pieces of equal length are then used in order, and sequences are numbered by the place of their
    longest piece."""
    stage = stager(docs.sparkSession, "packing")
    pieces = stage(cut_documents(docs, vocabulary_path, capacity, end_id, id_column, text_column, with_ids,
                                 part_column))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    histogram = {r[0]: r[1] for r in counts.groupBy("length").agg(F.sum("n")).collect()}
    slots = slot_table(complete_bins(histogram, capacity))
    firsts = counts.selectExpr("length", "part", """
        sum(n) OVER (PARTITION BY length ORDER BY part ROWS UNBOUNDED PRECEDING) - n AS before""")

    def place(batches):
        table = {c: slots[c].to_numpy() for c in slots}
        keys = table["length"] << 44 | table["first_rank"]
        for batch in batches:
            kept = [c for c in batch.schema.names if c != "rank"]
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, length << 44 | rank, side="right") - 1
            turn, nth = np.divmod(rank - table["first_rank"][at], table["per_bin"][at])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(table["first_bin"][at] + turn),
                 pa.array(table["place"][at] + nth * length)], names=[*kept, "sequence_id", "offset"])

    def placed(names):
        schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
        ranked = pieces.join(firsts, ["length", "part"]).select(*names, (F.col("rank") + F.col("before")).alias("rank"))
        return ranked.mapInArrow(place, schema)

    if part_column is None:
        rows = placed(pieces.drop("part", "rank", "turn").columns)
    else:  # Places are worked out on narrow rows, so that the ids move once at most.
        places = stage(placed(["length", "part", "turn"]).drop("length"))
        numbers = number_in_order(places.where("offset = 0"))
        places = places.join(numbers, "sequence_id").selectExpr("part", "turn", "number AS sequence_id", "offset")
        rows = pieces.join(places, ["part", "turn"])
    columns = [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return rows.select(*columns, *["ids"] * with_ids)


def packed_training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), default_vocabulary())
