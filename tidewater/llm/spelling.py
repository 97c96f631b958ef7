"""Spelling variants: words of a corpus that lie one letter away from a far more frequent word.

Every word is a path in a trie, and its reverse a path in another. A word without one letter is the
node where its beginning ends and the node where its rest, read backwards, ends. Two words that
differ in one letter have such a pair of nodes in common, and so do a word and one that has a letter
more. So all words at one edit's distance come from joins of integer pairs, and no word is compared
with all others.

Nodes are numbered from their parent's number and the letter that leads to them. Every task thus
gives a node the same number, and no trie is held in one place. Should two nodes ever share a
number, the letters decide.
"""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sinks.workspace import stager
from ..sources.tables import spread

LETTERS = "A-Za-zÀ-ÿ"


def count_words(docs: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5,
                letters: str = LETTERS) -> DataFrame:
    """(word, n) of all maximal runs of ``letters`` in whole texts, with A-Z in lower case, that
    have ``min_length`` letters and occur ``min_count`` times."""
    run = re.compile(f"[{letters}]+")

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column(0):
                # Lower case of bytes changes A-Z alone.
                text = (text.as_py() or "").encode().lower().decode()
                found.update(m[0] for m in run.finditer(text) if m.end() - m.start() >= min_length)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                             names=["word", "n"])

    return (spread(docs.select(F.col(text_column).cast("string"))).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(f"n >= {min_count}"))


def node_numbers(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the trie nodes on the paths of words, from the root on, and where each path
    begins. ``codes`` holds the words' letters one after another, the longest word first."""
    letters = np.cumsum(lengths) - lengths
    paths = letters + np.arange(len(lengths))
    numbers = np.empty(len(codes) + len(lengths), np.uint64)
    node = np.full(len(lengths), 0x9E3779B97F4A7C15, np.uint64)
    for depth in range(int(lengths.max(initial=0)) + 1):
        node = node[:np.searchsorted(-lengths, -depth, "right")]  # words that reach this depth
        numbers[paths[:len(node)] + depth] = node
        node = node[:np.searchsorted(-lengths, -depth - 1, "right")]
        node = (node ^ codes[letters[:len(node)] + depth]) * np.uint64(0xBF58476D1CE4E5B9)
        node ^= node >> np.uint64(29)
        node *= np.uint64(0x94D049BB133111EB)
        node ^= node >> np.uint64(32)
    return numbers, paths


def node_pairs(words: DataFrame) -> DataFrame:
    """(word_id, head, tail, at, skipped, once): for every place ``at`` in a word, the nodes before
    and after it, with the letter there skipped or not. ``once`` marks the first of the places at
    which skipping a letter gives the same word, as in a double letter."""

    def pairs(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                some = batch.slice(first, 4096)
                texts = some.column(0).to_pylist()
                order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
                ids, texts = some.column(1).to_numpy()[order], [texts[i] for i in order]
                lengths = np.array([len(t) for t in texts])
                codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
                turned = np.frombuffer("".join(t[::-1] for t in texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
                head, paths = node_numbers(codes, lengths)
                tail, _ = node_numbers(turned, lengths)
                word = np.repeat(np.arange(len(texts)), lengths + 1)
                at = np.arange(len(head)) - paths[word]
                rest = paths[word] + lengths[word] - at  # the node before which this place lies, read backwards
                inner = at < lengths[word]
                letter = np.arange(len(head))[inner] - word[inner]
                new = (at[inner] == 0) | (codes[letter] != codes[letter - 1])
                columns = [np.concatenate(c) for c in (
                    (ids[word], ids[word[inner]]), (head, head[inner]), (tail[rest], tail[rest[inner] - 1]),
                    (at, at[inner]), (np.zeros(len(head), bool), np.ones(len(new), bool)), (np.zeros(len(head), bool), new))]
                for k in range(0, len(columns[0]), 1 << 18):
                    part = [c[k:k + (1 << 18)] for c in columns]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(c.view(np.int64)) for c in part[:3]), pa.array(part[3].astype(np.int32)),
                         *map(pa.array, part[4:])],
                        names=["word_id", "head", "tail", "at", "skipped", "once"])

    return words.select("word", "word_id").mapInArrow(
        pairs, "word_id long, head long, tail long, at int, skipped boolean, once boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of different ``words`` (word, n) of which one becomes the
    other by one inserted, deleted or replaced letter, in both directions and once each. At most as
    many words as there are letters share a pair of nodes, so no group of the join is large."""
    stage = stager(words.sparkSession, "near-words")
    words = stage(words.withColumn("word_id", F.monotonically_increasing_id()))
    pairs = stage(node_pairs(words))
    a, b = pairs.where("skipped").alias("a"), pairs.alias("b")
    found = a.join(b, ["head", "tail", "at"]).where(
        "a.word_id != b.word_id AND (b.skipped OR a.once)").selectExpr(
        "a.word_id AS a_id", "b.word_id AS b_id", "at", "b.skipped AS replaced")
    texts = [words.selectExpr(f"word_id AS {s}_id", f"word AS {s}", f"n AS {s}_n") for s in "ab"]
    found = found.join(texts[0], "a_id").join(texts[1], "b_id").where("""
        left(a, at) = left(b, at) AND substr(a, at + 2) = substr(b, if(replaced, at + 2, at + 1))""")
    # A replacement is found from both sides, an inserted letter only from the longer word.
    there, back = (f"named_struct('word', {x}, 'n', {x}_n, 'near', {y}, 'near_n', {y}_n)" for x, y in ("ab", "ba"))
    return found.selectExpr(f"inline(if(replaced, array({there}), array({there}, {back})))")


def group_variants(words: DataFrame, ratio: float = 5) -> DataFrame:
    """Groups ``words`` (word, n; each word once) under the forms that they are variants of.

    A word's ``form`` is the most frequent of its near words (ties: the first in code-point order),
    if that occurs at least ``ratio`` times as often, else null; ``form_n`` is its count. ``root`` is
    the word that forms lead to in the end, or the word itself. ``n_near`` counts the near words.
    Null words are left out; an empty input gives no rows."""
    if ratio <= 1:
        raise ValueError("ratio must be above 1, or forms could lead in a circle")
    stage = stager(words.sparkSession, "variants")
    words = stage(words.where("word IS NOT NULL").select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = stage(words.join(best, "word", "left").selectExpr(
        "word", "n", "coalesce(n_near, 0L) AS n_near", f"if(-best.n >= {ratio} * n, best, null) AS best")
        .selectExpr("word", "best.near AS form", "coalesce(best.near, word) AS root", "n", "n_near", "-best.n AS form_n"))
    # Counts grow by the ratio from form to form, which bounds the way; every round halves it.
    most = known.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, ratio)))):
        onward = known.where("form IS NOT NULL").selectExpr("word AS root", "root AS next")
        known = stage(known.join(onward, "root", "left").withColumn("root", F.expr("coalesce(next, root)")).drop("next"))
    return known.select("word", "form", "root", "n", "n_near", "form_n")
