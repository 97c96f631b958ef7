"""Language, quality, embedding and mixing operators on small made-up rows."""

import collections
import math
import random

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import SCHEMA, documents, words
from tidewater.llm import embedding_dedup
from tidewater.llm.language_id import identify_languages, train_centroids
from tidewater.llm.mixing import mix_sources
from tidewater.llm.quality import score_quality

EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(20, 80), "ab"[i % 2]), "ab"[i % 2]) for i in range(120)]
    model = train_centroids(spark.createDataFrame(rows[:80], "doc_id long, text string, lang string"))
    test = rows[80:] + [(900, None, None), (901, "", None), (902, "12 + 3", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in test], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_languages(docs, *model).collect()}
    assert all(got[i].lang_pred == lang and not got[i].rejected and 0 <= got[i].score <= 1 for i, _, lang in rows[80:])
    assert all(got[i].lang_pred == "und" and got[i].rejected and got[i].score == 0 for i in (900, 901, 902))
    nothing = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert identify_languages(nothing, *model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, *train_centroids(nothing)).collect()} == {"und"}


def test_texts_in_an_untrained_language_are_rejected(spark):
    rng = random.Random(6)
    known = [(i, words(rng, rng.randint(20, 80), "ab"[i % 2]), "ab"[i % 2]) for i in range(120)]
    other = ["".join(rng.choices("kzyx vbpd", k=300)) for _ in range(20)]  # an invented third language
    model = train_centroids(spark.createDataFrame(known[:80], "doc_id long, text string, lang string"))
    rows = known[80:] + [(200 + i, text, None) for i, text in enumerate(other)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), *model).collect()
    assert {r.doc_id for r in got if r.rejected} == set(range(200, 220))


def test_quality_rules_separate_held_out_texts(spark):
    rng = random.Random(4)
    good = [words(rng, rng.randint(20, 80)) for _ in range(100)]
    bad = [w.upper().replace(" ", "!! ") for w in good]
    rows = [(i, t) for i, t in enumerate([*good, *bad, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS digits", "2 AS score", "3 AS n")
    labels = spark.createDataFrame([(i, int(i < 100)) for i in range(200) if i % 4] + [(0, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == 202 and all(0 <= r.score <= 1 and (r.digits, r.n) == (1, 3) for r in got.values())
    assert all(got[i].predicted == int(i < 100) for i in range(0, 200, 4))
    alone = score_quality(docs, labels.where("quality = 1")).select("score").distinct().collect()
    assert len(alone) == 1 and score_quality(docs.limit(0), labels).count() == 0


def test_embedding_links_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_VECTORS", 16)  # many cells, pivots and blocks
    rng = random.Random(5)
    rows, centres = [], [[rng.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    for i in range(240):
        spread = rng.choice([0, 0.05, 0.1, 1])
        rows.append((i, [x + rng.gauss(0, spread) for x in rng.choice(centres)], rng.choice([1, 1, 2, None])))
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [math.nan] * 8, [math.inf] * 8, [1.0] * 3]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    group, links = {r[0]: r[0] for r in rows}, collections.Counter()
    valid = [r for r in rows if r[1] and None not in r[1] and all(map(math.isfinite, r[1])) and any(r[1]) and r[2]]
    for a, v, la in valid:
        for b, w, lb in valid:
            if a < b and la == lb and len(v) == len(w) and \
                    sum(x * y for x, y in zip(v, w)) >= 0.98 * math.hypot(*v) * math.hypot(*w):
                links.update((a, b))
                old, new = sorted((group[a], group[b]))[::-1]
                group = {i: new if g == old else g for i, g in group.items()}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.link_vectors(frame).collect()}
    assert got == {i: (links[i], g, g == i) for i, g in group.items()}
    assert embedding_dedup.link_vectors(frame.limit(0)).count() == 0


def test_sources_stay_within_a_block_of_their_weights(spark):
    quota = {"a": 5, "b": 3, "c": 1, None: 1}
    rows = [(i, s, "x" * 10) for i, s in enumerate(s for s, n in quota.items() for _ in range(n * 40))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "'old' AS slot")
    weights = spark.createDataFrame(list(quota.items()), "source string, quota long")
    got = mix_sources(docs, weights, block_bytes=10).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows] and [r.slot for r in got] == list(range(400))
    seen = collections.Counter()
    for i, r in enumerate(got, 1):
        seen[r.source] += 1
        assert all(abs(seen[s] - i * n / 10) < 1 for s, n in quota.items())
    assert mix_sources(docs.limit(0)).count() == 0


def test_a_source_without_quota_is_an_error(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (2, None, "x")], "doc_id long, source string, text string")
    with pytest.raises(ValueError, match="None"):
        mix_sources(docs, spark.createDataFrame([("a", 1)], "source string, quota long"))


def test_long_and_repeated_training_texts(spark):
    rng = random.Random(7)
    rows = [(words(rng, 60, "ab"[i % 2]), "ab"[i % 2]) for i in range(80)]
    rows += [(words(rng, 50_000, "a"), "a")] + [(rows[1][0], "b")] * 500
    model = train_centroids(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame(rows[:80], "text string, lang string")
    assert all(r.lang == r.lang_pred for r in identify_languages(docs, *model).collect())


def test_sequences_follow_the_order_of_written_rows(spark, scratch):
    rows = [(i, "the " * (600 + i * 7 % 40 * 10)) for i in range(40)]  # one document to a sequence
    spark.createDataFrame(rows, "doc_id long, text string").repartitionByRange(5, "doc_id").sortWithinPartitions(
        "doc_id").write.parquet(f"{scratch}/docs")
    got = corpus_pipeline.pack_sequences(spark, spark.read.parquet(f"{scratch}/docs"), "").collect()
    assert [r.doc_id for r in sorted(got, key=lambda r: r.sequence_id)] == list(range(40))
    assert sorted(r.sequence_id for r in got) == list(range(40))


def test_pipeline_keeps_clean_documents(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    for name, step in corpus_pipeline.STAGES:
        before, docs = docs, step(spark, docs, "").cache()
        if name != "best-fit packing":
            assert docs.columns == before.columns
    kept = {r.doc_id for r in docs.collect()}
    assert {3 * i for i in range(60)} <= kept
    assert not kept & {3 * i + 2 for i in range(10, 20, 2)} and not kept & {1000, 1001, 1002, 1004}


def test_pipeline_keeps_columns_named_like_its_own(spark):
    names = ["id", "n", "slot", "block", "place", "n_bytes", "n_spans", "kept_sha256", "score", "rejected", "digits"]
    docs = spark.createDataFrame(documents(30), SCHEMA).withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, "").cache()
    rows = docs.collect()
    assert len(rows) >= 30 and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").select("doc_id").distinct().count() == len(rows)


def test_a_far_text_stays_in_the_language_it_was_given(spark):
    rng = random.Random(9)
    rows = [(i, words(rng, 60, "ab"[i % 2]), "ab"[i % 2], "s", 0) for i in range(100)]
    rows += [(200, "thaing 9", "a", "s", 0), (201, "zzyzx kvpd " * 30, None, "s", 0), (202, None, "a", "s", 0)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert {r.doc_id for r in kept} == {*range(100), 200}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_pipeline_takes_empty_corpora(spark, rows):
    docs = spark.createDataFrame(rows, EMPTY)
    for _, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, "")
    assert docs.count() == 0
