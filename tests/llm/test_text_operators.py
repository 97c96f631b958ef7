"""Operators on texts against brute force over small made-up corpora."""

import collections
import hashlib
import random
import os
import re
import zlib

import pytest

tokenizers = pytest.importorskip("tokenizers")

from tests.llm.corpus import SCHEMA, documents
from tidewater.llm import ngram_join, packing, repeated_text, token_counts
from tidewater.llm.fingerprints import fingerprint_documents
from tidewater.llm.licenses import notice_templates, scan_licenses
from tidewater.llm.tokenizer import build_encoder, default_vocabulary, encode, read_vocabulary

ROWS = documents()
TEXTS = {r[0]: r[1] or "" for r in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def encoded():
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    return {i: library.encode(t, add_special_tokens=False).ids for i, t in TEXTS.items()}


def test_token_counts_are_those_of_the_library(docs, empty, encoded):
    got = token_counts.count_tokens(docs.withColumnRenamed("n_chars", "n_tokens"), default_vocabulary()).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        i: (len(TEXTS[i].encode()), len(ids), len(ids) > 512) for i, ids in encoded.items()}
    assert token_counts.count_tokens(empty, default_vocabulary()).count() == 0


def test_pieces_are_found_across_chunks():
    step, emit = token_counts.build_transitions()
    text = "it's  'round \n\n 'ere ''s 12ab's   x" * 20
    kinds = token_counts.class_table()[[ord(c) for c in text]]
    whole = token_counts.piece_starts(kinds, step, emit, chunk=1 << 20)
    assert all((token_counts.piece_starts(kinds, step, emit, chunk=n) == whole).all() for n in (1, 2, 3, 7, 64))


def test_very_long_blanks_are_tokenised(spark):
    texts = ["a" + blank * 1_100_000 + end for blank, end in ((" ", "b"), ("\n", ""), (" ", "\nb"))]
    library = tokenizers.Tokenizer.from_file(default_vocabulary())
    ids = [library.encode(t, add_special_tokens=False).ids for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = token_counts.count_tokens(docs, default_vocabulary()).collect()
    assert {r.doc_id: r.n_tokens for r in counts} == {i: len(x) for i, x in enumerate(ids)}
    encoder = build_encoder(read_vocabulary(default_vocabulary()))
    assert [encode(encoder, t) for t in texts] == ids


def test_packed_sequences_hold_every_token_once(docs, empty, encoded):
    got = packing.pack_documents(docs, default_vocabulary(), capacity=64, with_ids=True).collect()
    back, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(got, key=lambda r: r.piece):
        assert r.start == len(back[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in r.ids))
        back[r.doc_id] += r.ids
        sequences[r.sequence_id].append((r.offset, r.length))
    assert back == {i: [*ids, 2] for i, ids in encoded.items()}
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 64
    room = []  # of the sequences that best-fit decreasing fills
    for length in sorted((r.length for r in got), reverse=True):
        fits = [x for x in room if x >= length]
        if fits:
            room.remove(min(fits))
        room.append((min(fits) if fits else 64) - length)
    assert len(sequences) <= len(room)
    assert packing.pack_documents(empty, default_vocabulary()).count() == 0


@pytest.mark.parametrize("histogram, bins", [({}, 0), ({10: 3}, 3), ({6: 2, 4: 2}, 2), ({5: 2, 3: 2, 2: 2}, 2), ({7: 1, 4: 2, 3: 1, 2: 1}, 2)])
def test_bin_completion_finds_the_fewest_bins(histogram, bins):
    patterns = packing.complete_bins(histogram, 10)
    used = collections.Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 10
        used.update({x: n * times for x, n in collections.Counter(pattern).items()})
    assert used == collections.Counter(histogram) and sum(t for _, t in patterns) == bins


def test_bin_completion_searches_beyond_best_fit():
    lengths = (7, 6, 6, 6, 5, 4, 3, 3, 2)  # the first filling found, 7+5+2, leads to four
    patterns = packing.complete_bins(dict(collections.Counter(lengths)), 14)
    assert sorted((x for p, times in patterns for x in p * times), reverse=True) == list(lengths)
    assert all(sum(p) <= 14 for p, _ in patterns) and sum(t for _, t in patterns) == 3


def test_very_many_short_pieces_are_packed():
    histogram = {1: 5000, 2: 3000, 7: 40, 1000: 5, 1024: 2}
    patterns = packing.complete_bins(histogram, 1024)
    used = collections.Counter()
    for pattern, times in patterns:
        assert sum(pattern) <= 1024
        used.update({x: n * times for x, n in collections.Counter(pattern).items()})
    assert used == histogram and sum(t for _, t in patterns) == -(-sum(x * n for x, n in histogram.items()) // 1024)


def brute_force_groups(n, percent):
    sets = {}
    for i, text in TEXTS.items():
        w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                old, new = sorted((group[a], group[b]))[::-1]
                group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("rows", [2, 4096])
def test_near_copies_are_grouped_as_by_brute_force(docs, monkeypatch, rows):
    # With few rows to a tree, cells are cut into blocks.
    monkeypatch.setattr(ngram_join, "TREE_ROWS", rows)
    got = ngram_join.group_near_copies(docs, n=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force_groups(4, 85)


def test_near_copies_of_nothing(empty):
    assert ngram_join.group_near_copies(empty).count() == 0


def without_repeats(texts):
    """(bytes, bytes removed, runs removed, digest of the rest) per text, string by string."""
    seen, expected = set(), {}
    for i in sorted(texts):
        data = texts[i].encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(data[p:p + 100])
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        expected[i] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return expected


def test_repeated_text_is_removed_as_by_brute_force(docs, empty):
    got = repeated_text.remove_repeated_text(docs.withColumnRenamed("source", "n_spans")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == without_repeats(TEXTS)
    assert sum(r.n_removed for r in got) > 1000
    assert repeated_text.remove_repeated_text(empty).count() == 0


def test_passages_shared_by_many_texts_are_cut_at_their_exact_ends(spark):
    chance = random.Random(5)

    def noise(n, letters="abcdefgh "):
        return "".join(chance.choices(letters, k=n))

    shared = [noise(n) for n in (60, 90, 99, 100, 101, 116, 117, 134, 150, 300)]
    texts = {}
    for i in range(400):  # cut-outs that begin and end anywhere, also at the edges of texts
        passage = chance.choice(shared)
        a = chance.choice((0, 0, chance.randrange(20)))
        texts[i] = noise(chance.choice((0, 3, 40, 200))) + passage[a:] + noise(chance.choice((0, 1, 15, 120)))
    texts |= {400 + i: noise(1, "ab") + "xy" * n + noise(2) for i, n in enumerate((49, 50, 51, 75, 200))}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = repeated_text.remove_repeated_text(rows).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == without_repeats(texts)


def test_fingerprints_tell_edits_from_other_documents(docs, empty):
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    ids = sorted(TEXTS)
    by_text = collections.defaultdict(set)
    for i, after in zip(ids, ids[1:] + ids[:1]):
        cut = len(TEXTS[i]) // 4
        edited = TEXTS[i][:len(TEXTS[i]) - cut] + TEXTS[after][:cut]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(TEXTS[i]), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        by_text[TEXTS[i]].add(got[i].fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())
    assert fingerprint_documents(empty).count() == 0


def test_license_notices_are_found(spark, empty):
    filler = "word " * 50
    texts = [f"{filler} Released under the MIT License. {filler}", f"{filler} licensed under the apache license,\nversion 2.0",
             "This work is licensed under the GNU General Public License, version 4", "License under the MIT", "", None]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notice_templates(spark))
    assert sorted((r.doc_id, r.license, r.first_word) for r in found.collect()) == [
        (0, "MIT", 50), (1, "Apache-2.0", 50), (2, "GPL-3.0", 0)]
    assert scan_licenses(empty, notice_templates(spark)).count() == 0


def test_notices_shorter_than_a_shingle_are_found(spark):
    texts = ["Copyright 2020 A. B. All rights reserved.", "all rights\nreserved", "All rights are reserved", "all rights", "reserved"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notice_templates(spark))
    assert sorted((r.doc_id, r.license, r.first_word) for r in found.collect()) == [
        (0, "All rights reserved", 4), (1, "All rights reserved", 0)]


def test_every_notice_of_a_list_is_found(spark):
    templates = notice_templates(spark)
    notices = {r.license: r.text for r in templates.collect()}
    names = ["BSD", "CC-BY-4.0", "GPL-3.0", "MIT", "GPL", "MPL-2.0"]
    texts = [(i, "word " * i + ". ".join(notices[name] for name in names)) for i in (8, 24)]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), templates)
    assert {(r.doc_id, r.license) for r in found.collect()} == {(i, name) for i, _ in texts for name in names}


def test_vocabulary_is_not_part_of_the_library():
    assert os.path.isabs(default_vocabulary())
