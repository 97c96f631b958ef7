"""Near words and their groups against a comparison of all words with each other."""

import random

import pytest

from tidewater.llm.spelling import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:]


def test_variants_are_those_of_brute_force(spark):
    rng = random.Random(2)
    words = {"".join(rng.choices("aabé", k=rng.randint(1, 6))): rng.choice([5, 6, 30, 150, 700]) for _ in range(400)}
    words |= {"": 9, "x" * 3000: 40, "x" * 2999: 8, "x" * 1500 + "y" + "x" * 1499: 8, "日本語": 50, "日本": 10, "😀b": 3}
    near = {a: [b for b in words if one_edit(a, b)] for a in words}
    form = {a: min(bs, key=lambda b: (-words[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in form.items() if words[b] >= 5 * words[a]}

    def root(word):
        return root(form[word]) if word in form else word

    frame = spark.createDataFrame([*words.items(), (None, 7)], "word string, n long").selectExpr("*", "1 AS root")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_variants(frame).collect()}
    assert got == {a: (form.get(a), root(a), n, len(near[a]), words.get(form.get(a))) for a, n in words.items()}
    assert len({root(a) for a in form} - {form[a] for a in form}) == 0 and any(root(a) != b for a, b in form.items())
    assert group_variants(frame.limit(0)).count() == 0


def test_a_ratio_that_allows_circles_is_refused(spark):
    with pytest.raises(ValueError):
        group_variants(spark.createDataFrame([("a", 1)], "word string, n long"), ratio=1)


def test_words_of_whole_texts_are_counted(spark):
    texts = ["Straße straße, STRASSE1strasse", None, "", "12 _", "État été-état " * 3, "q" * 100_000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: r.n for r in count_words(docs, min_length=4, min_count=1).collect()}
    assert got == {"straße": 2, "strasse": 2, "État": 3, "état": 3, "q" * 100_000: 1}
    assert count_words(docs.limit(0)).count() == 0
