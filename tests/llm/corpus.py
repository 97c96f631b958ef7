"""Made-up documents for the tests: invented words, with copies, shared passages and odd rows."""

import random


def words(rng, n, language="a"):
    parts = {"a": ["tha", "ing", "or", "wen", "sh"], "b": ["éau", "que", "ment", "oi", "lle"]}[language]
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n))


def documents(n=60, seed=1):
    """(doc_id, text, lang, source, n_chars) with exact and near copies, a passage that many
    share, null, empty, blank, one-word and long texts, and ids out of order."""
    rng = random.Random(seed)
    passage, rows = words(rng, 40), []
    for i in range(n):
        language = "b" if i % 3 == 0 else "a"
        text = words(rng, rng.randint(5, 300), language)
        if i % 7 == 0:
            text = f"{text}\n{passage} {words(rng, 30, language)}"
        rows.append([i * 3, text, language, f"s{i % 4}"])
    for i in range(10, 20):
        near = rows[i][1].split(" ")
        near[len(near) // 2] = "changed"
        rows.append([i * 3 + 1, " ".join(near), rows[i][2], "s0"])
        rows.append([i * 3 + 2, rows[i][1].upper() if i % 2 else rows[i][1], rows[i][2], None])
    odd = [None, "", " \n\t ", "one", "12 34", "é" * 300, "a" * 450, "😀 'tis <|endoftext|> x", words(rng, 5000)]
    rows += [[1000 + i, text, None, "odd"] for i, text in enumerate(odd)]
    rng.shuffle(rows)
    return [(*row, len(row[1] or "")) for row in rows]


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
