"""Spelling variants against a comparison of all pairs of a small vocabulary."""

import random
from collections import Counter

from jobscope.llm import spelling


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def all_pairs(counts, ratio):
    out = {}
    for w, n in counts.items():
        near = [v for v in counts if one_edit(w, v)]
        top = min(near, key=lambda v: (-counts[v], v), default=None)
        out[w] = (top if top is not None and counts[top] >= ratio * n else None, n, len(near))
    return out


def made_up_counts(seed):
    """Short words of few letters, so that anagrams, ties and chains of forms abound; accents and very long words too."""
    rnd = random.Random(seed)
    words = {"".join(rnd.choice("abé") for _ in range(rnd.randint(1, 6))) for _ in range(250)} | {"a" * 5000, "a" * 5001, "b" + "a" * 5000}
    return {w: rnd.choice([1, 2, 2, 9, 20, 20, 200, 3000]) for w in sorted(words)}


def test_forms_equal_those_of_all_pairs(spark):
    counts = made_up_counts(1)
    want = all_pairs(counts, 10)
    rows = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {r.word: (r.form, r.n, r.n_near) for r in rows} == want and len(rows) == len(counts)
    for r in rows:
        end = r.word
        while want[end][0] is not None:
            end = want[end][0]
        assert r.root == end and r.form_n == (None if r.form is None else counts[r.form])
    assert max(sum(r.form is not None and r.root != r.form for r in rows), 0) > 0  # some chains have two links


def test_words_and_counts(spark):
    texts = [None, "", "Colours colours COLOURS colour", "ÉTUDIER etudier a1colours_", "x" * 100_000, "short words"]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "id long, text string, word string, n int")
    rows = spelling.words_of(docs, keep=("id",))
    assert Counter(r.word for r in rows.collect()) == {"colours": 4, "Étudier": 1, "etudier": 1, "x" * 100_000: 1}
    assert [tuple(r) for r in spelling.count_words(rows).collect()] == [("colours", 4)]


def test_empty_and_null_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    rows = spelling.group_variants(spark.createDataFrame([(None, 5), ("alone", 2)], "word string, n long")).collect()
    assert [tuple(r) for r in rows] == [("alone", None, "alone", 2, 0, None)]
