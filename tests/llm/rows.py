"""Small made-up tables with the odd rows that real corpora hold."""

import random

SCHEMA = "doc_id long, text string, source string, id long, `in` string, of string, fp long, n int"


def documents(spark, texts, **columns):
    """One document per text, in order; the further columns clash with names that operators use inside."""
    rows = [(i, t, None if i % 7 == 3 else "s0" if i % 3 else f"s{i % 5}", 9, "x", "y", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=0, n=120):
    """Copies, near copies, shared passages, repeated lines, null, empty, blank, very long and one-letter texts."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("aeinrst") for _ in range(rnd.randint(2, 7))) for _ in range(300)]
    line = lambda k: " ".join(rnd.choice(words) for _ in range(k))
    shared = [line(k) for k in (4, 12, 60, 80)]
    texts = [None, None, "", " \n\t", "a", "é" * 300, "ab" * 400, "Z" * 3000, line(20_000)]
    while len(texts) < n:
        parts = [rnd.choice(shared) if rnd.random() < 0.4 else line(rnd.randint(1, 40)) for _ in range(rnd.randint(1, 6))]
        text = "\n".join(parts)
        texts += [text] * rnd.choice([1, 1, 1, 3])
        if rnd.random() < 0.3:
            texts.append(text.replace(" ", "  ", 1).upper() if rnd.random() < 0.5 else text + " " + line(1))
    return texts[:n]
