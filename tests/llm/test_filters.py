"""Decontamination, language, toxicity, personal data and sharding."""

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobscope.llm import decontaminate, language, personal_data, sharding, toxicity
from tests.conftest import landing_dir
from tests.llm.rows import SCHEMA, documents, odd_texts


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    folder = landing_dir(data_root, "sf0.01")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


@pytest.mark.parametrize("block_words", [15, 100_000])
def test_leaks(spark, block_words):
    texts = odd_texts(1, 60)
    long = next(t for t in texts if t and len(t.split()) > 30)
    # Made-up items: a passage, one that overlaps it, a short one, a copy, none with words, null, and one that occurs nowhere.
    items = [" ".join(long.split()[3:18]), " ".join(long.split()[12:28]).upper(), "a", "a", " .,", None, "never seen " * 9]
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_words=block_words)
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or ""))
    grams = [(str(i), tuple(w[k : k + 10])) for i, t in enumerate(items) if (w := split(t)) for k in range(max(1, len(w) - 9))]
    want = {}
    for i, text in enumerate(texts):
        words, hit, named = split(text), set(), set()
        for item, gram in grams:
            for k in range(len(words) - len(gram) + 1):
                if tuple(words[k : k + len(gram)]) == gram:
                    hit |= set(range(k, k + len(gram)))
                    named.add(item)
        want[i] = (len(words), len(hit), sorted(named))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == want
    assert {r.doc_id: r.n_hit for r in found.collect()} == {r.doc_id: sum(s.past - s.first for s in r.spans) for r in found.collect()}


def test_leaked_passages_are_cut_and_clean_texts_stay(spark):
    item = "one two three four five six seven eight nine ten"
    clean = "Nothing to see, here & now: é! " * 3
    texts = [f"{clean}{item.upper()}. {clean}", item, clean, None, ""]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.remove_leaks(documents(spark, texts), items)
    assert {r.doc_id: r.text for r in kept.collect()} == {0: f"{clean}. {clean}", 2: clean, 3: None, 4: ""}
    assert decontaminate.remove_leaks(documents(spark, texts), items.where("false")).count() == 5


@pytest.mark.parametrize("block_words", [10, 100_000])
def test_coverage_counts_the_passages_of_all_items(spark, block_words):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, rest = words("a", 12), words("b", 12), words("r", 16)
    # Made-up items; the last two overlap in four words.
    items = [a, b, words("c", 12), " ".join([*words("c", 12).split()[8:], words("d", 8)])]
    texts = [f"{a} {rest} {b}", f"{a} {rest}", f"{rest} {words('c', 12)} {words('d', 8)} {rest}"]
    kept = decontaminate.remove_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block_words=block_words)
    assert {r.doc_id: r.text for r in kept.collect()} == {1: f" {rest}", 2: f"{rest}  {rest}"}


def test_language_of_held_out_documents(corpus):
    docs, _ = corpus
    known = language.learn_dictionaries(docs.where("doc_id % 4 <> 2"))
    found = language.identify(docs, known).join(docs, "doc_id").where("doc_id % 4 = 2")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    assert found.where("score < 0 or score > 1").count() == 0


def test_copies_count_once_in_dictionaries(spark):
    texts = [f"text {'abcdefghij'[i]} of many copies" for i in range(10)]
    copies = spark.range(40_000).select(F.element_at(F.array(*map(F.lit, texts)), (F.col("id") % 10 + 1).cast("int")).alias("text"), F.lit("xx").alias("lang"))
    for seed in range(3):
        known = language.learn_dictionaries(copies, seed=seed)
        assert len(known["xx"]) == len(" ".join(texts)) and all(t.encode() in known["xx"] for t in texts)


def test_few_or_short_texts_fill_dictionaries(spark):
    name = lambda i: "".join("abcdefghij"[int(c)] for c in str(i))
    long = [("few", "header " * 200 + " ".join(f"{'vwxyz'[k]}{name(i)}" for i in range(40_000))) for k in range(5)]
    uneven = [("uneven", "short"), ("uneven", " ".join(f"u{name(i)}" for i in range(40_000)))]
    short = [("short", f"s{name(i)} text") for i in range(20_000)]
    known = language.learn_dictionaries(spark.createDataFrame([*long, *uneven, *short, ("none", "")], "lang string, text string"))
    assert {k: len(v) for k, v in known.items()} == dict.fromkeys(["few", "uneven", "short"], language.DICTIONARY_BYTES)
    assert min(Counter(w[:1] for w in known["few"].split() if w[:1] in b"vwxyz").values()) > 1_000


def test_texts_without_letters_have_no_language(spark, corpus):
    known = language.learn_dictionaries(corpus[0])
    docs = documents(spark, [None, "", "12 + 3!", "x"])
    assert [(r.doc_id, r.lang_pred) for r in language.identify(docs, known).where("lang_pred = 'und'").orderBy("doc_id").collect()] == [(0, "und"), (1, "und"), (2, "und")]
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    assert language.keep_identified(docs.limit(3), known).count() == 0


def test_toxicity_of_held_out_documents(spark):
    # Made-up insults in made-up prose.
    texts = [t or "" for t in odd_texts(2, 900)]
    labels = [int(i % 4 == 0) for i in range(len(texts))]
    texts = [t + " zorgle you " + t[:50] if y else t for t, y in zip(texts, labels)]
    docs, known = documents(spark, texts), spark.createDataFrame(list(enumerate(labels)), "doc_id long, toxic int")
    model = toxicity.train(docs, known.where("doc_id % 5 <> 0"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    held = [(scores[i] >= 0.5, y == 1) for i, y in enumerate(labels) if i % 5 == 0]
    assert sum(a == b for a, b in held) / len(held) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    assert len(model) < 2_000
    assert {r.score for r in toxicity.score(docs, toxicity.train(docs, known.limit(0))).collect()} == {0.5}


def test_fixed_formats_of_personal_data():
    # Made-up addresses and numbers, valid and not.
    text = "a.b+c@mail.example.org, x@y 10.0.0.255.7 1.2.3.256, 4111 1111-1111 1111, 4111111111111112, +1 (555) 010-9999 +12 é@b.c d@e.f@g.h"
    got = [(s.kind, text[s.start : s.end]) for s in personal_data.base_spans(text)]
    assert got == [("email", "a.b+c@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 010-9999"), ("email", "d@e.f")]
    assert personal_data.base_spans("1" * 200_000 + "a" * 200_000 + "@") == []


def test_patterns_find_identifiers_of_other_formats(spark):
    # Made-up phone numbers teach the words before them; the last two have a format that no rule covers.
    texts = [f"Please call me: +1 555 010 99{i:02d} or not" for i in range(9)] + ["Please call me: 0555/0109x, ok", "room 12345 is free", None, ""]
    found = {r.doc_id: [(s.kind, s.first, s.past) for s in r.spans] for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert found[9] == [("phone", 16, 26)] and len(found) == len(texts)
    assert [found[i] for i in (10, 11, 12)] == [[], [], []] and all(len(found[i]) == 1 for i in range(9))


def test_patterns_learned_from_hexadecimal_values_find_secrets(spark):
    # Made-up keys; the last one has a format of its own.  Checksums stand behind words that mostly precede other numbers.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [f'word{"abcdef"[i]} token = "{key(i)}" more' for i in range(5)] + ['set token = "Zq/81-x!y" now', f"build of {key(9)}", *[f"build of {i}" for i in range(5)]]
    found = {r.doc_id: r for r in personal_data.find_personal_data(documents(spark, texts)).collect()}
    assert {i: [(s.kind, texts[i][s.first : s.past]) for s in r.spans] for i, r in found.items() if r.spans} == {
        **{i: [("secret", key(i))] for i in range(5)}, 5: [("secret", "Zq/81-x!y")]
    }
    assert not any(r.base for r in found.values())
    assert personal_data.find_personal_data(documents(spark, texts).limit(0)).count() == 0


def test_fixed_formats_equal_their_plain_patterns():
    # Made-up texts of the characters that the formats are made of.
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    rnd, seen = random.Random(5), Counter()
    for alphabet in ("ab@.-_é ", "0127. ", "0123456789 -", "+0123456789 ().-", "a1@.+ -"):
        for _ in range(3_000):
            text = "".join(rnd.choices(alphabet, k=rnd.randint(0, 40)))
            want = [(m.start(), i, m.end()) for i, (rule, ok) in enumerate(rules.values()) for m in re.finditer(rule, text) if ok(m.group())]
            assert [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in personal_data.base_spans(text)] == sorted(want), text
            seen.update(kind for _, kind, _ in want)
    assert len(seen) == 4


def test_shards_hold_the_mixture(spark):
    docs = documents(spark, ["t"] * 3000)
    placed = sharding.interleaved_shards(docs, "doc_id", "source", 7, keep=("source",)).collect()
    sizes = Counter(r.shard for r in placed)
    assert len({r.doc_id for r in placed}) == 3000 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    per_source = Counter((r.shard, r.source) for r in placed)
    for source, n in Counter(r.source for r in placed).items():
        assert all(abs(per_source[s, source] - n / 7) <= 2 for s in range(7))
    assert sharding.interleaved_shards(spark.createDataFrame([], SCHEMA), "doc_id", "source", 7).collect() == []


def test_items_without_an_id_are_found_but_not_named(spark):
    docs = documents(spark, ["one two three four", "nothing here"])
    items = spark.createDataFrame([(None, "two three"), ("b", "three four"), ("c", None)], "item_id string, text string")
    found = decontaminate.find_leaks(docs, items, window=2).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"]) for r in found] == [(3, ["b"]), (0, [])]
