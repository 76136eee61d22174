"""Token ids and decoded texts equal those of the public tokenizers library."""

import hashlib
import os

import pytest
from tokenizers import Tokenizer

from jobscope.llm import bpe

FILE = "word_bpe_49k.json"
#: Made-up texts: special tokens, contractions, composed and combining characters, odd white space, empty and null ones.
TEXTS = ["", None, "  \n", "It's 12 o'clock, isn't it?", "<|endoftext|>a<|startoftext|>B", "ΑΣ ΣΑΣ. İI ſ ﬁ é éx", "!\x1c! a\x1fb\x85c\xa0d", "日本語 😀👍🏽", "the the THE", "x" * 5000]


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.path.join(folder, FILE)


def test_encoding_and_round_trip(spark, path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}
    assert {r.doc_id: r["ids"] for r in bpe.encode(docs, path).collect()} == want
    assert {r.doc_id: r["ids"] for r in bpe.encode(docs, path, slice_chars=1, known_chars=1).collect()} == want
    both = bpe.encode(docs, path, with_text=True).collect()
    assert {r.doc_id: (r.n_tokens, r["ids"], r.decoded) for r in both} == {i: (len(x), x, library.decode(x, skip_special_tokens=False)) for i, x in want.items()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    digests = {i: (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))) for i, ids in want.items()}
    assert {r.doc_id: tuple(r)[1:] for r in bpe.round_trip_digests(docs, path).collect()} == digests


def test_stored_ids_decode_to_text(spark, path):
    library = Tokenizer.from_file(path)
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)} | {-1: None}
    stored = spark.createDataFrame(list(ids.items()), "doc_id long, ids array<int>")
    want = {i: None if x is None else library.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    found = bpe.decode(stored, path)
    assert found.columns == ["doc_id", "ids", "decoded"] and {r.doc_id: r.decoded for r in found.collect()} == want


def test_empty_table(spark, path):
    assert bpe.encode(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []


def test_transducer_numbers_its_words_only():
    words = {"a": [1], "ab": [2, 3], "tap": [4], "taps": [5], "top": [6], "tops": [], "é": [7]}
    made = bpe.Transducer.mapped(bpe.Transducer.compile(words).to_bytes())
    assert made.lookup([*words, "", "t", "tapsy", "b"]) == [*words.values(), None, None, None, None]
    assert len(made.final) < sum(map(len, words))  # suffixes are shared
    assert bpe.Transducer.compile({}).lookup(["a"]) == [None]
