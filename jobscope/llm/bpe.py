"""Encode texts with a byte-pair tokenizer and decode them again.

The tokenizer file has the JSON layout of the public ``tokenizers`` library:
a word-level pre-tokenizer and a merge list with an end-of-word suffix.  The
corpus' most frequent words and their token ids are compiled into a minimal
acyclic transducer: an automaton in which words share prefixes and suffixes,
where the count of words passed on the way numbers each word and so finds its
ids.  Tasks map it into memory and walk it for all distinct words of a batch at
once.  Words it lacks are merged from the merge list, with the same result.
"""

from __future__ import annotations

import gc
import hashlib
import itertools
import json
import re
import tempfile
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobscope.llm.common import map_texts, slices, store

#: Frequent words compiled into the transducer; more make it larger, not the result different.
LEXICON_WORDS = 262_144
#: Characters of text split into words at once: lists of words take many times the memory of their text.
SLICE_CHARS = 1_000_000
#: Characters that a worker's table of known pieces holds before it starts anew; fewer save memory and take more time.
KNOWN_CHARS = 6_000_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 250_000

#: White space of the tokenizer's pattern; str.split() also splits at U+001C to U+001F.
_EXTRA_SPACE = re.compile("[\x1c-\x1f]")
_CHUNK = regex.compile(r"[^\p{White_Space}]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    spare = itertools.count(256)
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordTokenizer:
    """Splits text into words and merges a word's bytes into token ids.

    Handles files whose normalizer composes characters (NFC), collapses white
    space and lower-cases, and whose pre-tokenizer keeps the matches of one
    pattern; other layouts are refused.
    """

    def __init__(self, spec: dict):
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"] or spec["decoder"] is not None:
            raise ValueError("the tokenizer file has a layout that this encoder does not cover")
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.vocab.items(), *self.special.items()]}
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.splitter = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.symbols = byte_symbols()

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        with open(path, encoding="utf-8") as f:
            return cls(json.load(f))

    def chunks(self, text: str) -> list[str]:
        """White-space separated pieces; no word crosses one.  Special tokens are pieces of their own."""
        if self.splitter and "<|" in text and (parts := self.splitter.split(text))[1:]:
            return [c for i, p in enumerate(parts) for c in ([p] if i % 2 else self._plain_chunks(p))]
        return self._plain_chunks(text)

    @staticmethod
    def _plain_chunks(text: str) -> list[str]:
        return _CHUNK.findall(text) if _EXTRA_SPACE.search(text) else text.split()

    def words(self, chunk: str) -> list[str]:
        """The words of a piece, composed and lower-cased character by character."""
        if chunk.isascii():
            return self.pattern.findall(chunk.lower())
        chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        if chunk.isprintable():
            return self.pattern.findall(chunk)
        # Code points without a character count as symbols, also where the pattern library already knows them as letters.
        shape = "".join("¤" if unicodedata.category(c) == "Cn" else c for c in chunk)
        return [chunk[m.start() : m.end()] for m in self.pattern.finditer(shape)]

    def merge(self, word: str) -> list[int]:
        """Token ids of one word: join the adjacent pair that comes first in the merge list until none is left."""
        parts = [self.symbols[b] for b in word.encode("utf-8")]
        parts[-1] += self.suffix
        rank, none = self.ranks.get, len(self.ranks)
        order = [rank(pair, none) for pair in zip(parts, parts[1:])]
        while order and (low := min(order)) < none:
            i = order.index(low)  # equal pairs further right follow in later turns
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del order[i]
            if i:
                order[i - 1] = rank((parts[i - 1], parts[i]), none)
            if i < len(order):
                order[i] = rank((parts[i], parts[i + 1]), none)
        return [self.vocab[p] for p in parts if p in self.vocab]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` joined by one space, special tokens included."""
        return " ".join([self.tokens[i] for i in ids if i in self.tokens])


class Transducer:
    """A minimal acyclic automaton over UTF-8 words that numbers its words.

    ``keys`` holds every edge as state * 256 + byte in rising order, beside the
    state it leads to and the number of words that sort before those behind it.
    Summing these numbers along a path, plus one for each accepted prefix,
    gives the word's rank, and ``offsets`` cuts its output out of ``outputs``.
    """

    FIELDS = ("keys", "targets", "skips", "final", "offsets", "outputs")

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        for name in self.FIELDS:
            setattr(self, name, arrays[name])

    @classmethod
    def compile(cls, entries: dict[str, list[int]]) -> Transducer:
        """Build from words and their ids; words are added in sorted order and finished states with equal futures are shared."""
        words = sorted((w.encode("utf-8"), ids) for w, ids in entries.items() if w)
        register: dict[tuple, int] = {}
        states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
        path: list[list] = [[False, []]]  # open states of the last word: [accepts, finished edges]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                accepts, edges = path.pop()
                key = (accepts, tuple(edges))
                if key not in register:
                    register[key] = len(states)
                    states.append(key)
                path[-1][1].append((last[len(path) - 1], register[key]))

        for word, _ in words:
            common = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
            close(common)
            path += [[False, []] for _ in word[common:]]
            path[-1][0] = True
            last = word
        close(0)
        states.append((path[0][0], tuple(path[0][1])))  # the start comes last, after all it leads to

        counts = np.zeros(len(states), np.int64)
        keys, targets, skips = [], [], []
        for s, (accepts, edges) in enumerate(states):
            seen = int(accepts)
            for byte, to in edges:
                keys.append(s * 256 + byte)
                targets.append(to)
                skips.append(seen)
                seen += int(counts[to])
            counts[s] = seen
        lengths = [len(ids) for _, ids in words]
        return cls({
            "keys": np.array(keys, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64),
            "final": np.array([a for a, _ in states], np.int64),
            "offsets": np.cumsum([0, *lengths]).astype(np.int64), "outputs": np.array([i for _, ids in words for i in ids], np.int64),
        })

    def to_bytes(self) -> bytes:
        return b"".join([np.array([len(self.arrays[n]) for n in self.FIELDS], np.int64).tobytes(), *[self.arrays[n].tobytes() for n in self.FIELDS]])

    @classmethod
    def mapped(cls, data: bytes) -> Transducer:
        """Map the compiled form into memory from an unnamed file, which goes with the process."""
        with tempfile.TemporaryFile() as f:
            f.write(data)
            f.flush()
            whole = np.asarray(np.memmap(f, np.int64, "r"))
        sizes = whole[: len(cls.FIELDS)].tolist()
        ends = np.cumsum([len(cls.FIELDS), *sizes]).tolist()
        return cls({n: whole[a:b] for n, a, b in zip(cls.FIELDS, ends, ends[1:])})

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1; all words advance together, one byte a step."""
        found = np.full(len(words), -1, np.int64)
        if not len(self.keys) or not words:
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        live = np.flatnonzero(lengths)
        state = np.full(len(live), len(self.final) - 1, np.int64)
        rank = np.zeros(len(live), np.int64)
        step = 0
        while len(live):
            key = state * 256 + data[starts[live] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[edge] == key
            live, edge = live[ok], edge[ok]
            state, rank = self.targets[edge], rank[ok] + self.skips[edge]
            step += 1
            done = lengths[live] == step
            accepted = done & (self.final[state] == 1)
            found[live[accepted]] = rank[accepted]
            live, state, rank = live[~done], state[~done], rank[~done]
        return found

    def lookup(self, words: list[str]) -> list[list[int] | None]:
        """The ids of each word, None for words that are not in the lexicon."""
        ranks = self.ranks([w.encode("utf-8") for w in words])
        at = np.maximum(ranks, 0)
        if not len(self.outputs):
            return [None] * len(words)
        starts, lengths = self.offsets[at], self.offsets[at + 1] - self.offsets[at]
        ends = np.cumsum(lengths)
        flat = self.outputs[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)].tolist()
        return [flat[e - n : e] if r >= 0 else None for r, e, n in zip(ranks.tolist(), ends.tolist(), lengths.tolist())]


def count_words(docs: DataFrame, tokenizer: WordTokenizer, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts, summed per task before the shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tok = shared.value
        total: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.string()), "n": pa.array(total.values(), pa.int64())})
            total.clear()
            return out

        for batch in batches:
            for part in slices(batch, limit=SLICE_CHARS):
                with _no_cycle_search():
                    pieces = Counter(itertools.chain.from_iterable(tok.chunks(t) for t in part.column("text").to_pylist()))
                    for piece, n in pieces.items():
                        if piece not in tok.special:
                            for word in tok.words(piece):
                                total[word] += n
                if len(total) > COUNTED_WORDS:
                    yield flush()
        yield flush()

    texts = docs.select(F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_lexicon(docs: DataFrame, tokenizer: WordTokenizer, text_col: str = "text", size: int = LEXICON_WORDS) -> Transducer:
    """Compile the most frequent words of all texts, ``size`` at most, with their ids.

    A histogram of the counts, in sixteen steps per doubling, tells from which
    count on the words fit, so that no more than these reach the driver.
    """
    words = store(count_words(docs, tokenizer, text_col), "words").withColumn("step", F.floor(F.log2("n") * 16))
    least, total = None, 0
    for row in sorted(words.groupBy("step").count().collect(), reverse=True):
        total += row["count"]
        if total > size:
            break
        least = row["step"]
    top = words.where(F.col("step") >= least).select("word").toLocalIterator() if least is not None else []
    return Transducer.compile({r["word"]: tokenizer.merge(r["word"]) for r in top})


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """Hold the garbage collector's search for cycles: word tables have none, yet it walks them again and again as they grow."""
    on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if on:
            gc.enable()


class BatchEncoder:
    """Encodes the texts of one batch; every distinct word is looked up or merged once.

    ``known`` holds what each white-space piece encodes to, as decimal ids joined
    by a space.  Pieces stay known for later batches until the table holds
    ``known_chars`` characters.
    """

    def __init__(self, tokenizer: WordTokenizer, lexicon: Transducer, known_chars: int = KNOWN_CHARS):
        self.tokenizer, self.lexicon, self.known_chars = tokenizer, lexicon, known_chars
        self.token_of = {str(i): t for i, t in tokenizer.tokens.items()}
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, str] = {}
        self.chars = 0

    def encode(self, texts: list[str]) -> list[str]:
        """Each text's token ids, in decimal and joined by a space."""
        tok = self.tokenizer
        split = [tok.chunks(t) for t in texts]
        if self.chars > self.known_chars:
            self._forget()
        with _no_cycle_search():
            new = set(itertools.chain.from_iterable(split)).difference(self.known)
            words = {p: tok.words(p) for p in new if p not in tok.special}
            todo = list(set(itertools.chain.from_iterable(words.values())))
            ids = [tok.merge(w) if i is None else i for w, i in zip(todo, self.lexicon.lookup(todo))]
            numbers = dict(zip(todo, [" ".join(map(str, i)) for i in ids]))
            more = {p: joined(numbers, own) for p, own in words.items()} | {p: str(tok.special[p]) for p in new.intersection(tok.special)}
            self.known.update(more)
            self.chars += sum(map(len, more)) + sum(map(len, more.values()))
            return [joined(self.known, s) for s in split]

    def decode(self, numbers: str) -> str:
        """The text that decimal ids stand for."""
        return " ".join(map(self.token_of.__getitem__, numbers.split()))


def joined(of: dict[str, str], parts: list[str]) -> str:
    """What ``parts`` stand for, joined by a space; parts without tokens leave none."""
    return of[parts[0]] if len(parts) == 1 else " ".join(filter(None, map(of.__getitem__, parts)))


def _encoder(tokenizer, lexicon, known_chars: int):
    """A function that gives the worker's encoder, set up at first use."""
    made = []

    def get() -> BatchEncoder:
        if not made:
            made.append(BatchEncoder(tokenizer.value, Transducer.mapped(lexicon.value), known_chars))
        return made[0]

    return get


def encode(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False,
    slice_chars: int = SLICE_CHARS, known_chars: int = KNOWN_CHARS,
) -> DataFrame:
    """Token ids of every whole text: (id, n_tokens, ids array<int>) and, if ``with_text``, ``decoded``, the text they stand for.

    Null and empty texts have no tokens and decode to ''.  Repeated rows are
    encoded each.  To decode ids from a stored table, use ``decode``.
    ``slice_chars`` and ``known_chars`` bound the memory of a worker; results
    are the same with any values.
    """
    get = _broadcast_encoder(docs, tokenizer_file, text_col, known_chars)

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        encoder = get()
        numbers = encoder.encode(texts)
        out = {"id": ids, "ids": [np.fromstring(n, np.int32, sep=" ") for n in numbers]}
        if with_text:
            out["decoded"] = list(map(encoder.decode, numbers))
        return out | {"n_tokens": list(map(len, out["ids"]))}

    schema = f"id {dict(docs.dtypes)[id_col]}, n_tokens long, ids array<int>" + ", decoded string" * with_text
    return map_texts(docs, id_col, text_col, schema, run, slice_chars=slice_chars).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, tokenizer_file: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with a further column: the text that each row's token ids stand for.

    Tokens are joined by one space, special tokens included; ids that the
    tokenizer lacks are left out.  Null gives null, and no ids give ''.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(WordTokenizer.from_file(tokenizer_file))
    at = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(ids.as_py()) if ids.is_valid else None for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text_col])

    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField(text_col, StringType())]))


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both forms.

    (id, n_tokens, ids_sha256 of the decimal ids joined by a space,
    decoded_sha256 of the decoded text).  Null counts as empty.
    """
    get = _broadcast_encoder(docs, tokenizer_file, text_col)

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        encoder = get()
        out: dict[str, list] = {"id": ids, "n_tokens": [], "ids_sha256": [], "decoded_sha256": []}
        for numbers in encoder.encode(texts):
            out["n_tokens"].append(numbers.count(" ") + 1 if numbers else 0)
            out["ids_sha256"].append(hashlib.sha256(numbers.encode("ascii")).hexdigest())
            out["decoded_sha256"].append(hashlib.sha256(encoder.decode(numbers).encode("utf-8")).hexdigest())
        return out

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs, id_col, text_col, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string", run, slice_chars=SLICE_CHARS).withColumnRenamed("id", id_col)


def _broadcast_encoder(docs: DataFrame, tokenizer_file: str, text_col: str, known_chars: int = KNOWN_CHARS):
    """Both broadcasts are bounded: by the tokenizer file and by ``LEXICON_WORDS``."""
    sc = docs.sparkSession.sparkContext
    tokenizer = WordTokenizer.from_file(tokenizer_file)
    lexicon = build_lexicon(docs, tokenizer, text_col)
    return _encoder(sc.broadcast(tokenizer), sc.broadcast(lexicon.to_bytes()), known_chars)
