"""Find and remove benchmark passages in training text with a generalised suffix automaton.

The words of all test items are compiled into one suffix automaton.  Tasks
stream each text's words through it and know at every word how long the longest
match with any item is that ends there.  Wherever it reaches the window length,
the window is a leaked passage.  Items shorter than a window leak as a whole.

The items are a stated query set.  They are taken in blocks of at most
``BLOCK_WORDS`` words, which bounds the broadcast automaton; each block scans
the texts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts, slices

BLOCK_WORDS = 100_000

#: Bytes that separate words: all ASCII but digits and letters.  A to Z become lower case; other characters are parts of words.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() and not chr(b).isupper() else ord(chr(b).lower()) if chr(b).isupper() else 0x20 for b in range(256))


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8").translate(_FOLD).split()


class ItemAutomaton:
    """A suffix automaton over the words of many items.

    Every state stands for word sequences that end at the same places.
    ``found`` lists, per state, the items with a window among its sequences.
    """

    def __init__(self, items: dict, window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends = []
        for item, words in items.items():
            last = 0
            for word in words:
                last = self._add(last, word)
            if words:
                ends.append((item, words))
        self.found: dict[int, dict[int, list]] = {}
        for item, words in ends:
            size = min(window, len(words))
            state, length = 0, 0
            seen = set()
            for word in words:
                state, length = self.step(state, length, word, size)
                if length == size and state not in seen:
                    seen.add(state)
                    self.found.setdefault(state, {}).setdefault(size, []).append(item)
        # Short items are also found behind longer matches: each state knows the next shorter one that has any.
        self.short: list[int] = [-1] * len(self.link)
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            up = self.link[s]
            self.short[s] = up if up in self.found else self.short[up]

    def _new(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for the sequences of ``p`` followed by ``word``, cut out of ``q`` if that holds longer ones too."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p != -1 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return self._split(last, word, known)
        new, p = self._new(self.length[last] + 1, {}, 0), last
        while p != -1 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p != -1:
            self.link[new] = self._split(p, word, self.next[p][word])
        return new

    def step(self, state: int, length: int, word: bytes, most: int) -> tuple[int, int]:
        """Longest match, of ``most`` words at most, that ends with ``word``."""
        while (to := self.next[state].get(word)) is None:
            if not state:
                return 0, 0
            state = self.link[state]
            length = self.length[state]
        length += 1
        if length > most:
            length = most
        while self.length[self.link[to]] >= length:
            to = self.link[to]
        return to, length

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Covered word ranges [start, end), merged and in order, and the items whose windows occur."""
        spans: list[list[int]] = []
        items: set = set()
        edges, found, short, window, step = self.next[0], self.found, self.short, self.window, self.step
        state = length = 0
        for at, word in enumerate(words):
            if word not in edges:  # no item has the word
                state = length = 0
                continue
            state, length = step(state, length, word, window)
            node, size = (state if state in found else short[state]), 0
            while node > 0:
                for n, named in found[node].items():
                    if n <= length:
                        items.update(named)
                        size = max(size, n)
                node = short[node]
            if size:
                start = at + 1 - size
                while spans and spans[-1][0] >= start:
                    spans.pop()
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = at + 1
                else:
                    spans.append([start, at + 1])
        return [(a, b) for a, b in spans], {name for name, _ in items if name is not None}


def item_blocks(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text", block_words: int = BLOCK_WORDS):
    """Automata over blocks of the items; at most one item more than ``block_words`` words are held at a time."""
    block: dict = {}
    size, any_block = 0, False
    for row in items.select(F.col(id_col).cast("string").alias("i"), F.col(text_col).alias("t")).where("t is not null").toLocalIterator():
        words = words_of(row["t"])
        # Rows that repeat an id are one item; a window may not run from one of them into the next.
        block[(row["i"], len(block))] = words
        size += len(words)
        if size >= block_words:
            yield ItemAutomaton(block, window)
            block, size, any_block = {}, 0, True
    if block or not any_block:
        yield ItemAutomaton(block, window)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, past in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(past, out[-1][1]))
        else:
            out.append((first, past))
    return out


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Leaked passages of every whole text.

    Returns (id, n_words, n_hit, spans as an array of word ranges, items as a
    sorted array of item ids in text form), one row per document.  Null and
    empty texts have no words, and items without words never leak.  Items without
    an id are found like others but not named.  If the items
    fill several blocks, rows that repeat an id are taken as one document.
    """
    sc = docs.sparkSession.sparkContext
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, n_words long, n_hit long, spans array<struct<first:int,past:int>>, items array<string>"

    def rows(ids, n_words, spans, items) -> dict[str, list]:
        return {
            "id": ids, "n_words": n_words, "n_hit": [sum(b - a for a, b in s) for s in spans],
            "spans": [[{"first": a, "past": b} for a, b in s] for s in spans], "items": [sorted(i) for i in items],
        }

    parts = []
    for automaton in item_blocks(items, window, text_col="text", block_words=block_words):
        shared = sc.broadcast(automaton)

        def run(ids: list, texts: list[str], shared=shared) -> dict[str, list]:
            split = [words_of(t) for t in texts]
            met = [shared.value.match(w) for w in split]
            return rows(ids, list(map(len, split)), [m[0] for m in met], [m[1] for m in met])

        parts.append(map_texts(docs, id_col, text_col, schema, run))
    out = parts[0]
    if len(parts) > 1:
        whole = reduce(DataFrame.union, parts).groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("spans")).alias("spans"), F.flatten(F.collect_list("items")).alias("items"), F.lit("").alias("text")
        )
        merge = lambda ids, _, n, spans, items: rows(ids, n, [_merged([(s["first"], s["past"]) for s in x]) for x in spans], map(set, items))
        out = map_texts(whole, "id", "text", schema, merge, keep=("n_words", "spans", "items"))
    return out.withColumnRenamed("id", id_col)


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given word ranges; what separates words around them stays."""
    data = text.encode("utf-8")
    at = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_FOLD))]
    kept, done = [], 0
    for first, past in spans:
        kept.append(data[done : at[first][0]])
        done = at[past - 1][1]
    return b"".join([*kept, data[done:]]).decode("utf-8")


def remove_leaks(
    docs: DataFrame, items: DataFrame, window: int = 10, max_coverage: float = 0.5, text_col: str = "text", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with leaked passages cut out of their texts; columns are unchanged.

    A document is dropped when leaked words make up more than ``max_coverage``
    of it.  Clean documents pass through as they are, null and empty texts too.
    Coverage is judged, and texts are cut, once the passages of all items are known.
    """
    sc = docs.sparkSession.sparkContext
    mark = "_" * max(map(len, docs.columns)) + "spans"  # longer than any column's name
    marked = docs.withColumn(mark, F.array().cast("array<struct<first:int,past:int>>"))
    for automaton in item_blocks(items, window, text_col="text", block_words=block_words):
        shared = sc.broadcast(automaton)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text_col):
                    spans = part.column(mark).to_pylist()
                    for known, text in zip(spans, part.column(text_col).to_pylist()):
                        known += [{"first": a, "past": b} for a, b in shared.value.match(words_of(text or ""))[0]]
                    column = part.schema.get_field_index(mark)
                    yield part.set_column(column, part.schema.field(column), pa.array(spans, part.schema.field(column).type))

        marked = marked.mapInArrow(find, marked.schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index(text_col)
            for part in slices(batch, text_col):
                out, stay = [], []
                for text, found in zip(part.column(column).to_pylist(), part.column(mark).to_pylist()):
                    spans = _merged([(s["first"], s["past"]) for s in found])
                    stay.append(not spans or sum(b - a for a, b in spans) <= max_coverage * len(words_of(text)))
                    out.append(_cut(text, spans) if spans and stay[-1] else text)
                part = part.set_column(column, part.schema.field(column), pa.array(out, part.schema.field(column).type))
                yield part.drop_columns([mark]).filter(pa.array(stay, pa.bool_()))

    return marked.mapInArrow(cut, docs.schema)
