"""Delete runs of lines that occurred before, found by winnowing over line hashes.

A window is the shortest run of lines from a given line on that holds
``MIN_WORDS`` words.  Each window selects the line with the smallest hash as its
fingerprint, so two texts that share a run of that many words share a
fingerprint.  Fingerprints that occur in one place only are dropped.  Around the
others the match is extended both ways, to every stretch whose window selected
them, and stretches with equal lines are joined on their first position.  All
later ones are deleted.  Stretches are the windows and the shortest runs of as
many words that end at a given line, so together they cover repeated runs from
their first line with words to their last.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts, slices, store

MIN_WORDS = 50


def windows(hashes: list[int], words: list[int], min_words: int) -> Iterator[tuple[int, int, int]]:
    """(first line, line after the last, selected line) of every window; of equal smallest hashes the first is selected.

    Lines without words neither start nor end a window and are not selected.
    """
    full = [i for i, n in enumerate(words) if n]
    lowest: deque[int] = deque()  # lines of the window that no later line of it undercuts
    at = total = 0
    for first in full:
        while at < len(full) and total < min_words:
            total += words[full[at]]
            while lowest and hashes[lowest[-1]] > hashes[full[at]]:
                lowest.pop()
            lowest.append(full[at])
            at += 1
        if total < min_words:
            return
        while lowest[0] < first:
            lowest.popleft()
        yield first, full[at - 1] + 1, lowest[0]
        total -= words[first]


def stretches(hashes: list[int], words: list[int], min_words: int) -> Iterator[tuple[int, int, int]]:
    """(first line, line after the last, selected line) of every window and of its extensions.

    A window is extended to each line with words that comes before the end of
    the next window, and over lines without words that part it from the next.
    Any run of ``min_words`` words is the union of the stretches inside it, and
    equal runs have equal stretches.  There are fewer than three per line.
    """
    found = [*windows(hashes, words, min_words)]
    for (first, past, chosen), (after, end, _) in zip(found, [*found[1:], (0, len(words) + 1, 0)]):
        yield first, past, chosen
        for last in range(past, end if after > past else end - 1):
            if words[last]:
                yield first, last + 1, chosen


def _lines(text: str) -> tuple[list[int], list[int]]:
    """Signed hash and word count of every line, white space at its ends aside."""
    lines = [line.strip() for line in text.split("\n")]
    return [xxhash.xxh3_64_intdigest(line.encode("utf-8")) - (1 << 63) for line in lines], [len(line.split()) for line in lines]


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(id, first, past): line ranges whose lines occurred before, in order of id and line.

    They cover every run of ``min_words`` words or more that occurred before,
    from its first line with words to its last, and nothing else.
    Only documents with such runs appear.  Rows without an id are not searched;
    rows that repeat an id are one document and must have equal texts.
    """
    kind = dict(docs.dtypes)[id_col]
    named = docs.where(F.col(id_col).isNotNull())

    def hash_lines(ids: list, texts: list[str]) -> dict[str, list]:
        made = [_lines(t) for t in texts]
        chosen = [Counter([h[c] for c in {c for _, _, c in windows(h, w, min_words)}]) for h, w in made]
        marks = [[{"mark": m, "twice": n > 1} for m, n in c.items()] for c in chosen]
        return {"id": ids, "hashes": [h for h, _ in made], "words": [w for _, w in made], "marks": marks}

    schema = f"id {kind}, hashes array<long>, words array<int>, marks array<struct<mark:long,twice:boolean>>"
    lines = store(map_texts(named, id_col, text_col, schema, hash_lines), "lines")
    marks = lines.select("id", F.explode("marks").alias("m")).select("id", "m.mark", "m.twice")
    places = marks.groupBy(F.col("mark").alias("of")).agg((F.min("id") != F.max("id")).alias("apart"), F.max("twice").alias("twice")).where("apart or twice")
    shared = marks.select("id", "mark").join(places.select("of"), F.col("mark") == F.col("of")).groupBy(F.col("id").alias("in")).agg(F.collect_set("mark").alias("shared"))

    def extend(ids: list, _: list[str], hashes: list, words: list, shared: list) -> dict[str, list]:
        out: dict[str, list] = {"id": [], "first": [], "past": [], "lines": []}
        for i, h, w, marks in zip(ids, hashes, words, shared):
            marks = set(marks)
            for first, past, chosen in stretches(h, w, min_words):
                if h[chosen] in marks:
                    digest = xxhash.xxh3_128_digest(b"".join([x.to_bytes(8, "little", signed=True) for x in h[first:past]]))
                    for name, value in zip(out, (i, first, past, digest)):
                        out[name].append(value)
        return out

    found = lines.join(shared, F.col("id") == F.col("in")).withColumn("text", F.lit(""))
    found = store(map_texts(found, "id", "text", f"id {kind}, first int, past int, lines binary", extend, keep=("hashes", "words", "shared")), "stretches")
    earliest = found.groupBy(F.col("lines").alias("as")).agg(F.min(F.struct("id", "first")).alias("at"), F.count("*").alias("n")).where("n > 1")
    later = found.join(earliest, F.col("lines") == F.col("as")).where(F.struct("id", "first") != F.col("at"))
    return later.select(F.col("id").alias(id_col), "first", "past")


def drop_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without lines that repeat an earlier run of at least ``min_words`` words; columns are unchanged.

    The first occurrence stays.  A document of which no word is left is
    dropped.  All other texts, null and empty ones too, pass through as they are.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    runs = runs.groupBy(F.col(id_col).alias("in")).agg(F.collect_set(F.struct("first", "past")).alias("runs"))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[id_col].alias("id")).join(runs, F.col("id") == F.col("in"), "left")

    def cut(text: str, runs: list[dict]) -> str | None:
        lines = text.split("\n")
        gone = {i for r in runs for i in range(r["first"], r["past"])}
        left = "\n".join([line for i, line in enumerate(lines) if i not in gone])
        return left if left.strip() else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = pa.RecordBatch.from_struct_array(batch.column("doc"))
            column = flat.schema.get_field_index(text_col)
            if not batch.column("runs").null_count < batch.num_rows:
                yield flat
                continue
            for part, runs in _beside(flat, batch.column("runs"), text_col):
                texts = [t if r is None or t is None else cut(t, r) for t, r in zip(part.column(column).to_pylist(), runs)]
                stay = pa.array([r is None or t is not None for t, r in zip(texts, runs)], pa.bool_())
                yield part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type)).filter(stay)

    return whole.select("doc", "runs").mapInArrow(run, docs.schema)


def _beside(batch: pa.RecordBatch, column: pa.Array, text_col: str) -> Iterator[tuple[pa.RecordBatch, list]]:
    at = 0
    for part in slices(batch, text_col):
        yield part, column.slice(at, part.num_rows).to_pylist()
        at += part.num_rows
