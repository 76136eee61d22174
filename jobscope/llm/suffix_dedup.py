"""Remove every byte that lies in a long string found elsewhere too, with sorted suffixes.

A full suffix array has an entry per byte.  Here only anchors are sorted.  Each
200-byte string selects, by its content alone, one 32-byte piece as its anchor
(the one with the smallest hash, leftmost if equal), so equal strings select the
same piece at the same offset, and an anchor speaks for a zone of neighbouring
strings.  About one byte in ninety is an anchor.

1. Anchors meet by their piece.  Zones that are equal as a whole are repeated.
2. What is left lies at the ends of repeated passages.  There one zone of each
   kind is sorted as a suffix from its anchor on, and backwards before it:
   multikey quicksort, eight bytes at a time, down to a shallow depth, and blind
   tries for groups that agree for longer.  Equal strings are then neighbours
   in both orders, which the common prefix lengths show for every offset.
3. The repeated strings return to their documents, which drop the bytes.

Pieces with very many different zones are not gathered in one task; their
strings are counted by hash instead, in the same query.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts, store

LENGTH = 200
PIECE = 32
#: Offsets that an anchor can have in its string.
OFFSETS = LENGTH - PIECE + 1
#: Different zones around one piece that are sorted together, at most, and zones sorted at once.
SORTED_ZONES = 20_000
#: Bytes that multikey quicksort looks at before blind tries take over.
SHALLOW = 64
_STARTS = 1 << 20

_rng = np.random.default_rng(7)
_BYTE_CODES = _rng.integers(0, 1 << 63, 256, np.uint64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``PIECE`` bytes from every position on, by doubling."""
    h, width, factor = _BYTE_CODES[data], 1, 0x9E3779B97F4A7C15
    while width < PIECE:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    h ^= h >> np.uint64(31)
    return h * np.uint64(0xBF58476D1CE4E5B9)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(position, first string, last string) of the anchors of a text's ``LENGTH``-byte strings, in order."""
    out = [np.zeros((3, 0), np.int64)]
    for begin in range(0, len(text) - LENGTH + 1, _STARTS):
        part = np.frombuffer(text, np.uint8, min(len(text) - begin, _STARTS + LENGTH - 1), begin)
        h = _piece_hashes(part)
        # hash above, position below: the minimum is the leftmost smallest
        v = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64)
        strings = len(h) - OFFSETS + 1
        blocks = np.full(-(-len(v) // OFFSETS) * OFFSETS, np.iinfo(np.uint64).max)
        blocks[: len(v)] = v
        blocks = blocks.reshape(-1, OFFSETS)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = (np.minimum(behind[:strings], ahead[OFFSETS - 1 : OFFSETS - 1 + strings]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], strings) - 1
        out.append(np.stack([chosen[first], first, last]) + begin)
    return tuple(np.concatenate(out, axis=1))


def _blind_trie_order(rows: list[bytes]) -> list[int]:
    """Sorted order of long strings: a trie that holds only the positions where they part.

    A string runs down blindly to some leaf, one comparison with it finds where
    it leaves the trie, and it is hung in there.
    """
    width = len(rows[0])
    root: list = [None, [0]]  # a leaf: no depth, the rows that are equal
    for i in range(1, len(rows)):
        row, node = rows[i], root
        while node[0] is not None:
            node = node[1].get(row[node[0]]) or next(iter(node[1].values()))
        other = rows[node[1][0]]
        differ = int.from_bytes(row, "big") ^ int.from_bytes(other, "big")
        if not differ:
            node[1].append(i)
            continue
        depth = width - (differ.bit_length() + 7) // 8
        node = root
        while node[0] is not None and node[0] < depth:
            node = node[1][row[node[0]]]
        if node[0] == depth:
            node[1][row[depth]] = [None, [i]]
        else:
            node[:] = [depth, {other[depth]: node[:], row[depth]: [None, [i]]}]
    out, open_nodes = [], [root]
    while open_nodes:
        depth, below = open_nodes.pop()
        if depth is None:
            out += below
        else:
            open_nodes += [below[b] for b in sorted(below, reverse=True)]
    return out


def sort_strings(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, common prefix lengths of neighbours) of equally long byte rows, deep-shallow.  The width is a multiple of 8."""
    n, width = rows.shape
    words = rows.view(">u8")
    order, group = np.arange(n), np.zeros(n, np.int64)
    for depth in range(min(SHALLOW, width) // 8):
        size = np.bincount(group, minlength=1)
        tied = np.flatnonzero(size[group] > 1)
        if not len(tied):
            break
        key = words[order[tied], depth]
        by = np.lexsort((key, group[tied]))
        order[tied] = order[tied][by]
        split = np.zeros(n, bool)
        split[1:] = group[1:] != group[:-1]
        key = key[by]
        split[tied[1:]] |= key[1:] != key[:-1]
        group = np.cumsum(split)
    edge = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
    for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
        if b - a > 1:
            members = order[a:b]
            order[a:b] = members[_blind_trie_order([rows[m].tobytes() for m in members])]
    common = np.empty(max(0, n - 1), np.int64)
    for a in range(0, n - 1, 10_000):
        b = min(n - 1, a + 10_000)
        differ = rows[order[a:b]] != rows[order[a + 1 : b + 1]]
        common[a:b] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return order, common


def repeated_strings(zones: list[bytes], before: np.ndarray) -> np.ndarray:
    """For each zone, around an anchor at ``before``, which of its strings occur in another one: booleans by the anchor's offset."""
    n, width = len(zones), (LENGTH + 7) // 8 * 8
    ahead, back = np.zeros((n, width), np.uint8), np.zeros((n, width), np.uint8)
    for i, (zone, at) in enumerate(zip(zones, before.tolist())):
        right, left = zone[at : at + width], zone[at - 1 :: -1] if at else b""
        ahead[i, : len(right)] = np.frombuffer(right, np.uint8)
        back[i, : len(left)] = np.frombuffer(left, np.uint8)
    least = before + LENGTH - np.fromiter(map(len, zones), np.int64, n)  # offset in the zone's last string
    (order_r, common_r), (order_l, common_l) = sort_strings(ahead), sort_strings(back)

    def longest(order: np.ndarray, common: np.ndarray) -> np.ndarray:
        out = np.empty(n, np.int64)
        out[order] = np.maximum(np.append(common, 0), np.insert(common, 0, 0))
        return out

    reach_r, reach_l = longest(order_r, common_r), longest(order_l, common_l)
    found = np.zeros((n, OFFSETS), bool)
    class_r, class_l = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for x in range(OFFSETS):
        some = np.flatnonzero((least <= x) & (before >= x) & (reach_l >= x) & (reach_r >= LENGTH - x))
        if len(some) > 1:
            class_l[order_l] = np.append(0, np.cumsum(common_l < x))
            class_r[order_r] = np.append(0, np.cumsum(common_r < LENGTH - x))
            _, which, times = np.unique(class_l[some] * n + class_r[some], return_inverse=True, return_counts=True)
            found[some, x] = times[which] > 1
    return found


def _sorted_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings repeated among the zones of a partition in order of piece, whole groups at a time."""
    held: list[dict] = []

    def settle(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_strings([r["zone"] for r in rows], np.array([r["before"] for r in rows], np.int64)) if len(rows) > 1 else np.zeros((len(rows), OFFSETS), bool)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1] - 1
        at = np.array([r["pos"] for r in rows], np.int64)[row] if len(rows) else row
        return pa.RecordBatch.from_arrays([pa.array([rows[i]["id"] for i in row], id_type), pa.array(at - high, pa.int32()), pa.array(at - low, pa.int32())], names=["id", "first", "last"])

    id_type = None
    for batch in batches:
        id_type = batch.schema.field("id").type
        held += batch.to_pylist()
        if len(held) >= SORTED_ZONES:
            last = held[-1]["piece"]
            cut = next((i for i in range(len(held) - 1, -1, -1) if held[i]["piece"] != last), -1) + 1
            if cut:
                yield settle(held[:cut])
                held = held[cut:]
    if held:
        yield settle(held)


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, first, last): runs of starts of ``LENGTH``-byte strings that also start elsewhere, in the same or another text."""
    kind = dict(docs.dtypes)[id_col]

    def find(ids: list, texts: list[str]) -> dict[str, list]:
        """A row per piece and zone with all its places in these texts, so that common ones send few rows."""
        places: dict[tuple[int, int], list[dict]] = {}
        for i, text in zip(ids, texts):
            data = text.encode("utf-8")
            for pos, first, last in zip(*(a.tolist() for a in anchors(data))):
                key = xxhash.xxh3_64_intdigest(data[pos : pos + PIECE]) - (1 << 63), xxhash.xxh3_64_intdigest(data[first : last + LENGTH]) - (1 << 63)
                places.setdefault(key, []).append({"id": i, "pos": pos, "first": first, "last": last})
        return {"piece": [k[0] for k in places], "zone": [k[1] for k in places], "places": list(places.values())}

    found = map_texts(docs, id_col, text_col, f"piece long, zone long, places array<struct<id:{kind},pos:int,first:int,last:int>>", find)
    # One shuffle: all windows use the rows as they lie, by piece.
    piece, zone = Window.partitionBy("piece"), Window.partitionBy("piece", "zone")
    found = found.repartition("piece").withColumn("same", F.sum(F.size("places")).over(zone)).withColumn("turn", F.row_number().over(zone.orderBy("places")))
    found = found.select("*", F.min("same").over(piece).alias("fewest"), F.sum((F.col("turn") == 1).cast("int")).over(piece).alias("zones"))
    found = found.where("same > 1 or (fewest = 1 and zones > 1 and turn = 1)").select("*", F.posexplode("places").alias("nth", "p"))
    ask = (F.col("fewest") == 1) & (F.col("zones") > 1) & (F.col("turn") == 1) & (F.col("nth") == 0)
    item = F.struct("piece", "p.pos", "p.first", "p.last", (F.col("same") > 1).alias("settled"), (F.col("zones") > SORTED_ZONES).alias("many"), ask.alias("ask"))
    per_doc = found.groupBy(F.col("p.id").alias("in")).agg(F.collect_list(item).alias("items"))

    def cut(ids: list, texts: list[str], items: list) -> dict[str, list]:
        """Settled ranges, and the zones still to be compared, as text or by the hash of each string."""
        out: dict[str, list] = {"id": [], "piece": [], "pos": [], "before": [], "zone": [], "first": [], "last": [], "step": []}

        def add(*row) -> None:
            for column, value in zip(out.values(), row):
                column.append(value)

        for i, text, asked in zip(ids, texts, items):
            data = text.encode("utf-8") if asked else b""
            for r in asked or ():
                first, last, pos = r["first"], r["last"], r["pos"]
                if r["settled"]:
                    add(i, None, None, None, None, first, last, "done")
                if r["ask"] and not r["many"]:
                    add(i, r["piece"], pos, pos - first, data[first : last + LENGTH], None, None, "sort")
                elif r["ask"]:
                    for s in range(first, last + 1):
                        add(i, None, None, None, xxhash.xxh3_128_digest(data[s : s + LENGTH]), s, s, "count")
        return out

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = texts.join(per_doc, F.col("id") == F.col("in"), "left")
    schema = f"id {kind}, piece long, pos int, before int, zone binary, first int, last int, step string"
    steps = store(map_texts(asked, "id", "text", schema, cut, keep=("items",)), "zones")

    done = steps.where("step = 'done'").select("id", "first", "last")
    zones = steps.where("step = 'sort'").select("id", "piece", "pos", "before", "zone")
    compared = zones.repartition("piece").sortWithinPartitions("piece").mapInArrow(_sorted_zones, f"id {kind}, first int, last int")
    strings = steps.where("step = 'count'").select("id", "zone", "first", "last")
    often = strings.groupBy(F.col("zone").alias("of")).agg(F.count("*").alias("n")).where("n > 1")
    counted = strings.join(often, F.col("zone") == F.col("of")).select("id", "first", "last")
    return done.union(compared).union(counted).withColumnRenamed("id", id_col)


def _covered(ranges: list[dict], size: int) -> list[tuple[int, int]]:
    """Byte ranges under the strings that start in ``ranges``, merged."""
    out: list[list[int]] = []
    for first, past in sorted((r["first"], min(size, r["last"] + LENGTH)) for r in ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], past)
        elif first < past:
            out.append([first, past])
    return [(a, b) for a, b in out]


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What each whole text loses and keeps: (id, n_bytes, n_removed, n_spans, kept_sha256).

    A byte is removed if a ``LENGTH``-byte string over it also starts anywhere
    else, in the same text or another; strings are judged on the input and never
    cross texts.  ``kept_sha256`` is the digest of the remaining bytes.  Null
    counts as empty.  Rows without an id lose nothing, though others are compared
    with them.  Repeated rows are places of their own, so both lose their text;
    rows that repeat an id must have equal texts.
    """
    ranges = repeated_ranges(docs, id_col, text_col)
    ranges = ranges.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("in")).agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def remove(ids: list, texts: list[str], ranges: list) -> dict[str, list]:
        out: dict[str, list] = {"id": ids, "n_bytes": [], "n_removed": [], "n_spans": [], "kept_sha256": []}
        for text, found in zip(texts, ranges):
            data = text.encode("utf-8")
            spans = _covered(found or [], len(data))
            kept, at = hashlib.sha256(), 0
            for first, past in spans:
                kept.update(data[at:first])
                at = past
            kept.update(data[at:])
            row = (len(data), sum(b - a for a, b in spans), len(spans), kept.hexdigest())
            for column, value in zip(list(out.values())[1:], row):
                column.append(value)
        return out

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ranges, F.col("id") == F.col("in"), "left")
    schema = f"id {dict(docs.dtypes)[id_col]}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_texts(texts, "id", "text", schema, remove, keep=("ranges",)).withColumnRenamed("id", id_col)
