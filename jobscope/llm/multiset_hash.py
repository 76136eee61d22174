"""Fingerprint documents with a homomorphic multiset hash of their paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of its paragraphs' vectors, each number modulo a power of two.  So the order
of paragraphs does not matter, and a paragraph that is added or taken away only
adds or subtracts its vector: ``plus`` and ``minus`` keep stored fingerprints
current without the rest of the text.

A vector has two parts.  The first are four 64-bit numbers of a cryptographic
digest, which tell different texts apart.  The second are ``LANES`` 16-bit
counters: each run of ``RUN`` bytes of the paragraph adds or subtracts one in a
counter that its hash names.  The counters of two fingerprints differ by the runs
that the texts do not share, so their distance measures how alike the texts are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

DIGEST_BYTES = 32
LANES = 128
#: Bytes of text that are compared at a time.
RUN = 8
#: Bytes of text whose runs are hashed at once, so that long texts need little memory.
_BLOCK = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)  # 2 ** 64 divided by the golden ratio


def paragraphs(text: str | None) -> list[bytes]:
    """The lines of a text that are not empty."""
    return [p for p in (text or "").encode("utf-8").split(b"\n") if p]


def _lanes(texts: list[list[bytes]]) -> np.ndarray:
    """The counters of each text.  A paragraph shorter than a run is one run."""
    joined = np.frombuffer(b"".join(b"\n".join([*t, b""]) for t in texts) + bytes(RUN), np.uint8)
    lengths = [sum(map(len, t)) + len(t) for t in texts]
    size = sum(lengths)
    ends = np.flatnonzero(joined[:size] == 10)
    counts = np.zeros(len(texts) * 2 * LANES, np.int64)
    past = np.cumsum(lengths)
    for start in range(0, size, _BLOCK):
        n = min(_BLOCK, size - start)
        runs = np.empty(n + RUN, np.uint64)
        part = joined[start : start + n + RUN]
        for i in range(RUN):  # the eight bytes from each place on, read as one number
            whole = part[i : i + (len(part) - i) // 8 * 8].view("<u8")
            runs[i::8][: len(whole)] = whole
        at = np.arange(start, start + n)
        line = np.searchsorted(ends, at)
        left = ends[line] - at
        first = at == np.where(line > 0, ends[line - 1] + 1, 0)
        used = np.flatnonzero((left >= RUN) | (first & (left > 0)))
        left = np.minimum(left[used], RUN).astype(np.uint64)
        h = runs[used] & (~np.uint64(0) >> (np.uint64(64) - np.uint64(8) * left))
        h = (h ^ (h >> np.uint64(32))) * _MIX
        h = (h ^ (h >> np.uint64(29))) * _MIX
        slot = (h >> np.uint64(32)) % np.uint64(2 * LANES)
        owner = np.searchsorted(past, at[used], side="right")
        counts += np.bincount(owner * (2 * LANES) + slot.astype(np.int64), minlength=len(counts))
    pairs = counts.reshape(len(texts), LANES, 2)
    return (pairs[:, :, 0] - pairs[:, :, 1]).astype(np.uint16)


def _digest(parts: list[bytes]) -> bytes:
    numbers = np.frombuffer(b"".join(hashlib.blake2b(p, digest_size=DIGEST_BYTES).digest() for p in parts), "<u8")
    return numbers.reshape(-1, DIGEST_BYTES // 8).sum(axis=0, dtype=np.uint64).tobytes()


def text_fingerprints(texts: Iterable[str | None]) -> list[bytes]:
    """The fingerprint of each text; null and empty texts have the one without any paragraph, all zeros."""
    out: list[bytes] = []
    held: list[list[bytes]] = []
    size = 0

    def flush() -> None:
        out.extend(_digest(p) + lanes.tobytes() for p, lanes in zip(held, _lanes(held)))
        held.clear()

    for text in texts:
        held.append(paragraphs(text))
        size += sum(map(len, held[-1])) + 1
        if size >= _BLOCK:
            flush()
            size = 0
    if held:
        flush()
    return out


@F.pandas_udf(BinaryType())
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column."""
    return pd.Series(text_fingerprints(text), dtype=object)


def _parts(marks: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(b"".join(marks), np.uint8).reshape(-1, DIGEST_BYTES + 2 * LANES)
    return whole[:, :DIGEST_BYTES].copy().view("<u8"), whole[:, DIGEST_BYTES:].copy().view("<u2")


def _combined(a: pd.Series, b: pd.Series, sign: int) -> pd.Series:
    known = a.notna() & b.notna()
    out = pd.Series([None] * len(a), index=a.index, dtype=object)
    if known.any():
        both = [x + y if sign > 0 else x - y for x, y in zip(_parts(a[known]), _parts(b[known]))]
        out[known] = [d.tobytes() + n.tobytes() for d, n in zip(*both)]
    return out


@F.pandas_udf(BinaryType())
def plus(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of both texts' paragraphs together; null if either is."""
    return _combined(a, b, 1)


@F.pandas_udf(BinaryType())
def minus(a: pd.Series, b: pd.Series) -> pd.Series:
    """The fingerprint of the first text after the second one's paragraphs are deleted from it; null if either is."""
    return _combined(a, b, -1)


def alike(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """How alike the texts of two lists of fingerprints are, pair by pair, from 0 to 1; equal fingerprints give 1.

    One minus the share of runs that only one of them has, estimated from the
    counters with an error of about ``LANES ** -0.5``.
    """
    (da, x), (db, y) = _parts(a), _parts(b)
    square = lambda v: (v.view(np.int16).astype(np.float64) ** 2).sum(axis=1)
    total = square(x) + square(y)
    shared = np.clip(1 - square(x - y) / np.maximum(total, 1), 0, 1)
    equal = (da == db).all(axis=1) & (x == y).all(axis=1)
    return np.where(equal, 1.0, np.where(total > 0, shared, 0.0))


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """``alike`` for two columns of fingerprints; null gives null."""
    known = a.notna() & b.notna()
    out = pd.Series([None] * len(a), index=a.index, dtype=object)
    if known.any():
        out[known] = alike(a[known].tolist(), b[known].tolist())
    return out
