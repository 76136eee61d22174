"""Find personal data: fixed formats first, then bootstrapped contextual extraction.

Emails, IP addresses, card and phone numbers are found by format and checked.
They are the seeds, together with long hexadecimal values, which may be secrets
or mere checksums.  The words before a seed make a lexical pattern; Spark
gathers the graph of patterns and the identifier-like values that follow them,
and scores it in turns: a pattern is as good as the share of its values that
are known, a value as good as its best pattern.  Patterns that end with a high
score mark identifiers of formats that no rule covers.  A hexadecimal value is
reported only where such a pattern precedes it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm.common import map_texts, store

KINDS = ("email", "ip", "card", "phone")
#: What hexadecimal seeds teach; these seeds are not reported by themselves.
SECRET = "secret"
#: A pattern counts once it precedes this many different known values of a kind, and is trusted from this score on.
MIN_SUPPORT = 3
MIN_SCORE = 0.7
#: Scores have settled once no pattern's changes by a step of this size.
SCORE_STEP = 0.01
#: Words before a value that make its pattern, more if these are mere signs, and how far back they are looked for.
CONTEXT_WORDS = 2
CONTEXT_CHARS = 80

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NUMBER = re.compile(r"[0-9]++")
_HEX = re.compile(r"(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[Span]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        done = found.end() if found else at + 1
        if found:
            yield Span("email", start, done)
        at = text.find("@", done)


def _addresses(text: str) -> Iterator[Span]:
    for run in _DOTTED.finditer(text):
        if run.group().count(".") >= 3:
            parts = list(_NUMBER.finditer(text, *run.span()))
            for i in range(0, len(parts) - 3, 4):
                if all(len(p.group().lstrip("0")) <= 3 and int(p.group().lstrip("0") or 0) <= 255 for p in parts[i : i + 4]):
                    yield Span("ip", parts[i].start(), parts[i + 3].end())


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Checked matches of the fixed formats, by start and then by kind; of one kind none overlap.  Time is linear in the text."""
    out = list(_emails(text))
    if _DIGIT.search(text):
        out += _addresses(text)
        for m in _CARD.finditer(text):
            digits = re.sub("[ -]", "", m.group()) if m.end() - m.start() <= 40 else ""
            if 14 <= len(digits) <= 19 and _luhn(digits):
                out.append(Span("card", *m.span()))
        out += [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m.group())) <= 15]
    return sorted(out, key=lambda s: (s.start, KINDS.index(s.kind)))


def _context(text: str, start: int) -> str:
    words = text[max(0, start - CONTEXT_CHARS) : start].lower().split()
    first = max(0, len(words) - CONTEXT_WORDS)
    while first and not any(c.isalnum() for w in words[first:] for c in w):
        first -= 1
    return " ".join(words[first:])


def _identifiers(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Words with a digit, without punctuation around them, that no span in ``taken`` touches."""
    done, ahead = 0, iter(taken)
    span = next(ahead, None)
    reach = -1
    while found := _DIGIT.search(text, done):
        start = found.start()
        while start > done and not text[start - 1].isspace():
            start -= 1
        end = found.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        done = end
        while span and span.start < end:
            reach = max(reach, span.end)
            span = next(ahead, None)
        while start < end and not text[start].isalnum():
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        if reach <= start:
            yield start, end


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, found): per document its base spans and other identifier-like words, each with context and value.

    The kind of the other words is ``SECRET`` for long hexadecimal values and else empty.
    """

    def run(ids: list, texts: list[str]) -> dict[str, list]:
        found = []
        for text in texts:
            base = base_spans(text)
            spans = [*base, *[Span(SECRET if _HEX.fullmatch(text, a, b) else "", a, b) for a, b in _identifiers(text, base)]]
            found.append([{"kind": k, "first": a, "past": b, "context": _context(text, a), "value": text[a:b]} for k, a, b in spans])
        return {"id": ids, "found": found}

    kind = dict(docs.dtypes)[id_col]
    return map_texts(docs, id_col, text_col, f"id {kind}, found array<struct<kind:string,first:int,past:int,context:string,value:string>>", run)


def learn_patterns(found: DataFrame) -> DataFrame:
    """(context, kind, score) of trusted patterns, from rows (kind, context, value) with an empty kind for unknown values.

    The graph holds each pair of pattern and value once, however often it
    occurs, so repeated texts lend no support.  No score ever falls, so the turns
    end.  Each is written to the shared folder.
    """
    graph = store(found.where("context <> ''").groupBy("context", F.xxhash64("value").alias("value")).agg(F.max("kind").alias("kind")), "patterns")
    size = graph.groupBy(F.col("context").alias("of")).agg(F.count("*").alias("values"))
    known = graph.where("kind <> ''").select("context", "value", "kind", F.lit(1.0).alias("score"))
    reached = known
    before = None
    while True:
        support = reached.groupBy("context", "kind").agg(F.sum("score").alias("good"), F.count("*").alias("n")).where(F.col("n") >= MIN_SUPPORT)
        scored = support.join(size, F.col("context") == F.col("of")).select("context", "kind", (F.col("good") / F.col("values")).alias("score"))
        patterns = store(scored.where(F.col("score") >= MIN_SCORE), "patterns")
        state = patterns.agg(F.count("*"), F.sum(F.floor(F.col("score") / SCORE_STEP))).first()
        if state == before:
            return patterns
        before = state
        # values that trusted patterns reach lend their score to the other patterns that precede them
        by = patterns.select(F.col("context").alias("of"), F.col("kind").alias("as"), "score")
        unknown = graph.where("kind = ''").select("context", "value")
        values = unknown.join(by, F.col("context") == F.col("of")).groupBy(F.col("value").alias("v"), "as").agg(F.max("score").alias("score"))
        more = unknown.join(values, F.col("value") == F.col("v")).select("context", "value", F.col("as").alias("kind"), "score")
        reached = known.union(more)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text: (id, base, spans), both arrays of (first, order, kind, past) by start and kind.

    ``base`` holds the fixed formats, ``spans`` these and what trusted patterns
    add, named by the kind of values the pattern was learned from, ``SECRET`` included.  Offsets count
    characters.  Null and empty texts have none.  A table without seeds teaches
    no pattern.  Rows that repeat an id must have equal texts.
    """
    rows = store(scan(docs, id_col, text_col), "personal-data")
    each = rows.select("id", F.explode("found").alias("f")).select("id", "f.*")
    patterns = learn_patterns(each).groupBy(F.col("context").alias("of")).agg(F.max_by("kind", F.struct("score", "kind")).alias("as"))
    span = lambda kind: F.struct("first", F.array_position(F.array(*map(F.lit, (*KINDS, SECRET))), kind).cast("int").alias("order"), kind.alias("kind"), "past")
    added = each.where(~F.col("kind").isin(*KINDS)).join(patterns, F.col("context") == F.col("of")).select("id", span(F.col("as")).alias("s"))
    added = added.groupBy(F.col("id").alias("in")).agg(F.collect_set("s").alias("added"))
    base = F.expr(
        f"transform(filter(found, f -> f.kind in {KINDS}), f -> named_struct('first', f.first, 'order', cast(array_position(array{KINDS}, f.kind) as int), 'kind', f.kind, 'past', f.past))"
    )
    out = rows.select("id", base.alias("base")).join(added, F.col("id") == F.col("in"), "left")
    return out.select(F.col("id").alias(id_col), "base", F.array_sort(F.concat("base", F.coalesce("added", F.array().cast(added.schema["added"].dataType)))).alias("spans"))
