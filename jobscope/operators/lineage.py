"""Column lineage inside flat (tMap) and XML (tXMLMap) mappers.

An expression *cites* an input column when it contains ``flow + '.' +
column`` (case-sensitive substring, so ``row1.id`` also matches ``row1.id2``
and string literals); in token mode the citation must be a whole name.

Citations are found without pairing every pattern with every expression of
a mapper.  Each '.' of an expression is an anchor: the text just before it
is looked up among the mapper's flow names, the text just after it is cut at
each length that the flow's column names have, and the candidates are
joined to the real patterns on equality.  The scan over each expression is
a small Arrow-batched function inside the tasks; the work grows with the
number of dots times the distinct name lengths of the mapper, and every
match is exact.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.functions.text import has_text, newlines_to_spaces, non_empty

# The expression scan runs in Python workers; shipping this module's functions
# by value lets executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

K = ["project", "job", "component"]
SUBSTRING = "substring"
TOKEN = "token"


def _scope_names(patterns: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per scope: its flow names and, per flow, the distinct lengths of its column names."""
    per_flow = patterns.groupBy(*scope, "_mf").agg(F.collect_set(F.length("_mc")).alias("_clens"))
    return per_flow.groupBy(*scope).agg(
        F.collect_list("_mf").alias("_flows"),
        F.collect_list("_clens").alias("_clens"),
    )


def _is_word(ch: str) -> bool:
    cat = unicodedata.category(ch)
    return ch == "_" or cat[0] == "L" or cat == "Nd"


def _read_names(text: str, flows: list[str], clens: list[list[int]]) -> list[tuple[str, str, bool]]:
    """Candidate citations of one text: every (flow, column) read around a '.', each once.

    Around each '.' stand a known flow name and a text of a known column length.
    The flag tells that some occurrence is a whole name (no word character or '.'
    before it, no word character after it).  The equi-join that follows keeps only
    real patterns.
    """
    lens = {f: sorted(ls) for f, ls in zip(flows, clens)}
    flow_lens = sorted({len(f) for f in lens})
    found: dict[tuple[str, str], bool] = {}
    d = text.find(".")
    while d >= 0:
        for lf in flow_lens:
            if lf > d:
                break
            flow = text[d - lf : d]
            prev = text[d - lf - 1] if d - lf > 0 else ""
            for lc in lens.get(flow, ()):
                end = d + 1 + lc
                if end > len(text):
                    break
                name = (flow, text[d + 1 : end])
                if not found.get(name):
                    before_ok = not prev or not (prev == "." or _is_word(prev))
                    found[name] = before_ok and (end == len(text) or not _is_word(text[end]))
        d = text.find(".", d + 1)
    return [(flow, column, whole) for (flow, column), whole in found.items()]


_NAMES = T.ArrayType(T.StructType().add("_mf", T.StringType()).add("_mc", T.StringType()).add("_whole", T.BooleanType()))
_candidates = F.udf(_read_names, _NAMES, useArrow=True)


TEXT_KEYS = K + ["src", "k1", "k2"]


def citations(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Every (text, pattern) of the same mapper where the text contains ``flow + '.' + column``.

    ``texts``: K, ``src`` (which kind of text), ``k1``, ``k2`` (the text's
    own key) and ``_t``.  ``patterns``: K, ``fam`` (pattern family), ``_mf``,
    ``_mc``.  Returns K, src, k1, k2, fam, _mf, _mc and ``whole`` (some
    occurrence is a whole name).  Patterns with a null part are never cited.
    """
    pats = patterns.select(*K, "fam", "_mf", "_mc").dropna(subset=["_mf", "_mc"]).distinct()
    names = _scope_names(pats.select(*K, "_mf", "_mc").distinct(), K)
    t = texts.select(*TEXT_KEYS, "_t").filter(F.col("_t").contains("."))
    t = t.join(names, K).select(*TEXT_KEYS, "_t", "_flows", "_clens")
    c = t.select(*TEXT_KEYS, F.explode(_candidates("_t", "_flows", "_clens")).alias("_c")).select(*TEXT_KEYS, "_c.*")
    c = c.join(pats, K + ["_mf", "_mc"])
    return c.groupBy(*TEXT_KEYS, "fam", "_mf", "_mc").agg(F.max("_whole").alias("whole"))


def _by(cits: DataFrame, src: str, mode: str, fam: str = "input") -> DataFrame:
    if mode not in (SUBSTRING, TOKEN):
        raise ValueError(f"unknown citation mode: {mode!r}")
    c = cits.filter((F.col("src") == src) & (F.col("fam") == fam))
    c = c.filter("whole") if mode == TOKEN else c
    return c.select(*[F.col(k).alias(f"_c_{k}") for k in K], "k1", "k2", "_mf", "_mc")


def _on(left: DataFrame, pairs: dict[str, str]) -> Column:
    """Null-safe equality of left columns with citation columns (``{left: citation}``)."""
    return reduce(lambda a, b: a & b, [left[lc].eqNullSafe(F.col(cc)) for lc, cc in pairs.items()])


def output_filters(outputs: DataFrame, extra: Sequence[str] = ("reject", "reject_inner_join")) -> DataFrame:
    """Outputs reduced to one row per (K, output) with its filter and output-level flags."""
    cols = ["filter_expr", *extra]
    return outputs.groupBy(*K, "output").agg(F.max(F.struct(*cols)).alias("_o")).select(
        *K, "output", *[F.col(f"_o.{c}").alias(c) for c in cols]
    )


def _text(df: DataFrame, src: str, k1: str | Column, k2: str | Column | None, text: str | Column) -> DataFrame:
    def col(c: str | Column) -> Column:
        return F.col(c) if isinstance(c, str) else c

    return df.select(
        *K,
        F.lit(src).alias("src"),
        col(k1).cast("string").alias("k1"),
        (F.lit(None).cast("string") if k2 is None else col(k2).cast("string")).alias("k2"),
        col(text).alias("_t"),
    )


def _pattern(df: DataFrame, fam: str, flow: str, column: str) -> DataFrame:
    return df.select(*K, F.lit(fam).alias("fam"), F.col(flow).alias("_mf"), F.col(column).alias("_mc"))


# -- flat mappers ---------------------------------------------------------------


def flat_citations(inputs: DataFrame, outputs: DataFrame, variables: DataFrame) -> DataFrame:
    """All citations inside flat mappers, found in one scan of every expression and filter."""
    texts = reduce(
        DataFrame.unionByName,
        [
            _text(outputs.filter(non_empty("expression")), "out_expr", "output", "column_name", "expression"),
            _text(output_filters(outputs), "out_filter", "output", None, "filter_expr"),
            _text(variables, "var_expr", "var_name", None, "expression"),
            _text(inputs.filter(has_text("join_expr")), "in_join", "flow", "column_name", "join_expr"),
            _text(inputs.select(*K, "flow", "filter_expr").distinct(), "in_filter", "flow", "filter_expr", "filter_expr"),
        ],
    )
    patterns = _pattern(inputs, "input", "flow", "column_name").unionByName(_pattern(variables, "var", "var_table", "var_name"))
    return citations(texts, patterns)


class FlatLineage:
    """Lineage edges of flat mappers from one shared citation table."""

    def __init__(self, inputs: DataFrame, outputs: DataFrame, variables: DataFrame, cits: DataFrame | None = None,
                 mode: str = SUBSTRING):
        self.inputs, self.outputs, self.variables, self.mode = inputs, outputs, variables, mode
        self.cits = cits if cits is not None else flat_citations(inputs, outputs, variables)

    def _outs(self) -> DataFrame:
        return self.outputs.select(*K, "output", F.col("column_name").alias("output_column"), "expression", "reject",
                                   "reject_inner_join")

    def input_to_output(self) -> DataFrame:
        """Input columns cited by output column expressions."""
        c = _by(self.cits, "out_expr", self.mode)
        o = self._outs()
        j = o.join(c, _on(o, {**{k: f"_c_{k}" for k in K}, "output": "k1", "output_column": "k2"}))
        return j.select(*[o[k] for k in K], F.col("_mf").alias("flow"), F.col("_mc").alias("column_name"),
                        newlines_to_spaces(o["expression"]).alias("expression"), o["output"], o["output_column"],
                        o["reject"], o["reject_inner_join"])

    def input_to_output_filter(self) -> DataFrame:
        """Input columns cited by an output's filter, switched on or not."""
        c = _by(self.cits, "out_filter", self.mode)
        f = output_filters(self.outputs)
        j = f.join(c, _on(f, {**{k: f"_c_{k}" for k in K}, "output": "k1"}))
        return j.select(*[f[k] for k in K], F.col("_mf").alias("flow"), F.col("_mc").alias("column_name"),
                        newlines_to_spaces(f["filter_expr"]).alias("filter_expr"), f["output"], f["reject"],
                        f["reject_inner_join"])

    def input_to_join(self) -> DataFrame:
        """All pairs (x, y) of a mapper's join-key columns, with whether y's join expression cites x.

        x has a non-empty join expression and y one with a non-white-space
        character; the pairs are the defined result, so both sides are
        limited to join-key columns before the pairing.
        """
        x = self.inputs.filter(non_empty("join_expr")).select(*K, "flow", "column_name", "join_expr", "inner_join")
        y = self.inputs.filter(has_text("join_expr")).select(*K, F.col("flow").alias("join_flow"),
                                                             F.col("column_name").alias("join_column"))
        hits = _by(self.cits, "in_join", self.mode).select(
            *[F.col(f"_c_{k}").alias(f"_h_{k}") for k in K], "k1", "k2", "_mf", "_mc", F.lit(True).alias("_hit"))
        pairs = x.join(y, K)
        on = {**{k: f"_h_{k}" for k in K}, "join_flow": "k1", "join_column": "k2", "flow": "_mf", "column_name": "_mc"}
        j = pairs.join(hits, _on(pairs, on), "left")
        return j.select(*[pairs[k] for k in K], pairs["flow"], pairs["column_name"],
                        newlines_to_spaces(pairs["join_expr"]).alias("join_expr"), pairs["inner_join"],
                        F.coalesce(F.col("_hit"), F.lit(False)).alias("is_joined"), pairs["join_flow"], pairs["join_column"])

    def joining_inputs(self) -> DataFrame:
        """The keys of all x in ``input_to_join``, found without pairing columns."""
        mappers = self.inputs.filter(has_text("join_expr")).select(*K).distinct()
        return self.inputs.filter(non_empty("join_expr")).join(mappers, K, "left_semi").select(*INPUT_KEY)

    def input_to_input_filter(self) -> DataFrame:
        """Input columns cited by their own flow's filter, switched on or not."""
        c = _by(self.cits, "in_filter", self.mode).filter(F.col("_mf") == F.col("k1"))
        i = self.inputs.select(*K, "flow", "column_name", "filter_expr")
        j = i.join(c, _on(i, {**{k: f"_c_{k}" for k in K}, "flow": "k1", "column_name": "_mc", "filter_expr": "k2"}))
        return j.select(*[i[k] for k in K], i["flow"], i["column_name"], newlines_to_spaces(i["filter_expr"]).alias("filter_expr"))

    def input_to_variable(self) -> DataFrame:
        """Input columns cited by mapper variables."""
        c = _by(self.cits, "var_expr", self.mode)
        v = self.variables.select(*K, "var_table", "var_name", "expression")
        j = v.join(c, _on(v, {**{k: f"_c_{k}" for k in K}, "var_name": "k1"}))
        return j.select(*[v[k] for k in K], F.col("_mf").alias("flow"), F.col("_mc").alias("column_name"),
                        newlines_to_spaces(v["expression"]).alias("expression"),
                        F.concat(v["var_table"], F.lit("."), v["var_name"]).alias("variable"))

    def variable_to_output(self) -> DataFrame:
        """Mapper variables cited by output column expressions."""
        c = _by(self.cits, "out_expr", self.mode, fam="var")
        o = self._outs()
        j = o.join(c, _on(o, {**{k: f"_c_{k}" for k in K}, "output": "k1", "output_column": "k2"}))
        return j.select(*[o[k] for k in K], F.concat(F.col("_mf"), F.lit("."), F.col("_mc")).alias("variable"),
                        o["expression"], o["output_column"], o["output"], o["reject"], o["reject_inner_join"])

    def variable_to_output_filter(self) -> DataFrame:
        """Mapper variables cited by an output's filter, once per output."""
        c = _by(self.cits, "out_filter", self.mode, fam="var")
        f = output_filters(self.outputs)
        j = f.join(c, _on(f, {**{k: f"_c_{k}" for k in K}, "output": "k1"}))
        return j.select(*[f[k] for k in K], F.concat(F.col("_mf"), F.lit("."), F.col("_mc")).alias("variable"),
                        f["filter_expr"], f["output"], f["reject"], f["reject_inner_join"])

    def edge_tables(self) -> dict[str, DataFrame]:
        return {
            "input_to_output": self.input_to_output(),
            "input_to_output_filter": self.input_to_output_filter(),
            "input_to_join": self.input_to_join(),
            "input_to_input_filter": self.input_to_input_filter(),
            "input_to_variable": self.input_to_variable(),
            "variable_to_output": self.variable_to_output(),
            "variable_to_output_filter": self.variable_to_output_filter(),
        }

    def used(self) -> DataFrame:
        """Distinct input keys used by an output, a filter, a join (as x) or a variable."""
        parts = [
            self.input_to_output(), self.input_to_output_filter(), self.joining_inputs(),
            self.input_to_input_filter(), self.input_to_variable(),
        ]
        return reduce(DataFrame.unionByName, [p.select(*INPUT_KEY) for p in parts]).distinct()

    def unused_columns(self, count_join_refs: bool = False) -> DataFrame:
        """Distinct input columns that no output, filter, join or variable of the mapper uses.

        ``count_join_refs`` also counts a column cited by another input's
        join expression (the source of a lookup key) as used.
        """
        unused = _anti(self.inputs.select(*INPUT_KEY).distinct(), self.used(), INPUT_KEY)
        if count_join_refs:
            refs = _by(self.cits, "in_join", SUBSTRING).select(
                *[F.col(f"_c_{k}").alias(k) for k in K], F.col("_mf").alias("flow"), F.col("_mc").alias("column_name"))
            unused = _anti(unused, refs, INPUT_KEY)
        return unused

    def input_counts(self) -> DataFrame:
        return input_counts(self.inputs)


INPUT_KEY = K + ["flow", "column_name"]


def _anti(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    r = right.select(*cols).distinct()
    return left.join(r, reduce(lambda a, b: a & b, [left[c].eqNullSafe(r[c]) for c in cols]), "left_anti")


def input_counts(inputs: DataFrame) -> DataFrame:
    """Distinct non-null flows per mapper."""
    return inputs.groupBy(*K).agg(F.count_distinct("flow").cast("bigint").alias("nb_input"))


def _ref(*cols: str) -> Column:
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("."))
        parts.append(F.col(c))
    return F.concat(*parts)


def _edge(df: DataFrame, kind: str, source: Column, target: Column, expression: str) -> DataFrame:
    return df.select(*K, F.lit(kind).alias("edge_kind"), source.alias("source_ref"), target.alias("target_ref"),
                     F.col(expression).alias("expression"))


def flat_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """All flat-mapper edge kinds as one distinct edge list."""
    parts = [
        _edge(tables["input_to_output"], "input_output", _ref("flow", "column_name"), _ref("output", "output_column"), "expression"),
        _edge(tables["input_to_output_filter"], "input_output_filter", _ref("flow", "column_name"), F.col("output"), "filter_expr"),
        _edge(tables["input_to_join"].filter("is_joined"), "input_join", _ref("flow", "column_name"),
              _ref("join_flow", "join_column"), "join_expr"),
        _edge(tables["input_to_input_filter"], "input_input_filter", _ref("flow", "column_name"), F.col("flow"), "filter_expr"),
        _edge(tables["input_to_variable"], "input_variable", _ref("flow", "column_name"), F.col("variable"), "expression"),
        _edge(tables["variable_to_output"], "variable_output", F.col("variable"), _ref("output", "output_column"), "expression"),
        _edge(tables["variable_to_output_filter"], "variable_output_filter", F.col("variable"), F.col("output"), "filter_expr"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


# -- XML mappers ----------------------------------------------------------------


def xml_citations(inputs: DataFrame, outputs: DataFrame, variables: DataFrame) -> DataFrame:
    """All citations inside XML mappers, found in one scan of every expression, filter and input path."""
    texts = reduce(
        DataFrame.unionByName,
        [
            _text(outputs.filter(non_empty("expression")), "out_expr", "output", "xpath", "expression"),
            _text(output_filters(outputs, extra=()), "out_filter", "output", None, "filter_expr"),
            _text(variables, "var_expr", "var_name", None, "expression"),
            _text(inputs, "in_xpath", "flow", "xpath", "xpath"),
            _text(inputs.select(*K, "flow", "filter_expr").distinct(), "in_filter", "flow", "filter_expr", "filter_expr"),
        ],
    )
    return citations(texts, _pattern(inputs, "input", "flow", "column_name"))


class XmlLineage:
    """Lineage edges of XML mappers from one shared citation table."""

    def __init__(self, inputs: DataFrame, outputs: DataFrame, variables: DataFrame, cits: DataFrame | None = None,
                 mode: str = SUBSTRING):
        self.inputs, self.outputs, self.variables, self.mode = inputs, outputs, variables, mode
        self.cits = cits if cits is not None else xml_citations(inputs, outputs, variables)

    def _nodes(self, c: DataFrame) -> DataFrame:
        """Citations joined to every input node carrying the cited (flow, column name)."""
        n = self.inputs.select(*K, "flow", "column_name", "xpath")
        return n.join(c, _on(n, {**{k: f"_c_{k}" for k in K}, "flow": "_mf", "column_name": "_mc"}))

    def xml_input_to_output(self) -> DataFrame:
        """Input tree nodes cited by output node expressions."""
        o = self.outputs.select(*[F.col(k).alias(f"_o_{k}") for k in K], "output", F.col("xpath").alias("output_xpath"),
                                F.col("column_name").alias("output_column"), "expression")
        c = _by(self.cits, "out_expr", self.mode)
        c = c.join(o, _on(c, {**{f"_c_{k}": f"_o_{k}" for k in K}, "k1": "output", "k2": "output_xpath"}))
        j = self._nodes(c)
        return j.select(*[F.col(f"_o_{k}").alias(k) for k in K], "flow", "column_name", "xpath",
                        newlines_to_spaces("expression").alias("expression"), "output", "output_column", "output_xpath")

    def xml_input_to_output_filter(self) -> DataFrame:
        """Input tree nodes cited by an output tree's filter, for every filtered output tree."""
        f = output_filters(self.outputs, extra=()).select(*[F.col(k).alias(f"_o_{k}") for k in K], "output", "filter_expr")
        c = _by(self.cits, "out_filter", self.mode)
        c = c.join(f, _on(c, {**{f"_c_{k}": f"_o_{k}" for k in K}, "k1": "output"}))
        j = self._nodes(c)
        return j.select(*[F.col(f"_o_{k}").alias(k) for k in K], "flow", "column_name", "xpath",
                        newlines_to_spaces("filter_expr").alias("filter_expr"), "output")

    def xml_input_to_join(self) -> DataFrame:
        """Pairs (x, y): x has an expression and y's xpath contains x's flow.column; is_joined is true."""
        x = self.inputs.filter(non_empty("expression")).select(
            *[F.col(k).alias(f"_x_{k}") for k in K], F.col("flow").alias("_x_flow"),
            F.col("column_name").alias("_x_column"), F.col("expression").alias("_x_expression"))
        y = self.inputs.select(*[F.col(k).alias(f"_y_{k}") for k in K], F.col("flow").alias("join_flow"),
                               F.col("xpath").alias("_y_xpath"), F.col("column_name").alias("join_column"))
        c = _by(self.cits, "in_xpath", self.mode)
        c = c.join(x, _on(c, {**{f"_c_{k}": f"_x_{k}" for k in K}, "_mf": "_x_flow", "_mc": "_x_column"}))
        c = c.join(y, _on(c, {**{f"_c_{k}": f"_y_{k}" for k in K}, "k1": "join_flow", "k2": "_y_xpath"}))
        return c.select(*[F.col(f"_c_{k}").alias(k) for k in K], F.col("_x_flow").alias("flow"), F.col("_x_column").alias("column_name"),
                        newlines_to_spaces("_x_expression").alias("expression"), F.lit(True).alias("is_joined"),
                        "join_flow", "join_column").distinct()

    def xml_input_to_input_filter(self) -> DataFrame:
        """Input tree nodes cited by their own tree's filter."""
        c = _by(self.cits, "in_filter", self.mode).filter(F.col("_mf") == F.col("k1"))
        i = self.inputs.select(*K, "flow", "column_name", "xpath", "filter_expr")
        j = i.join(c, _on(i, {**{k: f"_c_{k}" for k in K}, "flow": "k1", "column_name": "_mc", "filter_expr": "k2"}))
        return j.select(*[i[k] for k in K], i["flow"], i["column_name"], i["xpath"],
                        newlines_to_spaces(i["filter_expr"]).alias("filter_expr"))

    def xml_input_to_variable(self) -> DataFrame:
        """Input tree nodes cited by mapper variables."""
        v = self.variables.select(*[F.col(k).alias(f"_v_{k}") for k in K], "var_table", "var_name", "expression")
        c = _by(self.cits, "var_expr", self.mode)
        c = c.join(v, _on(c, {**{f"_c_{k}": f"_v_{k}" for k in K}, "k1": "var_name"}))
        j = self._nodes(c)
        return j.select(*[F.col(f"_v_{k}").alias(k) for k in K], "flow", "column_name", "xpath",
                        newlines_to_spaces("expression").alias("expression"),
                        F.concat("var_table", F.lit("."), "var_name").alias("variable"))

    def edge_tables(self) -> dict[str, DataFrame]:
        return {
            "xml_input_to_output": self.xml_input_to_output(),
            "xml_input_to_output_filter": self.xml_input_to_output_filter(),
            "xml_input_to_join": self.xml_input_to_join(),
            "xml_input_to_input_filter": self.xml_input_to_input_filter(),
            "xml_input_to_variable": self.xml_input_to_variable(),
        }

    def unused_columns(self) -> DataFrame:
        """Distinct XML input (flow, column) keys used by no output, filter, join or variable of the mapper."""
        used = reduce(DataFrame.unionByName, [df.select(*INPUT_KEY) for df in self.edge_tables().values()]).distinct()
        return _anti(self.inputs.select(*INPUT_KEY).distinct(), used, INPUT_KEY)

    def input_counts(self) -> DataFrame:
        return input_counts(self.inputs)


def xml_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """All XML-mapper edge kinds as one distinct edge list."""
    parts = [
        _edge(tables["xml_input_to_output"], "input_output", _ref("flow", "column_name"), _ref("output", "output_column"), "expression"),
        _edge(tables["xml_input_to_output_filter"], "input_output_filter", _ref("flow", "column_name"), F.col("output"), "filter_expr"),
        _edge(tables["xml_input_to_join"], "input_join", _ref("flow", "column_name"), _ref("join_flow", "join_column"), "expression"),
        _edge(tables["xml_input_to_input_filter"], "input_input_filter", _ref("flow", "column_name"), F.col("flow"), "filter_expr"),
        _edge(tables["xml_input_to_variable"], "input_variable", _ref("flow", "column_name"), F.col("variable"), "expression"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
