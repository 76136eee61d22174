"""Parse artifact files into nested documents with Spark's ``from_xml``.

Job files become one nested row each: contexts, job parameters, routines,
nodes with parameters, schemas and mapper data, connections and subjobs.
XML mapper trees are recursive; Spark types are not, so the tree schema is
unrolled to a depth, with a sentinel level that marks trees deeper than the
schema so they can be parsed again, deeper.  The loaders of XML mapper
tables flatten each tree into a list of nodes carrying their position path
(``ord``) and ``depth``.

``from_xml`` does not read document type declarations, so files that have one
are first written out without it, with its entities and default attributes in place.
"""

from __future__ import annotations

from xml.parsers import expat
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobscope.schemas import (
    CONTEXT_DOCUMENT,
    DEFAULT_TREE_DEPTH,
    PROPERTY_DOCUMENT,
    SCREENSHOT_DOCUMENT,
    TREE_NODE_ATTRS,
    XML_OPTIONS,
    job_document_type,
)

#: One flattened tree node: position path, depth (1 = top level) and attributes.
FLAT_TREE_NODE = T.StructType(
    [T.StructField("ord", T.ArrayType(T.IntegerType())), T.StructField("depth", T.IntegerType())]
    + [T.StructField(a, T.StringType()) for a in TREE_NODE_ATTRS]
)
FLAT_TREE_NODES = T.ArrayType(FLAT_TREE_NODE)


def without_doctype(content: str) -> str:
    """The same document with its own entities replaced and its default attributes written out.

    The parser stops at entities that multiply to more than a hundred times the file.
    """
    out: list[str] = []
    parser = expat.ParserCreate("utf-8")
    parser.buffer_text = True
    parser.StartElementHandler = lambda name, attrs: out.append(f"<{name}{''.join(f' {k}={_quoted(v)}' for k, v in attrs.items())}>")
    parser.EndElementHandler = lambda name: out.append(f"</{name}>")
    parser.CharacterDataHandler = lambda text: out.append(escape(text, {"\r": "&#13;"}))
    parser.Parse(content.encode("utf-8"), True)
    return "".join(out)


def _quoted(value: str) -> str:
    return quoteattr(value, {"\n": "&#10;", "\r": "&#13;", "\t": "&#9;"})


@F.pandas_udf(T.StringType())
def _without_doctype(content: pd.Series) -> pd.Series:
    return content.map(without_doctype, na_action="ignore")


def _plain(content: str) -> Column:
    """The text to parse; only files with a document type declaration are sent to Python."""
    text = F.col(content)
    return F.coalesce(_without_doctype(F.when(F.contains(text, F.lit("<!DOCTYPE")), text)), text)


def _empty_flat() -> Column:
    return F.array().cast(FLAT_TREE_NODES)


def _flat_level(nodes: Column, prefix: Column, depth: int, remaining: int) -> Column:
    """Nodes of this level and, recursively, of the levels below, each with its ``ord`` path."""

    def here(n: Column, i: Column) -> Column:
        return F.struct(
            F.concat(prefix, F.array(i.cast("int"))).alias("ord"),
            F.lit(depth).alias("depth"),
            *[n[a].alias(a) for a in TREE_NODE_ATTRS],
        )

    level = F.transform(nodes, here)
    if remaining <= 1:
        return F.coalesce(level, _empty_flat())

    def below(n: Column, i: Column) -> Column:
        return _flat_level(n["children"], F.concat(prefix, F.array(i.cast("int"))), depth + 1, remaining - 1)

    return F.coalesce(F.concat(level, F.flatten(F.transform(nodes, below))), _empty_flat())


def _overflows(nodes: Column, remaining: int) -> Column:
    """True when some node sits below the unrolled depth (the sentinel level is non-empty)."""
    if remaining <= 1:
        return F.coalesce(F.exists(nodes, lambda n: F.coalesce(F.size(n["children"]) > 0, F.lit(False))), F.lit(False))
    return F.coalesce(F.exists(nodes, lambda n: _overflows(n["children"], remaining - 1)), F.lit(False))


def flatten_tree_nodes(nodes: Column, depth: int) -> Column:
    """Flat list of every node of one tree (``nodes`` unrolled ``depth`` levels), in any order.

    Each entry carries ``ord``, the path of child positions from the top
    level; sorting by ``ord`` gives document (pre-)order.
    """
    return _flat_level(nodes, F.array().cast("array<int>"), 1, depth)


def tree_depth(nodes_type: T.DataType) -> int:
    """Number of unrolled levels in a tree ``nodes`` type (the sentinel level excluded)."""
    depth = 0
    t = nodes_type
    while isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StructType):
        names = t.elementType.fieldNames()
        if "children" not in names:
            break
        depth += 1
        t = t.elementType["children"].dataType
    return depth


def tree_overflow(doc: Column, depth: int) -> Column:
    """True when any mapper tree of the document is deeper than the unrolled schema."""

    def trees_over(trees: Column) -> Column:
        return F.coalesce(F.exists(trees, lambda t: _overflows(t["nodes"], depth)), F.lit(False))

    def nd_over(d: Column) -> Column:
        return trees_over(d["inputTrees"]) | trees_over(d["outputTrees"])

    return F.coalesce(
        F.exists(doc["node"], lambda n: F.coalesce(F.exists(n["nodeData"], nd_over), F.lit(False))), F.lit(False)
    )


def parse_job_documents(files: DataFrame, content: str = "content", depth: int = DEFAULT_TREE_DEPTH) -> DataFrame:
    """Add ``doc`` (the parsed job document) and ``tree_overflow``.

    Mapper trees stay nested, unrolled ``depth`` levels; ``tree_overflow``
    tells that a file holds a deeper tree and must be parsed with a deeper
    schema.  ``files`` must hold well-formed job files (see
    ``landings.reject_reason``).
    """
    parsed = F.from_xml(_plain(content), job_document_type(depth), XML_OPTIONS)
    return files.withColumn("doc", parsed).withColumn("tree_overflow", tree_overflow(F.col("doc"), depth))


def parse_context_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``environments``: every ContextType element, the root or nested under it, in document order."""
    files = files.withColumn("_text", _plain(content))
    doc = F.from_xml(F.col("_text"), CONTEXT_DOCUMENT, XML_OPTIONS)
    root_is_context = F.col("_text").rlike(r"(?s)^\s*(?:<\?.*?\?>\s*|<!--.*?-->\s*)*+<talendfile:ContextType[\s/>]")
    root_env = F.struct(doc["_xmi:id"].alias("_xmi:id"), doc["_name"].alias("_name"),
                        doc["_confirmationNeeded"].alias("_confirmationNeeded"),
                        doc["contextParameter"].alias("contextParameter"))
    nested = F.coalesce(doc["talendfile:ContextType"], F.array().cast(T.ArrayType(root_env_type())))
    envs = F.when(root_is_context, F.concat(F.array(root_env), nested)).otherwise(nested)
    return files.withColumn("environments", envs).drop("_text")


def root_env_type() -> T.StructType:
    return T.StructType([f for f in CONTEXT_DOCUMENT.fields if f.name in ("_xmi:id", "_name", "_confirmationNeeded", "contextParameter")])


def parse_property_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``properties``: the TalendProperties:Property elements of each file, in order."""
    doc = F.from_xml(_plain(content), PROPERTY_DOCUMENT, XML_OPTIONS)
    return files.withColumn("properties", doc["TalendProperties:Property"])


def parse_screenshot_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """Add ``images``: the talendfile:ScreenshotsMap elements (key, value) of each file, in order."""
    doc = F.from_xml(_plain(content), SCREENSHOT_DOCUMENT, XML_OPTIONS)
    return files.withColumn("images", doc["talendfile:ScreenshotsMap"])
