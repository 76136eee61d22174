"""Declared schemas of the XML artifacts read by the audit.

Every schema is declared, never inferred: inference would turn attribute
values such as ``007`` into numbers.  Attributes carry the ``_`` prefix that
``from_xml`` gives them, namespace prefixes are part of element and attribute
names, and repeated elements are arrays (an element that occurs once becomes
an array of one).  Every attribute is a nullable string; typing happens in
the loaders.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

#: Options shared by every ``from_xml`` call: keep leading and trailing
#: spaces of attribute values, and route malformed documents to ``CORRUPT``.
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": CORRUPT,
}

#: Default depth to which XML mapper trees are unrolled.  Deeper trees are
#: detected and trigger a re-parse with a deeper schema, so no node is lost.
DEFAULT_TREE_DEPTH = 24


def _s(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


def _arr(fields: list[T.StructField]) -> T.ArrayType:
    return T.ArrayType(T.StructType(fields))


ELEMENT_VALUE = _arr(_s("_elementRef", "_value"))

ELEMENT_PARAMETER = _arr(
    _s("_field", "_name", "_value", "_show")
    + [T.StructField("elementValue", ELEMENT_VALUE)]
)

CONTEXT_PARAMETER = _arr(
    _s(
        "_name",
        "_type",
        "_value",
        "_prompt",
        "_promptNeeded",
        "_comment",
        "_repositoryContextId",
        "_xmi:id",
    )
)

COLUMN = _arr(
    _s(
        "_name",
        "_type",
        "_sourceType",
        "_key",
        "_nullable",
        "_length",
        "_originalLength",
        "_precision",
        "_pattern",
        "_comment",
        "_usefulColumn",
        "_defaultValue",
    )
)

METADATA = _arr(_s("_connector", "_label", "_name") + [T.StructField("column", COLUMN)])

VAR_ENTRY = _arr(_s("_name", "_expression", "_type"))
INPUT_ENTRY = _arr(_s("_name", "_expression", "_type", "_nullable", "_operator"))
OUTPUT_ENTRY = _arr(_s("_name", "_expression", "_type", "_nullable"))

#: Attributes of one XML mapper tree node, at any depth.
TREE_NODE_ATTRS = (
    "_name",
    "_type",
    "_xpath",
    "_expression",
    "_filterOutGoingConnections",
    "_lookupOutgoingConnections",
    "_lookupIncomingConnections",
    "_outgoingConnections",
    "_incomingConnections",
    "_nodeType",
    "_main",
    "_defaultValue",
)


def tree_nodes_type(depth: int) -> T.ArrayType:
    """``nodes`` of a mapper tree with ``children`` unrolled ``depth`` levels.

    The innermost level keeps a one-field ``children`` array as a sentinel:
    when it is non-empty, the tree is deeper than ``depth``.
    """
    inner: T.DataType = _arr(_s("_xpath"))
    for _ in range(depth):
        inner = _arr(_s(*TREE_NODE_ATTRS) + [T.StructField("children", inner)])
    return inner


INPUT_TREE_ATTRS = (
    "_name",
    "_lookup",
    "_lookupMode",
    "_matchingMode",
    "_activateGlobalMap",
    "_activateCondensedTool",
    "_activateExpressionFilter",
    "_expressionFilter",
    "_filterIncomingConnections",
)
OUTPUT_TREE_ATTRS = (
    "_name",
    "_expression",
    "_type",
    "_nullable",
    "_allInOne",
    "_activateCondensedTool",
    "_activateExpressionFilter",
    "_expressionFilter",
    "_filterIncomingConnections",
)


def node_data_type(depth: int) -> T.ArrayType:
    return _arr(
        _s("_xsi:type")
        + [
            T.StructField("uiPropefties", _arr(_s("_shellMaximized"))),
            T.StructField(
                "varTables", _arr(_s("_name", "_sizeState") + [T.StructField("mapperTableEntries", VAR_ENTRY)])
            ),
            T.StructField(
                "inputTables",
                _arr(
                    _s(
                        "_name",
                        "_lookupMode",
                        "_matchingMode",
                        "_sizeState",
                        "_innerJoin",
                        "_persistent",
                        "_activateCondensedTool",
                        "_activateExpressionFilter",
                        "_expressionFilter",
                    )
                    + [T.StructField("mapperTableEntries", INPUT_ENTRY)]
                ),
            ),
            T.StructField(
                "outputTables",
                _arr(
                    _s(
                        "_name",
                        "_sizeState",
                        "_reject",
                        "_rejectInnerJoin",
                        "_activateCondensedTool",
                        "_activateExpressionFilter",
                        "_expressionFilter",
                    )
                    + [T.StructField("mapperTableEntries", OUTPUT_ENTRY)]
                ),
            ),
            T.StructField(
                "inputTrees", _arr(_s(*INPUT_TREE_ATTRS) + [T.StructField("nodes", tree_nodes_type(depth))])
            ),
            T.StructField(
                "outputTrees", _arr(_s(*OUTPUT_TREE_ATTRS) + [T.StructField("nodes", tree_nodes_type(depth))])
            ),
            T.StructField("connections", _arr(_s("_source", "_target", "_type"))),
        ]
    )


def job_document_type(depth: int = DEFAULT_TREE_DEPTH) -> T.StructType:
    """Schema of one job file (``<project>.<job>_<version>.item``)."""
    return T.StructType(
        [
            T.StructField(
                "context",
                _arr(_s("_name", "_confirmationNeeded") + [T.StructField("contextParameter", CONTEXT_PARAMETER)]),
            ),
            T.StructField(
                "parameters",
                _arr(
                    [
                        T.StructField("elementParameter", ELEMENT_PARAMETER),
                        T.StructField("routinesParameter", _arr(_s("_id", "_name"))),
                    ]
                ),
            ),
            T.StructField(
                "node",
                _arr(
                    _s(
                        "_componentName",
                        "_componentVersion",
                        "_offsetLabelX",
                        "_offsetLabelY",
                        "_posX",
                        "_posY",
                    )
                    + [
                        T.StructField("elementParameter", ELEMENT_PARAMETER),
                        T.StructField("metadata", METADATA),
                        T.StructField("nodeData", node_data_type(depth)),
                    ]
                ),
            ),
            T.StructField(
                "connection",
                _arr(
                    _s(
                        "_connectorName",
                        "_label",
                        "_lineStyle",
                        "_metaname",
                        "_offsetLabelX",
                        "_offsetLabelY",
                        "_source",
                        "_target",
                        "_outputId",
                    )
                    + [T.StructField("elementParameter", ELEMENT_PARAMETER)]
                ),
            ),
            T.StructField("subjob", _arr([T.StructField("elementParameter", ELEMENT_PARAMETER)])),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )


CONTEXT_TYPE_FIELDS = _s("_xmi:id", "_name", "_confirmationNeeded") + [
    T.StructField("contextParameter", CONTEXT_PARAMETER)
]

#: A context group file: ``ContextType`` is the root, or several sit under an
#: ``xmi:XMI`` root.  Both shapes parse with one schema: the root's own
#: attributes and parameters, plus nested ``talendfile:ContextType`` children.
CONTEXT_DOCUMENT = T.StructType(
    CONTEXT_TYPE_FIELDS
    + [
        T.StructField("talendfile:ContextType", _arr(CONTEXT_TYPE_FIELDS)),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

PROPERTY_DOCUMENT = T.StructType(
    [
        T.StructField(
            "TalendProperties:Property",
            _arr(
                _s(
                    "_xmi:id",
                    "_id",
                    "_label",
                    "_version",
                    "_displayName",
                    "_purpose",
                    "_description",
                    "_item",
                    "_statusCode",
                )
                + [T.StructField("additionalProperties", _arr(_s("_key", "_value")))]
            ),
        ),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

SCREENSHOT_DOCUMENT = T.StructType(
    [
        T.StructField("talendfile:ScreenshotsMap", _arr(_s("_key", "_value"))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

#: Columns of every file landing table.
LANDING = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_ts", T.TimestampNTZType()),
        T.StructField("captured_ts", T.TimestampNTZType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)
