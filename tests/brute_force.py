"""Plain-Python statements of the audit rules, used to check the Spark jobs on small data.

Everything here is deliberately simple and sequential: read the landing
tables with pandas, walk each file with ElementTree, and build rows in loops.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pandas as pd

NS = {
    "talendfile": "platform:/resource/org.talend.model/model/TalendFile.xsd",
    "xmi": "http://www.omg.org/XMI",
    "xsi": "http://www.w3.org/2001/XMLSchema-instance",
}
XSI_TYPE = "{%s}type" % NS["xsi"]


def latest_captures(df: pd.DataFrame) -> dict[str, str | None]:
    """path -> content of its latest capture."""
    out = {}
    for path, g in df.groupby("path", dropna=False):
        row = g.sort_values("captured_ts").iloc[-1]
        out[path] = None if pd.isna(row["content"]) else row["content"]
    return out


def parse(content):
    if content is None or not content.strip():
        return None
    try:
        return ET.fromstring(content.encode("utf-8"))
    except ET.ParseError:
        return None


def job_identity(path: str, suffix: str = ".item"):
    name = path.rsplit("/", 1)[-1]
    if "." not in name:
        return name, None, None
    project, rest = name.split(".", 1)
    rest = rest.replace(suffix, "")
    if "_" in rest:
        job, version = rest.rsplit("_", 1)
    else:
        job, version = "", rest
    return project, job, version


def version_sort_key(v: str):
    parts = v.split(".")
    if all(re.fullmatch(r"[0-9]+", p) for p in parts):
        return (1, tuple(int(p) for p in parts), "")
    return (0, (), v)


def latest_jobs(job_items: pd.DataFrame):
    """(project, job) -> (version, path, root element, candidate count)."""
    cands = defaultdict(list)
    for path, content in latest_captures(job_items).items():
        project, job, version = job_identity(path)
        if not job:
            continue
        root = parse(content)
        if root is None:
            continue
        cands[(project, job)].append((version, path, root))
    out = {}
    for key, lst in cands.items():
        best = max(lst, key=lambda t: (version_sort_key(t[0]), [-ord(c) for c in t[1]]))
        top = [t for t in lst if version_sort_key(t[0]) == version_sort_key(best[0])]
        pick = min(top, key=lambda t: t[1])
        out[key] = (pick[0], pick[1], pick[2], len(lst))
    return out


def flag(v):
    return True if v == "true" else False if v == "false" else None


def whole(v):
    if v is None or not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def nodes_of(root):
    """(node_no, component, node element, active)."""
    out = []
    for i, node in enumerate(root.findall("node"), start=1):
        comp = None
        for p in node.findall("elementParameter"):
            if p.get("field") == "TEXT" and p.get("name") == "UNIQUE_NAME":
                comp = p.get("value")
                break
        active = not any(
            p.get("field") == "CHECK" and p.get("name") == "ACTIVATE" and p.get("value") == "false"
            for p in node.findall("elementParameter")
        )
        out.append((i, comp, node, active))
    return out


def keyed(rows, key_len):
    """Keep the later row for each key (the first ``key_len`` fields)."""
    d = {}
    for r in rows:
        d[r[:key_len]] = r
    return list(d.values())


def component_parameters(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None:
                continue
            for p in node.findall("elementParameter"):
                rows.append((project, job, comp, p.get("name"), node.get("componentName"), p.get("field"),
                             flag(p.get("show")), p.get("value"), run_ts))
    return keyed(rows, 4)


def map_inputs(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tMap":
                continue
            for nd in node.findall("nodeData"):
                for t in nd.findall("inputTables"):
                    for e in t.findall("mapperTableEntries"):
                        rows.append((project, job, comp, t.get("name"), e.get("name"), "tMap", t.get("lookupMode"),
                                     t.get("matchingMode"), t.get("sizeState"), e.get("type"), flag(e.get("nullable")),
                                     e.get("expression"), e.get("operator"), flag(t.get("activateExpressionFilter")),
                                     t.get("expressionFilter"), flag(t.get("activateCondensedTool")),
                                     flag(t.get("innerJoin")), flag(t.get("persistent")), run_ts))
    return keyed(rows, 5)


def map_outputs(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tMap":
                continue
            for nd in node.findall("nodeData"):
                for t in nd.findall("outputTables"):
                    if not t.get("name"):
                        continue
                    for e in t.findall("mapperTableEntries"):
                        rows.append((project, job, comp, t.get("name"), e.get("name"), "tMap", t.get("sizeState"),
                                     flag(t.get("activateCondensedTool")), flag(t.get("reject")),
                                     flag(t.get("rejectInnerJoin")), e.get("expression"), e.get("type"),
                                     flag(e.get("nullable")), flag(t.get("activateExpressionFilter")),
                                     t.get("expressionFilter"), run_ts))
    return keyed(rows, 5)


def map_variables(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tMap":
                continue
            vts = [vt for nd in node.findall("nodeData") for vt in nd.findall("varTables")]
            uis = [u for nd in node.findall("nodeData") for u in nd.findall("uiPropefties")]
            if not vts:
                continue
            vt = vts[0]
            shell = flag(uis[0].get("shellMaximized")) if uis else None
            for e in vt.findall("mapperTableEntries"):
                rows.append((project, job, comp, e.get("name"), "tMap", vt.get("name"), vt.get("sizeState"),
                             e.get("expression"), e.get("type"), shell, run_ts))
    return keyed(rows, 4)


def _walk(el, depth):
    yield el, depth
    for ch in el.findall("children"):
        yield from _walk(ch, depth + 1)


def xml_map_outputs(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tXMLMap":
                continue
            for nd in node.findall("nodeData"):
                for t in nd.findall("outputTrees"):
                    for top in t.findall("nodes"):
                        for x, _ in _walk(top, 1):
                            rows.append((project, job, comp, t.get("name"), x.get("xpath"), x.get("name"), x.get("type"),
                                         "tXMLMap", x.get("filterOutGoingConnections"), x.get("incomingConnections"),
                                         x.get("expression"), t.get("activateCondensedTool") == "true",
                                         t.get("activateExpressionFilter") == "true", t.get("expressionFilter"),
                                         t.get("filterIncomingConnections"), run_ts))
    return keyed(rows, 5)


def cites(e, a, b):
    return e is not None and a is not None and b is not None and f"{a}.{b}" in e


def cites_token(e, a, b):
    if e is None or a is None or b is None:
        return False
    needle = f"{a}.{b}"
    start = e.find(needle)
    while start >= 0:
        end = start + len(needle)
        before = e[start - 1] if start > 0 else ""
        after = e[end] if end < len(e) else ""
        if not (before and (before.isalnum() or before in "_.")) and not (after and (after.isalnum() or after == "_")):
            return True
        start = e.find(needle, start + 1)
    return False


def unused_columns(inputs, outputs, variables, token=False):
    """Rows of (project, job, component, flow, column_name) used by nothing in their mapper."""
    c = cites_token if token else cites
    by_k = defaultdict(lambda: {"in": [], "out": [], "var": []})
    for r in inputs:
        by_k[r[:3]]["in"].append(r)
    for r in outputs:
        by_k[r[:3]]["out"].append(r)
    for r in variables:
        by_k[r[:3]]["var"].append(r)
    unused = set()
    for k, g in by_k.items():
        ys = [y for y in g["in"] if y[11] is not None and y[11].strip()]
        for x in g["in"]:
            flow, col = x[3], x[4]
            used = any(c(o[10], flow, col) for o in g["out"] if o[10])
            used |= any(c(o[14], flow, col) for o in g["out"])
            used |= bool(x[11]) and bool(ys)
            used |= c(x[14], flow, col)
            used |= any(c(v[7], flow, col) for v in g["var"])
            if not used:
                unused.add(x[:5])
    return unused


def xml_map_inputs(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tXMLMap":
                continue
            for nd in node.findall("nodeData"):
                for t in nd.findall("inputTrees"):
                    for x in t.findall("nodes"):
                        rows.append((project, job, comp, t.get("name"), x.get("xpath"), x.get("name"), x.get("type"),
                                     "tXMLMap", x.get("filterOutGoingConnections"), x.get("lookupOutgoingConnections"),
                                     x.get("outgoingConnections"), x.get("lookupIncomingConnections"), x.get("expression"),
                                     t.get("lookupMode"), t.get("matchingMode"), flag(t.get("activateCondensedTool")),
                                     flag(t.get("activateExpressionFilter")), flag(t.get("activateGlobalMap")),
                                     t.get("expressionFilter"), t.get("filterIncomingConnections"), flag(t.get("lookup")),
                                     run_ts))
    return keyed(rows, 5)


def connections(jobs, run_ts):
    rows = set()
    for (project, job), (_, _, root, _) in jobs.items():
        for c in root.findall("connection"):
            for p in c.findall("elementParameter"):
                rows.add((project, job, c.get("source"), c.get("target"), c.get("label"), p.get("name"),
                          c.get("connectorName"), c.get("lineStyle"), c.get("metaname"), whole(c.get("offsetLabelX")),
                          whole(c.get("offsetLabelY")), whole(c.get("outputId")), p.get("field"), p.get("value"),
                          p.get("show") == "true", run_ts))
    return list(rows)


def table_parameter_cells(jobs, run_ts):
    """Cells of TABLE parameters numbered as one sequential pass over each job states the rule."""
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        starts_so_far = 0
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None:
                continue
            for p in node.findall("elementParameter"):
                if p.get("field") != "TABLE" or p.get("name") == "TRIM_COLUMN":
                    continue
                cells = p.findall("elementValue")
                if not cells:
                    continue
                first_ref = cells[0].get("elementRef")
                label = None
                for i, c in enumerate(cells):
                    value = c.get("value")
                    value = None if value is None else value.replace('"', "")
                    if c.get("elementRef") == first_ref:
                        label = value
                        if i > 0:
                            starts_so_far += 1
                    rows.append((project, job, comp, p.get("name"), starts_so_far + 1, label, c.get("elementRef"), value,
                                 node.get("componentName"), whole(node.get("posX")), whole(node.get("posY")), run_ts))
    return rows


XMI_ID = "{http://www.omg.org/XMI}id"
CONTEXT_TYPE = "{%s}ContextType" % NS["talendfile"]
SHOTS = "{%s}ScreenshotsMap" % NS["talendfile"]


def context_identity(path: str):
    name = path.rsplit("/", 1)[-1]
    stem = name.rsplit(".", 1)[0] if "." in name else name
    group, version = stem.rsplit("_", 1) if "_" in stem else (stem, "unknown")
    parts = path.split("/")
    return (parts[1] if len(parts) > 1 else None), group, version


def _latest_by(captures, ident, job_style=False):
    best = {}
    for path, content in captures.items():
        project, name, version = ident(path)
        root = parse(content)
        if root is None or (job_style and not name):
            continue
        key = (project, name)
        cand = (version_sort_key(version), path)
        if key not in best or (cand[0] > best[key][0][0]) or (cand[0] == best[key][0][0] and path < best[key][0][1]):
            best[key] = (cand, root)
    return {k: root for k, (_, root) in best.items()}


def context_variables(context_items, run_ts):
    rows = []
    for (project, group), root in _latest_by(latest_captures(context_items), context_identity).items():
        envs = ([root] if root.tag == CONTEXT_TYPE else []) + root.findall(CONTEXT_TYPE)
        for env in envs:
            for v in env.findall("contextParameter"):
                rows.append((project, group, env.get("name"), v.get("name"), v.get("prompt"),
                             v.get("promptNeeded") != "false", v.get("type"), v.get("value"), v.get("comment"),
                             v.get(XMI_ID), run_ts))
    return keyed(rows, 4)


def _image_size(value):
    import base64
    import binascii
    import struct

    if not value:
        return None
    try:
        data = base64.b64decode(value, validate=True)
    except (binascii.Error, ValueError):
        return None
    if data[:8] == b"\x89PNG\r\n\x1a\n" and len(data) >= 24:
        return struct.unpack(">II", data[16:24])
    if data[:6] in (b"GIF87a", b"GIF89a") and len(data) >= 10:
        return struct.unpack("<HH", data[6:10])
    return None


def screenshots(screenshot_files, run_ts):
    rows = []
    latest = _latest_by(latest_captures(screenshot_files), lambda p: job_identity(p, ".screenshot"), job_style=True)
    for (project, job), root in latest.items():
        for m in root.findall(SHOTS):
            size = _image_size(m.get("value"))
            if size:
                rows.append((project, job, m.get("key"), m.get("value"), size[0], size[1], run_ts))
    return keyed(rows, 3)


def component_schemas(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None:
                continue
            for m in node.findall("metadata"):
                for c in m.findall("column"):
                    rows.append((project, job, comp, m.get("connector"), m.get("name"), c.get("name"),
                                 node.get("componentName"), m.get("label"), c.get("comment"), flag(c.get("key")),
                                 whole(c.get("length")), flag(c.get("nullable")), c.get("pattern"), whole(c.get("precision")),
                                 c.get("sourceType"), c.get("type"), flag(c.get("usefulColumn")),
                                 whole(c.get("originalLength")), c.get("defaultValue"), run_ts))
    return keyed(rows, 6)


def job_parameters(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for ps in root.findall("parameters"):
            for p in ps.findall("elementParameter"):
                rows.append((project, job, p.get("field"), p.get("name"), flag(p.get("show")), p.get("value"), run_ts))
    return keyed(rows, 4)


def subjobs(jobs, run_ts):
    rows = set()
    for (project, job), (_, _, root, _) in jobs.items():
        for sj in root.findall("subjob"):
            for p in sj.findall("elementParameter"):
                if p.get("name") in ("UNIQUE_NAME", "SUBJOB_TITLE"):
                    rows.add((project, job, p.get("name"), p.get("value"), run_ts))
    return list(rows)


def job_contexts(jobs):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for env in root.findall("context"):
            for v in env.findall("contextParameter"):
                rows.append((project, job, env.get("name"), v.get("name"), v.get("prompt"),
                             v.get("promptNeeded") != "false", v.get("type"), v.get("value"), v.get("comment"),
                             v.get("repositoryContextId")))
    return keyed(rows, 4)


def mapper_links(jobs):
    rows = set()
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None:
                continue
            for nd in node.findall("nodeData"):
                for link in nd.findall("connections"):
                    rows.add((project, job, comp, link.get("source"), link.get("target"), link.get("type")))
    return list(rows)


def xml_input_to_output(inputs, outputs):
    """inputs: rows of xml_map_inputs; outputs: rows of xml_map_outputs (as the Spark tables order them)."""
    rows = set()
    for i in inputs:
        for o in outputs:
            if i[:3] == o[:3] and o[10] and cites(o[10], i[3], i[5]):
                rows.add((*i[:3], i[3], i[5], i[4], o[10].replace("\n", " "), o[3], o[5], o[4]))
    return rows


def xml_unused_columns(inputs, outputs, variables):
    used = set()
    filters = {}
    for o in outputs:
        filters.setdefault((*o[:3], o[3]), o[13])
    for i in inputs:
        k, flow, col = i[:3], i[3], i[5]
        hit = any(o[:3] == k and o[10] and cites(o[10], flow, col) for o in outputs)
        hit |= any(key[:3] == k and cites(f, flow, col) for key, f in filters.items())
        hit |= bool(i[12]) and any(y[:3] == k and y[4] is not None and f"{flow}.{col}" in y[4] for y in inputs)
        hit |= cites(i[18], flow, col)
        hit |= any(v[:3] == k and cites(v[7], flow, col) for v in variables)
        if hit:
            used.add((*k, flow, col))
    return {(*i[:3], i[3], i[5]) for i in inputs} - used


def xml_map_variables(jobs, run_ts):
    rows = []
    for (project, job), (_, _, root, _) in jobs.items():
        for _, comp, node, active in nodes_of(root):
            if not active or comp is None or node.get("componentName") != "tXMLMap":
                continue
            vts = [vt for nd in node.findall("nodeData") for vt in nd.findall("varTables")]
            if not vts:
                continue
            vt = vts[0]
            for e in vt.findall("mapperTableEntries"):
                rows.append((project, job, comp, e.get("name"), "tXMLMap", vt.get("name"), vt.get("sizeState"),
                             e.get("expression"), e.get("type"), run_ts))
    return keyed(rows, 4)


def input_to_join(inputs):
    """All (x, y) pairs of a mapper: x with a non-empty join expression, y with a non-blank one."""
    rows = []
    for x in inputs:
        if not x[11]:
            continue
        for y in inputs:
            if y[:3] != x[:3] or y[11] is None or not y[11].strip():
                continue
            rows.append((*x[:3], x[3], x[4], x[11].replace("\n", " "), x[16], cites(y[11], x[3], x[4]), y[3], y[4]))
    return rows


def context_group_details(context_items, run_ts):
    """From all variables: the comment of the last environment that defines each."""
    return keyed([(r[0], r[1], r[3], r[8], run_ts) for r in _every_context_variable(context_items)], 3)


def _every_context_variable(context_items):
    for (project, group), root in _latest_by(latest_captures(context_items), context_identity).items():
        for env in ([root] if root.tag == CONTEXT_TYPE else []) + root.findall(CONTEXT_TYPE):
            for v in env.findall("contextParameter"):
                yield (project, group, env.get("name"), v.get("name"), None, None, None, None, v.get("comment"))


DOC_ATTRIBUTES = ("purpose", "description", "version", "statusCode", "item", "displayName")


def _latest_docs(property_files, contexts):
    """(project, name, path, Property elements) of the latest documentation files of one kind."""
    captures = {p: c for p, c in latest_captures(property_files).items() if (p.split("/")[2:3] == ["context"]) == contexts}
    ident = context_identity if contexts else lambda p: job_identity(p, ".properties")
    best = {}
    for path, content in captures.items():
        project, name, version = ident(path)
        root = parse(content)
        if root is None or (not contexts and not name):
            continue
        rank = version_sort_key(version)
        held = best.get((project, name))
        if held is None or rank > held[0] or (rank == held[0] and path < held[1]):
            best[(project, name)] = (rank, path, root)
    return [(*key, path, [e for e in root.iter() if e.tag.endswith("}Property")]) for key, (_, path, root) in best.items()]


def context_group_docs(property_files):
    rows = []
    for project, _, _, elements in sorted(_latest_docs(property_files, True), key=lambda r: r[2]):
        rows += [(project, e.get("label"), *map(e.get, DOC_ATTRIBUTES), e.get("id")) for e in elements]
    return keyed(rows, 2)


def job_docs(property_files):
    return [(project, job, *map(found[0].get, DOC_ATTRIBUTES)) for project, job, _, found in _latest_docs(property_files, False) if found]


def library_imports(parameters):
    return [
        (project, job, component, name, value, run_ts)
        for project, job, component, name, _, _, _, value, run_ts in parameters
        if name in ("IMPORT", "LIBRARY") and ("Java" in component or "tLibraryLoad" in component) and value is not None and "//" not in value
    ]


def job_routines(jobs, run_ts):
    found = {}
    for (project, job), (_, _, root, _) in jobs.items():
        for r in root.findall("parameters/routinesParameter"):
            found[(project, job, r.get("id"), r.get("name"), run_ts)] = True
    return list(found)
