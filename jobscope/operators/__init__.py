"""DataFrame operators: latest versions, raw-table builders, table maintenance, lineage and the call graph."""
