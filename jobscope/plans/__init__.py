"""Whole jobs and queries: the parsed snapshot, raw stage, lineage jobs, incremental refresh, reference SQL."""
