"""Readers of the audit inputs: file landings, XML documents, CSV exports, directory scans and databases."""
