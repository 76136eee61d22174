"""Column-level helpers: flags, integers, citations, versions, identities, images."""
from jobscope.functions.text import (
    cites,
    flag,
    flag_false_unless_true,
    flag_true_unless_false,
    has_text,
    newlines_to_spaces,
    non_empty,
    whole_number,
)
from jobscope.functions.versions import context_identity, job_identity, version_key

__all__ = [
    "cites",
    "context_identity",
    "flag",
    "flag_false_unless_true",
    "flag_true_unless_false",
    "has_text",
    "job_identity",
    "newlines_to_spaces",
    "non_empty",
    "version_key",
    "whole_number",
]
