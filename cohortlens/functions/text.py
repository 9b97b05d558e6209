"""Case-insensitive term matching on free-text drug names and labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_any(text: Column, terms) -> Column:
    """TRUE when the lower-cased text contains one of the (lower-case) terms.

    A plain substring test: no trimming and no Unicode folding, so full-width
    letters do not match their ASCII forms.  Catalyst turns each test into a
    ``Contains`` predicate evaluated inside whole-stage code generation.
    """
    lowered = F.lower(text)
    return reduce(lambda a, b: a | b, [lowered.contains(t) for t in terms])


def starts_with_any(text: Column, prefixes) -> Column:
    """TRUE when the raw text starts with one of the prefixes (case-sensitive)."""
    return reduce(lambda a, b: a | b, [text.startswith(p) for p in prefixes])
