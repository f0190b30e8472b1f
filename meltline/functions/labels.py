"""Matching operation labels exactly or by prefix, byte for byte."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_match(label: Column | str, kind: str, text: str) -> Column:
    """True when ``label`` equals ``text`` (kind 'equals') or starts with it (kind 'prefix').

    No trimming, case folding or pattern syntax: a dot is a dot.
    """
    col = F.col(label) if isinstance(label, str) else label
    if kind == "equals":
        return col == F.lit(text)
    if kind == "prefix":
        return col.startswith(text)
    raise ValueError(f"unknown match kind {kind!r}")


def matched_rule(label: Column | str, labels: Sequence[str], prefixes: Sequence[str]) -> Column:
    """The tracked label equal to ``label``, else the first tracked prefix it starts with, else NULL."""
    col = F.col(label) if isinstance(label, str) else label
    expr = None
    for text, kind in [*[(t, "equals") for t in labels], *[(p, "prefix") for p in prefixes]]:
        cond = label_match(col, kind, text)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr
