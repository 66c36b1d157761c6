"""Lookups of dirt levels and fault levels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from washrank.config import WHITESPACE_CLASS, ScoringRules

_DEFAULT = ScoringRules()


def _lookup(pairs: tuple[tuple[str, float], ...]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in pairs))


def strip_lower(col: Column) -> Column:
    """Lower-cased text without outer white space."""
    ws = WHITESPACE_CLASS
    return F.lower(F.regexp_replace(col, f"^[{ws}]+|[{ws}]+$", ""))


def dirt_score(level: Column, rules: ScoringRules = _DEFAULT) -> Column:
    """0-1 dirt score of an inspection level; NULL for unknown words.

    Case and outer white space do not matter; accents and inner spaces do.
    """
    return F.try_element_at(_lookup(rules.dirt_scale), strip_lower(level))


def severity_weight(level: Column, rules: ScoringRules = _DEFAULT) -> Column:
    """Severity weight of a fault level; unknown levels and NULL weigh the
    default."""
    return F.coalesce(
        F.try_element_at(_lookup(rules.severity_weights), strip_lower(level)),
        F.lit(float(rules.default_weight)),
    )


def level_is(level: Column, word: str) -> Column:
    """Lower-cased (not stripped) level equals ``word``; false for NULL."""
    return F.coalesce(F.lower(level) == F.lit(word), F.lit(False))
