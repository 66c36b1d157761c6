"""Near spellings by an equi-join, without comparing all pairs.

Two texts are one edit apart when one of them becomes the other by inserting,
deleting or replacing a single character.  Then deleting some character of one
gives the other itself, or gives what deleting one character of the other
gives.  So each text is entered whole and with each of its characters left out,
and near ones meet under a common entry; the edit distance settles the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(text: str) -> Column:
    """Hashes of a text and of all that one deletion makes of it."""

    def without(at: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text))))

    shorter = F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), without))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.coalesce(shorter, F.array().cast("array<bigint>"))))


def one_edit_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """All pairs of a value of ``left`` and one of ``right`` (a single text
    column each, names unlike) that are exactly one edit apart, once each.
    Characters are Unicode code points; NULL is near nothing."""
    (a,), (b,) = left.columns, right.columns
    entered = [df.distinct().filter(F.col(c).isNotNull()).select(c, F.explode(_entries(c)).alias("_entry")) for df, c in ((left, a), (right, b))]
    met = entered[0].join(entered[1], "_entry").select(a, b).distinct()
    return met.filter(F.levenshtein(a, b, 1) == 1)
