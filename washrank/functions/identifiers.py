"""Column expressions that clean and classify raw pole identifiers.

Everything here is a ``Column -> Column`` function built from Spark's own
string functions, so the cascade runs inside whole-stage codegen with no
Python in the row path.  The cascade is:

1. ``normalize_id``: strip, map null words to NULL, drop one trailing
   ``.0``, delete white space and separators, upper-case.
2. A specific format as typed.
3. Nine digits once every look-alike letter is repaired.
4. A six-character mixed format with only its digit positions repaired.
5. A generic format as typed.
6. Otherwise the value is kept, labelled unrecognised, for audit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from washrank.config import WHITESPACE_CLASS, IdFormat, IdRules

_DEFAULT_RULES = IdRules()


def java_pattern(pattern: str) -> str:
    """A format pattern for Java regex: a digit is any Unicode decimal digit."""
    return pattern.replace("\\d", "\\p{Nd}")


def as_text(col: Column, data_type: T.DataType) -> Column:
    """Identifier text of a column of any type.

    Whole-valued floating numbers are cast through a wide decimal so that
    123456789.0 reads ``123456789.0`` rather than ``1.23456789E8``; the
    trailing ``.0`` then goes the way a typed ``.0`` goes.
    """
    if isinstance(data_type, T.StringType):
        return col
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        whole = F.when(col == F.floor(col), F.concat(col.cast("decimal(38,0)").cast("string"), F.lit(".0")))
        return whole.otherwise(col.cast("string"))
    return col.cast("string")


def normalize_id(col: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """Basic cleaning of a raw identifier; NULL when nothing usable is left.

    Plain letters and digits, as most identifiers are, have nothing to strip and
    skip the patterns that do."""
    ws = WHITESPACE_CLASS
    plain = F.when(~F.lower(col).isin(*rules.null_words), F.upper(col))
    stripped = F.regexp_replace(col, f"^[{ws}]+|[{ws}]+$", "")
    null_word = (stripped == F.lit("")) | F.lower(stripped).isin(*rules.null_words)
    no_suffix = F.regexp_replace(stripped, "\\.0$", "")
    seps = "".join("\\" + ch for ch in rules.separators)
    squeezed = F.upper(F.regexp_replace(no_suffix, f"[{ws}{seps}]", ""))
    cleaned = F.when(null_word, F.lit(None).cast("string")).otherwise(F.nullif(squeezed, F.lit("")))
    return F.when(col.rlike("^[0-9A-Za-z]+\\z"), plain).otherwise(cleaned)


def repair_ocr(col: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """Replace every look-alike letter by the digit it stands for."""
    return F.translate(col, rules.ocr_from, rules.ocr_to)


def _fits(col: Column, fmt: IdFormat) -> Column:
    return col.rlike(java_pattern(fmt.pattern))


def first_format(col: Column, formats: tuple[IdFormat, ...]) -> Column:
    """Name of the first format the whole value fits, else NULL."""
    out = F.lit(None).cast("string")
    for fmt in reversed(formats):
        out = F.when(_fits(col, fmt), F.lit(fmt.name)).otherwise(out)
    return out


def specific_format(col: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    return first_format(col, rules.specific)


def generic_format(col: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    return first_format(col, rules.generic)


def repair_numeric(col: Column, rules: IdRules = _DEFAULT_RULES) -> tuple[Column, Column]:
    """(repaired id, format name) for the first all-digit specific format the
    fully repaired value fits; both NULL when none fits."""
    candidate = repair_ocr(col, rules)
    value = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    for fmt in reversed([f for f in rules.specific if f.all_digits]):
        hit = _fits(candidate, fmt)
        value = F.when(hit, candidate).otherwise(value)
        label = F.when(hit, F.lit(fmt.name)).otherwise(label)
    return value, label


def _repair_positions(col: Column, length: int, positions: tuple[int, ...], rules: IdRules) -> Column:
    """Repair the given positions only, one substring per run of
    consecutive positions."""
    parts, i = [], 0
    while i < length:
        j = i
        repair = i in positions
        while j < length and (j in positions) == repair:
            j += 1
        piece = F.substring(col, i + 1, j - i)
        parts.append(repair_ocr(piece, rules) if repair else piece)
        i = j
    return F.concat(*parts)


def repair_mixed(col: Column, rules: IdRules = _DEFAULT_RULES) -> tuple[Column, Column]:
    """(repaired id, format name) for six-character mixed formats, repairing
    the digit positions only; the first format that fits wins."""
    value = F.lit(None).cast("string")
    label = F.lit(None).cast("string")
    mixed = [f for f in rules.specific if f.length is not None and f.digit_positions]
    for fmt in reversed(mixed):
        candidate = _repair_positions(col, fmt.length, fmt.digit_positions, rules)
        hit = (F.length(col) == fmt.length) & _fits(candidate, fmt)
        value = F.when(hit, candidate).otherwise(value)
        label = F.when(hit, F.lit(fmt.name)).otherwise(label)
    return value, label


def _cascade(rules: IdRules) -> list[tuple[str, object, object]]:
    """The ordered rules as (label, test, value) where test and value are
    functions of the normalized text; value None keeps the text."""
    steps: list[tuple[str, object, object]] = []
    for fmt in rules.specific:
        steps.append((fmt.name, lambda t, f=fmt: _fits(t, f), None))
    for fmt in rules.specific:
        if fmt.all_digits:
            steps.append((
                fmt.name + rules.repaired_suffix,
                lambda t, f=fmt: _fits(repair_ocr(t, rules), f),
                lambda t: repair_ocr(t, rules),
            ))
    for fmt in rules.specific:
        if fmt.length is not None and fmt.digit_positions:
            fix = (lambda t, f=fmt: _repair_positions(t, f.length, f.digit_positions, rules))
            steps.append((
                fmt.name + rules.repaired_suffix,
                lambda t, f=fmt, fix=fix: (F.length(t) == f.length) & _fits(fix(t), f),
                fix,
            ))
    for fmt in rules.generic:
        steps.append((fmt.name, lambda t, f=fmt: _fits(t, f), None))
    return steps


def cascade_labels(rules: IdRules = _DEFAULT_RULES) -> list[str]:
    """Labels by rule number: 0 is the NULL label, the last is unrecognised."""
    return [rules.null_label] + [s[0] for s in _cascade(rules)] + [rules.unknown_label]


def rule_number(t: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """Number of the first rule of the cascade that applies to normalized
    text ``t`` (0 for NULL)."""
    kind = F.when(t.isNull(), F.lit(0))
    for i, (_, test, _) in enumerate(_cascade(rules), start=1):
        kind = kind.when(test(t), F.lit(i))
    return kind.otherwise(F.lit(len(_cascade(rules)) + 1))


def rule_value(kind: Column, t: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """The canonical value for rule number ``kind`` of normalized text ``t``."""
    out = F.when(kind == 0, F.lit(None).cast("string"))
    for i, (_, _, value) in enumerate(_cascade(rules), start=1):
        if value is not None:
            out = out.when(kind == i, value(t))
    return out.otherwise(t)


def rule_label(kind: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """The format label for rule number ``kind``."""
    return F.element_at(F.array(*[F.lit(x) for x in cascade_labels(rules)]), kind + 1)


def classify_normalized(t: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """``struct(value, format)`` for an already normalized identifier."""
    kind = rule_number(t, rules)
    return F.struct(rule_value(kind, t, rules).alias("value"), rule_label(kind, rules).alias("format"))


def classify_id(col: Column, rules: IdRules = _DEFAULT_RULES) -> Column:
    """``struct(value, format)``: the canonical identifier and its label."""
    return classify_normalized(normalize_id(col, rules), rules)
