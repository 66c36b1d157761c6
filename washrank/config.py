"""Frozen configuration for identifier rules, scoring scales, model and plan.

Every constant that decides a result lives here, so a data team changes a
rule in one place and every job picks it up.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


# Unicode white space, as Python's str.isspace() defines it: the ASCII
# controls tab to carriage return, the file/group/record/unit separators,
# space, next-line, no-break space, Ogham space, the en quad to hair space
# block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.  Written out so the Java and
# DuckDB regex engines agree on it.
WHITESPACE_CLASS = (
    "\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"
)


@dataclass(frozen=True)
class IdFormat:
    """A named identifier format.

    ``digit_positions`` lists the zero-based positions that must be digits;
    when given, a value of ``length`` characters may be repaired in those
    positions only.  ``all_digits`` marks formats that are digits throughout
    and may be repaired character by character.
    """

    name: str
    pattern: str
    all_digits: bool = False
    length: int | None = None
    digit_positions: tuple[int, ...] = ()


@dataclass(frozen=True)
class IdRules:
    """How raw identifiers are cleaned and classified."""

    # Words that mean "no value", compared after stripping and lower-casing.
    null_words: tuple[str, ...] = ("nan", "none", "null", "n/a", "-")
    # Separators deleted from inside an identifier (besides white space).
    separators: str = "-._/"
    # Look-alike letters and the digit each stands for when a digit is due.
    ocr_from: str = "OoIiLSB"
    ocr_to: str = "0011158"
    # Specific formats, tried first and in this order.
    specific: tuple[IdFormat, ...] = (
        IdFormat("5DIGITOS_1LETRA", r"^\d{5}[A-Z]$", length=6, digit_positions=(0, 1, 2, 3, 4)),
        IdFormat("9DIGITOS", r"^\d{9}$", all_digits=True),
        IdFormat("1LETRA_5DIGITOS", r"^[A-Z]\d{5}$", length=6, digit_positions=(1, 2, 3, 4, 5)),
    )
    # Fallback formats, never repaired.
    generic: tuple[IdFormat, ...] = (
        IdFormat("GENERICO_NUMERICO", r"^\d{6,12}$", all_digits=True),
        IdFormat("GENERICO_ALFANUM", r"^[A-Z0-9]{4,12}$"),
    )
    null_label: str = "NULO"
    repaired_suffix: str = "_CORREGIDO_OCR"
    unknown_label: str = "NO_RECONOCIDO"


@dataclass(frozen=True)
class TableDef:
    """An input table: its ordered candidate identifier columns and its
    event-id and event-time columns (None for the register)."""

    name: str
    id_columns: tuple[str, ...]
    event_id: str | None = None
    event_time: str | None = None


REGISTER = "poles"
TABLES: tuple[TableDef, ...] = (
    TableDef("poles", ("code", "alt_code")),
    TableDef("washes", ("code", "alt_code"), "wash_id", "washed_at"),
    TableDef("inspections", ("code", "alt_code"), "inspection_id", "inspected_at"),
    TableDef("faults", ("code", "alt_code"), "fault_id", "fault_at"),
)
EVENT_TABLES: tuple[TableDef, ...] = TABLES[1:]


def table_def(name: str) -> TableDef:
    for t in TABLES:
        if t.name == name:
            return t
    raise KeyError(name)


@dataclass(frozen=True)
class ScoringRules:
    """Scales and weights of the observed priority score."""

    # Dirt level words and their 0-1 dirt score.
    dirt_scale: tuple[tuple[str, float], ...] = (
        ("limpio", 0.0),
        ("bajo", 0.25),
        ("leve", 0.25),
        ("medio", 0.5),
        ("moderado", 0.5),
        ("alto", 0.85),
        ("severo", 0.85),
        ("critico", 1.0),
        ("muy_sucio", 1.0),
    )
    # Fault severity weights; any other level weighs ``default_weight``.
    severity_weights: tuple[tuple[str, float], ...] = (("bajo", 1.0), ("critico", 3.0))
    default_weight: float = 1.0
    low_level: str = "bajo"
    critical_level: str = "critico"
    # e-folding time of the fault recency weight, in days.
    decay_days: float = 365.0
    rate_weight: float = 0.7
    risk_weight: float = 0.3
    n_bins: int = 10
    # Provenance labels of the reset time of an inspection.
    source_wash: str = "lavado_previo"
    source_install: str = "fecha_instalacion"
    source_none: str = "sin_referencia"


@dataclass(frozen=True)
class ModelRules:
    """Boosted-tree settings and the feature lists."""

    categorical: tuple[str, ...] = ("asset_type", "district", "grid")
    numeric: tuple[str, ...] = (
        "age_days",
        "wash_debt_days",
        "slope",
        "n_low_faults",
        "n_critical_faults",
        "risk_score",
        "n_inspections",
    )
    target: str = "target_score"
    n_trees: int = 300
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_per_leaf: int = 20
    n_folds: int = 5
    seed: int = 42
    impute_groups: tuple[str, ...] = ("district", "asset_type")
    min_labeled: int = 30
    source_observed: str = "historico"
    source_model: str = "modelo"


@dataclass(frozen=True)
class PlanRules:
    daily_capacity: int = 120
    horizon_days: int = 30

    @property
    def k(self) -> int:
        return self.daily_capacity * self.horizon_days


@dataclass(frozen=True)
class Area:
    """Where the utility works, in degrees, and how near to a pole's position
    a report must have been made to belong to it."""

    lat: tuple[float, float] = (-13.0, -11.0)
    lon: tuple[float, float] = (-78.0, -76.0)
    reach_m: float = 30.0
    earth_radius_m: float = 6_371_000.0


@dataclass(frozen=True)
class Settings:
    """Everything a run needs; one scoring date for the whole run."""

    as_of: dt.datetime = dt.datetime(2025, 7, 1)
    tables: tuple[TableDef, ...] = TABLES
    ids: IdRules = field(default_factory=IdRules)
    scoring: ScoringRules = field(default_factory=ScoringRules)
    model: ModelRules = field(default_factory=ModelRules)
    plan: PlanRules = field(default_factory=PlanRules)
    area: Area = field(default_factory=Area)


DEFAULT = Settings()
