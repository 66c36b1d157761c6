"""Reference SQL (DuckDB dialect) for the jobs of :mod:`washrank.jobs` whose result can be
stated exactly.  Each statement reads the input tables registered as views
under their own names; the tests compare the Spark jobs with it.

The identifier cascade is written once as SQL fragments and spliced into
the statements that need it.
"""

from __future__ import annotations

from washrank.config import DEFAULT, WHITESPACE_CLASS

_WS = WHITESPACE_CLASS
_R = DEFAULT.ids
_OCR = f"'{_R.ocr_from}', '{_R.ocr_to}'"
_D = r"\p{Nd}"
AS_OF = "TIMESTAMP '2025-07-01 00:00:00'"
LABELS = (
    "['NULO', '5DIGITOS_1LETRA', '9DIGITOS', '1LETRA_5DIGITOS', '9DIGITOS_CORREGIDO_OCR', "
    "'5DIGITOS_1LETRA_CORREGIDO_OCR', '1LETRA_5DIGITOS_CORREGIDO_OCR', 'GENERICO_NUMERICO', "
    "'GENERICO_ALFANUM', 'NO_RECONOCIDO']"
)


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^[{_WS}]+|[{_WS}]+$', '', 'g')"


def norm(c: str) -> str:
    s = _strip(c)
    return (
        f"(CASE WHEN {s} = '' OR lower({s}) IN ('nan', 'none', 'null', 'n/a', '-') THEN NULL "
        f"ELSE nullif(upper(regexp_replace(regexp_replace({s}, '\\.0$', ''), '[{_WS}\\-._/]', '', 'g')), '') END)"
    )


def _mix1(t: str) -> str:
    return f"translate(substr({t}, 1, 5), {_OCR}) || substr({t}, 6, 1)"


def _mix2(t: str) -> str:
    return f"substr({t}, 1, 1) || translate(substr({t}, 2, 5), {_OCR})"


def kind(t: str) -> str:
    return (
        f"(CASE WHEN {t} IS NULL THEN 0 "
        f"WHEN regexp_full_match({t}, '{_D}{{5}}[A-Z]') THEN 1 "
        f"WHEN regexp_full_match({t}, '{_D}{{9}}') THEN 2 "
        f"WHEN regexp_full_match({t}, '[A-Z]{_D}{{5}}') THEN 3 "
        f"WHEN regexp_full_match(translate({t}, {_OCR}), '{_D}{{9}}') THEN 4 "
        f"WHEN length({t}) = 6 AND regexp_full_match({_mix1(t)}, '{_D}{{5}}[A-Z]') THEN 5 "
        f"WHEN length({t}) = 6 AND regexp_full_match({_mix2(t)}, '[A-Z]{_D}{{5}}') THEN 6 "
        f"WHEN regexp_full_match({t}, '{_D}{{6,12}}') THEN 7 "
        f"WHEN regexp_full_match({t}, '[A-Z0-9]{{4,12}}') THEN 8 "
        f"ELSE 9 END)"
    )


def value(t: str, k: str) -> str:
    return (
        f"(CASE WHEN {k} = 0 THEN NULL WHEN {k} = 4 THEN translate({t}, {_OCR}) "
        f"WHEN {k} = 5 THEN {_mix1(t)} WHEN {k} = 6 THEN {_mix2(t)} ELSE {t} END)"
    )


def label(k: str) -> str:
    return f"({LABELS})[{k} + 1]"


def cleaned(source: str, cols: tuple[str, ...] = ("code", "alt_code")) -> str:
    """``source`` (a table or parenthesised query) with ``{c}_clean``,
    ``{c}_format`` per column and ``resolved_id``, ``id_source``,
    ``id_format``."""
    n = ", ".join(f"{norm(c)} AS {c}__n" for c in cols)
    k = ", ".join(f"{kind(c + '__n')} AS {c}__k" for c in cols)
    v = ", ".join(f"{value(c + '__n', c + '__k')} AS {c}_clean, {label(c + '__k')} AS {c}_format" for c in cols)
    resolved = "coalesce(" + ", ".join(f"{c}_clean" for c in cols) + ")"
    source_col = "CASE " + " ".join(f"WHEN {c}_clean IS NOT NULL THEN '{c}'" for c in cols) + " END"
    fmt = "CASE " + " ".join(f"WHEN {c}_clean IS NOT NULL THEN {c}_format" for c in cols) + " ELSE 'NULO' END"
    return (
        f"(SELECT *, {resolved} AS resolved_id, {source_col} AS id_source, {fmt} AS id_format FROM "
        f"(SELECT *, {v} FROM (SELECT *, {k} FROM (SELECT *, {n} FROM {source}))))"
    )


BRIDGE = f"(SELECT DISTINCT resolved_id, resolved_id AS asset_id FROM {cleaned('poles')} WHERE resolved_id IS NOT NULL)"


def linked(table: str, distinct: bool = False) -> str:
    src = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    return f"(SELECT c.*, b.asset_id FROM {cleaned(src)} c LEFT JOIN {BRIDGE} b ON c.resolved_id = b.resolved_id)"


def days(a: str, b: str) -> str:
    return f"CAST(floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0) AS BIGINT)"


RAW_CODES = (
    "(SELECT code AS raw_code FROM poles UNION ALL SELECT alt_code FROM poles "
    "UNION ALL SELECT code FROM washes UNION ALL SELECT alt_code FROM washes "
    "UNION ALL SELECT code FROM inspections UNION ALL SELECT alt_code FROM inspections "
    "UNION ALL SELECT code FROM faults UNION ALL SELECT alt_code FROM faults)"
)
NORMALIZED = f"(SELECT DISTINCT {norm('raw_code')} AS normalized FROM {RAW_CODES} WHERE raw_code IS NOT NULL)"

NORMALIZE_CODE_SQL = f"SELECT DISTINCT raw_code, {norm('raw_code')} AS normalized FROM {RAW_CODES} WHERE raw_code IS NOT NULL"

REPAIR_OCR_DIGITS_SQL = (
    f"SELECT normalized, translate(normalized, {_OCR}) AS repaired FROM "
    f"(SELECT DISTINCT {norm('c')} AS normalized FROM (SELECT code AS c FROM washes UNION ALL SELECT alt_code FROM washes)) "
    "WHERE normalized IS NOT NULL"
)

MATCH_CODE_FORMAT_SQL = (
    "SELECT normalized, "
    f"CASE WHEN regexp_full_match(normalized, '{_D}{{5}}[A-Z]') THEN '5DIGITOS_1LETRA' "
    f"WHEN regexp_full_match(normalized, '{_D}{{9}}') THEN '9DIGITOS' "
    f"WHEN regexp_full_match(normalized, '[A-Z]{_D}{{5}}') THEN '1LETRA_5DIGITOS' END AS specific_format, "
    f"CASE WHEN regexp_full_match(normalized, '{_D}{{6,12}}') THEN 'GENERICO_NUMERICO' "
    f"WHEN regexp_full_match(normalized, '[A-Z0-9]{{4,12}}') THEN 'GENERICO_ALFANUM' END AS generic_format "
    f"FROM {NORMALIZED} WHERE normalized IS NOT NULL"
)

REPAIR_NUMERIC_CODE_SQL = (
    f"SELECT normalized, CASE WHEN regexp_full_match(translate(normalized, {_OCR}), '{_D}{{9}}') "
    f"THEN translate(normalized, {_OCR}) END AS repaired_id FROM {NORMALIZED} WHERE normalized IS NOT NULL"
)

REPAIR_MIXED_CODE_SQL = (
    f"SELECT normalized, "
    f"CASE WHEN regexp_full_match({_mix1('normalized')}, '{_D}{{5}}[A-Z]') THEN {_mix1('normalized')} "
    f"WHEN regexp_full_match({_mix2('normalized')}, '[A-Z]{_D}{{5}}') THEN {_mix2('normalized')} END AS repaired_id, "
    f"CASE WHEN regexp_full_match({_mix1('normalized')}, '{_D}{{5}}[A-Z]') THEN '5DIGITOS_1LETRA' "
    f"WHEN regexp_full_match({_mix2('normalized')}, '[A-Z]{_D}{{5}}') THEN '1LETRA_5DIGITOS' END AS repaired_format "
    f"FROM {NORMALIZED} WHERE normalized IS NOT NULL AND length(normalized) = 6"
)

CLASSIFY_CODE_SQL = (
    f"SELECT raw_code, raw_code_clean AS clean_id, raw_code_format AS id_format FROM "
    f"{cleaned(f'(SELECT DISTINCT raw_code FROM {RAW_CODES})', ('raw_code',))}"
)

CLEAN_REGISTER_IDS_SQL = f"SELECT code, alt_code, code_clean, code_format, alt_code_clean, alt_code_format FROM {cleaned('poles')}"

RESOLVE_EVENT_IDS_SQL = f"SELECT wash_id, resolved_id, id_source, id_format FROM {cleaned('(SELECT DISTINCT * FROM washes)')}"

CANONICAL_IDS_SQL = f"SELECT resolved_id, asset_id FROM {BRIDGE}"

ATTACH_ASSET_ID_SQL = f"SELECT fault_id, resolved_id, asset_id FROM {linked('faults', distinct=True)}"

UNMATCHED_EVENTS_SQL = (
    f"SELECT 'washes' AS source_table, wash_id AS event_id, resolved_id FROM {linked('washes', True)} WHERE asset_id IS NULL "
    f"UNION ALL SELECT 'inspections', inspection_id, resolved_id FROM {linked('inspections', True)} WHERE asset_id IS NULL "
    f"UNION ALL SELECT 'faults', fault_id, resolved_id FROM {linked('faults', True)} WHERE asset_id IS NULL"
)

POLE_INSTALL_DATES_SQL = (
    f"SELECT resolved_id AS asset_id, max(installed_at) AS installed_at, count(*) AS n_register_rows "
    f"FROM {cleaned('poles')} WHERE resolved_id IS NOT NULL GROUP BY resolved_id"
)

DUPLICATE_REGISTER_IDS_SQL = (
    f"SELECT resolved_id AS asset_id, count(*) AS n_rows, count(DISTINCT installed_at) AS n_install_dates, "
    f"count(DISTINCT code) AS n_spellings FROM {cleaned('poles')} WHERE resolved_id IS NOT NULL "
    "GROUP BY resolved_id HAVING count(*) >= 2"
)

_ALL_KEYED = (
    f"(SELECT 'poles' AS table_name, resolved_id, id_source, code_format, alt_code_format, resolved_id AS asset_id FROM {cleaned('poles')} "
    f"UNION ALL SELECT 'washes', resolved_id, id_source, code_format, alt_code_format, asset_id FROM {linked('washes')} "
    f"UNION ALL SELECT 'inspections', resolved_id, id_source, code_format, alt_code_format, asset_id FROM {linked('inspections')} "
    f"UNION ALL SELECT 'faults', resolved_id, id_source, code_format, alt_code_format, asset_id FROM {linked('faults')})"
)

MATCH_RATE_SQL = (
    "SELECT table_name, count(*) FILTER (WHERE asset_id IS NULL) AS unmatched, count(*) AS n_rows, "
    "coalesce(100.0 * count(*) FILTER (WHERE asset_id IS NULL) / nullif(count(*), 0), 0.0) AS unmatched_pct "
    f"FROM {_ALL_KEYED} GROUP BY table_name"
)

ID_PROFILE_SQL = (
    "SELECT table_name, count(*) AS n_rows, count(*) FILTER (WHERE resolved_id IS NULL) AS null_ids, "
    "coalesce(round_even(100.0 * count(*) FILTER (WHERE resolved_id IS NULL) / nullif(count(*), 0) * 100, 0) / 100, 0.0) AS null_pct, "
    f"count(DISTINCT resolved_id) AS distinct_ids FROM {_ALL_KEYED} GROUP BY table_name"
)

DOMINANT_ID_SOURCE_SQL = (
    "WITH t(table_name) AS (VALUES ('poles'), ('washes'), ('inspections'), ('faults')), "
    f"c AS (SELECT table_name, id_source, count(*) AS n FROM {_ALL_KEYED} WHERE id_source IS NOT NULL GROUP BY ALL), "
    "b AS (SELECT table_name, arg_min(id_source, (-n, id_source)) AS dominant_source, max(n) AS n_rows FROM c GROUP BY table_name) "
    "SELECT t.table_name, b.dominant_source, coalesce(b.n_rows, 0) AS n_rows FROM t LEFT JOIN b USING (table_name)"
)

ID_FORMAT_REPORT_SQL = (
    f"WITH d AS ({DOMINANT_ID_SOURCE_SQL}), "
    f"r AS (SELECT k.table_name, CASE d.dominant_source WHEN 'code' THEN k.code_format WHEN 'alt_code' THEN k.alt_code_format END AS id_format "
    f"FROM {_ALL_KEYED} k JOIN d USING (table_name)) "
    "SELECT table_name, id_format, count(*) AS n_rows, "
    "round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY table_name) * 100, 0) / 100 AS pct "
    "FROM r GROUP BY table_name, id_format"
)

UNMATCHED_SAMPLE_SQL = (
    f"SELECT table_name, CAST(position AS INTEGER) AS position, resolved_id FROM ("
    f"SELECT source_table AS table_name, resolved_id, row_number() OVER (PARTITION BY source_table ORDER BY resolved_id) AS position "
    f"FROM (SELECT DISTINCT source_table, resolved_id FROM ({UNMATCHED_EVENTS_SQL}) WHERE resolved_id IS NOT NULL)) "
    "WHERE position <= 15"
)

def _dirt(c: str) -> str:
    return (
    f"CASE lower({_strip(c)}) "
    "WHEN 'limpio' THEN 0.0 WHEN 'bajo' THEN 0.25 WHEN 'leve' THEN 0.25 WHEN 'medio' THEN 0.5 "
    "WHEN 'moderado' THEN 0.5 WHEN 'alto' THEN 0.85 WHEN 'severo' THEN 0.85 WHEN 'critico' THEN 1.0 "
    "WHEN 'muy_sucio' THEN 1.0 END"
    )


def _weight(c: str) -> str:
    return f"CASE lower({_strip(c)}) WHEN 'critico' THEN 3.0 ELSE 1.0 END"

DIRT_SCORE_SQL = f"SELECT dirt_level, CAST({_dirt('dirt_level')} AS DOUBLE) AS dirt_score FROM (SELECT DISTINCT dirt_level FROM inspections)"

FAULT_WEIGHT_SQL = f"SELECT fault_level, CAST({_weight('fault_level')} AS DOUBLE) AS weight FROM (SELECT DISTINCT fault_level FROM faults)"

def _recency(src: str) -> str:
    return (
        f"(SELECT *, exp(-CAST(CASE WHEN days < 0 THEN 0 ELSE days END AS DOUBLE) / 365.0) AS recency, "
        f"CAST({_weight('fault_level')} AS DOUBLE) AS weight FROM "
        f"(SELECT *, {days('fault_at', AS_OF)} AS days FROM {src}))"
    )

FAULT_RECENCY_WEIGHT_SQL = (
    "SELECT fault_id, days, recency, weight * recency AS decayed FROM "
    + _recency("(SELECT DISTINCT * FROM faults)")
)

_PRIOR = (
    f"(SELECT i.inspection_id, i.asset_id, i.inspected_at, i.dirt_level, "
    f"(SELECT max(w.washed_at) FROM {linked('washes')} w WHERE w.asset_id = i.asset_id AND w.washed_at <= i.inspected_at) AS prior "
    f"FROM {linked('inspections')} i)"
)

LATEST_PRIOR_WASH_SQL = f"SELECT inspection_id, asset_id, prior AS reset_at FROM {_PRIOR}"

_INSTALLS = f"({POLE_INSTALL_DATES_SQL})"

_AGES = (
    f"(SELECT p.inspection_id, p.asset_id, p.inspected_at, p.dirt_level, coalesce(p.prior, d.installed_at) AS reset_at, "
    f"{days('coalesce(p.prior, d.installed_at)', 'p.inspected_at')} AS days_since_reset, "
    "CASE WHEN p.prior IS NOT NULL THEN 'lavado_previo' WHEN d.installed_at IS NOT NULL THEN 'fecha_instalacion' "
    f"ELSE 'sin_referencia' END AS reset_source FROM {_PRIOR} p LEFT JOIN {_INSTALLS} d ON p.asset_id = d.asset_id)"
)

INSPECTION_AGES_SQL = f"SELECT * FROM {_AGES}"

_USABLE = (
    f"(SELECT inspection_id, asset_id, days_since_reset, dirt_score FROM "
    f"(SELECT *, CAST({_dirt('dirt_level')} AS DOUBLE) AS dirt_score FROM {_AGES}) "
    "WHERE asset_id IS NOT NULL AND days_since_reset IS NOT NULL AND dirt_score IS NOT NULL)"
)

USABLE_INSPECTIONS_SQL = f"SELECT * FROM {_USABLE}"

_SOILING = (
    "(SELECT asset_id, round_even(CASE WHEN max(days_since_reset) > min(days_since_reset) THEN "
    "greatest(regr_slope(dirt_score, CAST(days_since_reset AS DOUBLE)), 0.0) END * 1e12, 0) / 1e12 AS slope, "
    "count(*) AS n_inspections, avg(dirt_score) AS dirt_mean, max(dirt_score) AS dirt_max, "
    f"max(days_since_reset) AS max_days_since_reset FROM {_USABLE} GROUP BY asset_id)"
)

SOILING_RATE_SQL = f"SELECT * FROM {_SOILING}"


def _pct(value: str, table: str, out: str) -> str:
    return (
        f"(SELECT *, CASE WHEN {value} IS NULL THEN NULL ELSE "
        f"((rank() OVER (ORDER BY {value}) - 1) + (count(*) OVER (PARTITION BY {value}) + 1) / 2.0) "
        f"/ count({value}) OVER () END AS {out} FROM {table})"
    )


RATE_PERCENTILE_SQL = f"SELECT asset_id, slope, CASE WHEN slope IS NULL THEN NULL ELSE rate_score END AS rate_score FROM {_pct('slope', _SOILING, 'rate_score')}"

_FAULTS_LINKED = f"(SELECT * FROM {linked('faults')} WHERE asset_id IS NOT NULL)"

FAULT_COUNTS_SQL = (
    "SELECT asset_id, count(*) AS n_faults, count(*) FILTER (WHERE lower(fault_level) = 'bajo') AS n_low_faults, "
    f"count(*) FILTER (WHERE lower(fault_level) = 'critico') AS n_critical_faults FROM {_FAULTS_LINKED} GROUP BY asset_id"
)

_RISK_BASE = (
    "(SELECT asset_id, count(*) FILTER (WHERE lower(fault_level) = 'bajo') AS n_low_faults, "
    "count(*) FILTER (WHERE lower(fault_level) = 'critico') AS n_critical_faults, "
    f"coalesce(sum(weight * recency), 0.0) AS decayed_sum FROM {_recency(_FAULTS_LINKED)} GROUP BY asset_id)"
)

_RISK = (
    "(SELECT asset_id, n_low_faults, n_critical_faults, decayed_sum, "
    "CASE WHEN max(q) OVER () > 0 THEN pct ELSE 0.0 END AS risk_score FROM "
    + _pct("q", f"(SELECT *, round_even(decayed_sum * 1e12, 0) / 1e12 AS q FROM {_RISK_BASE})", "pct")
    + ")"
)

FAULT_RISK_SQL = f"SELECT * FROM {_RISK}"


def _bins(table: str, value: str, out: str) -> str:
    """``table`` with ``out``: the 1-based decile bin of ``value`` with
    NumPy's linear interpolation between order statistics."""
    return (
        f"(WITH v AS (SELECT {value} AS x, row_number() OVER (ORDER BY {value}) - 1 AS i FROM {table} WHERE {value} IS NOT NULL), "
        "n AS (SELECT count(*) AS n FROM v), "
        "p AS (SELECT k, CASE WHEN k = 10 THEN 1.0 ELSE (CAST(k AS DOUBLE) * CAST(0.1 AS DOUBLE) * 100.0) / 100.0 END AS p FROM range(0, 11) r(k)), "
        "h AS (SELECT k, (n - 1) * p AS h, CAST(floor((n - 1) * p) AS BIGINT) AS lo, least(CAST(floor((n - 1) * p) AS BIGINT) + 1, n - 1) AS hi FROM p, n WHERE n > 0), "
        "e AS (SELECT DISTINCT CASE WHEN h.h - h.lo >= 0.5 THEN b.x - (b.x - a.x) * (1 - (h.h - h.lo)) ELSE a.x + (b.x - a.x) * (h.h - h.lo) END AS edge "
        "FROM h JOIN v a ON a.i = h.lo JOIN v b ON b.i = h.hi), "
        "m AS (SELECT count(*) AS n_edges FROM e) "
        f"SELECT t.*, CASE WHEN t.{value} IS NULL OR m.n_edges < 2 THEN NULL ELSE "
        f"greatest(1, (SELECT count(*) FROM e WHERE e.edge < t.{value})) END AS {out} FROM {table} t, m)"
    )


_TARGET_BASE = (
    f"(SELECT s.asset_id, s.slope, s.n_inspections, s.dirt_mean, s.max_days_since_reset, "
    "coalesce(r.n_low_faults, 0) AS n_low_faults, coalesce(r.n_critical_faults, 0) AS n_critical_faults, "
    "coalesce(r.risk_score, 0.0) AS risk_score, s.rate_score, "
    "0.7 * coalesce(s.rate_score, 0.0) + 0.3 * coalesce(r.risk_score, 0.0) AS target_score "
    f"FROM {_pct('slope', _SOILING, 'rate_score')} s LEFT JOIN {_RISK} r ON s.asset_id = r.asset_id)"
)

_TARGET = _bins(_TARGET_BASE, "target_score", "target_priority")

PRIORITY_TARGET_SQL = (
    "SELECT asset_id, slope, n_inspections, dirt_mean, max_days_since_reset, n_low_faults, n_critical_faults, "
    f"risk_score, rate_score, target_score, target_priority FROM {_TARGET}"
)

PLAN_FROM_TARGET_SQL = (
    "SELECT plan_order, asset_id, target_score, target_priority, (plan_order - 1) // 120 + 1 AS plan_day FROM ("
    "SELECT *, row_number() OVER (ORDER BY target_score DESC NULLS LAST, asset_id ASC NULLS LAST) AS plan_order "
    f"FROM {_TARGET}) WHERE plan_order <= 3600"
)

FAULT_RISK_ALL_POLES_SQL = (
    "SELECT b.asset_id, coalesce(r.n_low_faults, 0) AS n_low_faults, coalesce(r.n_critical_faults, 0) AS n_critical_faults, "
    "coalesce(r.decayed_sum, 0.0) AS decayed_sum, coalesce(r.risk_score, 0.0) AS risk_score, "
    f"s.asset_id IS NOT NULL AS has_usable_inspection FROM {BRIDGE} b LEFT JOIN {_RISK} r ON b.asset_id = r.asset_id "
    f"LEFT JOIN {_SOILING} s ON b.asset_id = s.asset_id"
)

CURRENT_WASH_DEBT_SQL = (
    "SELECT b.asset_id, w.last_wash_at, "
    f"{days('coalesce(w.last_wash_at, d.installed_at)', AS_OF)} AS debt_days, "
    "CASE WHEN w.last_wash_at IS NOT NULL THEN 'lavado' WHEN d.installed_at IS NOT NULL THEN 'instalacion' END AS debt_source "
    f"FROM {BRIDGE} b LEFT JOIN (SELECT asset_id, max(washed_at) AS last_wash_at FROM {linked('washes')} "
    f"WHERE asset_id IS NOT NULL AND washed_at <= {AS_OF} GROUP BY asset_id) w ON b.asset_id = w.asset_id "
    f"LEFT JOIN {_INSTALLS} d ON b.asset_id = d.asset_id"
)

FAULT_WASH_AGE_SQL = (
    "SELECT fault_id, asset_id, last_wash_at, " + days("last_wash_at", "fault_at") + " AS days_since_wash, "
    f"CAST({_weight('fault_level')} AS DOUBLE) AS weight FROM ("
    f"SELECT f.*, (SELECT max(w.washed_at) FROM {linked('washes')} w WHERE w.asset_id = f.asset_id AND w.washed_at <= f.fault_at) AS last_wash_at "
    f"FROM {linked('faults', True)} f)"
)

CREW_MONTHLY_WASHES_SQL = (
    "SELECT crew, date_trunc('month', washed_at) AS month, count(*) AS n_washes, count(asset_id) AS n_linked, "
    f"count(DISTINCT asset_id) AS n_poles FROM {linked('washes', True)} GROUP BY ALL"
)



def _target_at(cut: str) -> str:
    """The priority target as of ``cut``, from what was logged before it."""
    known = ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE logged_at < {cut})" for t in ("washes", "inspections", "faults"))
    return f"(WITH {known} {PRIORITY_TARGET_SQL.replace(AS_OF, cut)})"


def _backtest(year: int) -> str:
    """One cutoff of the backtest: the target from what was logged before it,
    held against what happened in the year after it and was logged since."""
    cut, end = (f"TIMESTAMP '{y}-01-01 00:00:00'" for y in (year, year + 1))

    def later(table: str, time: str, columns: str) -> str:
        inside = f"logged_at >= {cut} AND {time} >= {cut} AND {time} < {end}"
        return f"(SELECT asset_id, {columns} FROM {linked(table)} WHERE asset_id IS NOT NULL AND {inside} GROUP BY asset_id)"

    faults = later("faults", "fault_at", f"bool_or({_weight('fault_level')} = 3) AS critical")
    dirt = later("inspections", "inspected_at", f"sum({_dirt('dirt_level')}) AS dirt, count({_dirt('dirt_level')}) AS n")
    return (
        f"SELECT {cut} AS cutoff, target_priority, count(*) AS n_poles, count(critical) AS n_faulted, "
        "count(*) FILTER (critical) AS n_critical, count(critical) / count(*) AS fault_rate, "
        "CASE WHEN sum(n) > 0 THEN sum(dirt) / sum(n) END AS mean_dirt "
        f"FROM {_target_at(cut)} t "
        f"LEFT JOIN {faults} f ON t.asset_id = f.asset_id LEFT JOIN {dirt} d ON t.asset_id = d.asset_id GROUP BY target_priority"
    )


BACKTEST_PRIORITY_SQL = " UNION ALL ".join(_backtest(year) for year in (2022, 2023, 2024, 2025))


def _placed(table: str, key: str) -> str:
    """Usable positions, with exchanged latitudes and longitudes put right."""
    straight, swapped = ("{} BETWEEN -13 AND -11 AND {} BETWEEN -78 AND -76".format(*c) for c in (("lat", "lon"), ("lon", "lat")))
    return (
        f"(SELECT DISTINCT {key} AS k, CASE WHEN {straight} THEN lat ELSE lon END AS lat, CASE WHEN {straight} THEN lon ELSE lat END AS lon "
        f"FROM {table} WHERE {key} IS NOT NULL AND (({straight}) OR ({swapped})))"
    )


_METRES = (
    "2 * 6371000 * asin(least(1.0, sqrt(pow(sin((radians(q.lat) - radians(p.lat)) / 2), 2) + cos(radians(p.lat)) * cos(radians(q.lat)) "
    "* pow(sin((radians(q.lon) - radians(p.lon)) / 2), 2))))"
)

RECOVER_UNMATCHED_EVENTS_SQL = (
    f"WITH u AS ({UNMATCHED_EVENTS_SQL}), keys AS MATERIALIZED (SELECT asset_id FROM {BRIDGE}), "
    f"a AS (SELECT alias_clean AS resolved_id, min(code_clean) AS asset_id FROM {cleaned('aliases', ('alias', 'code'))} "
    "WHERE alias_clean IS NOT NULL AND code_clean IN (SELECT asset_id FROM keys) GROUP BY ALL HAVING count(DISTINCT code_clean) = 1), "
    f"near AS (SELECT p.k, min({_METRES}) AS distance_m, arg_min(q.k, ({_METRES}, q.k)) AS asset_id "
    f"FROM {_placed('positions', 'report_id')} p JOIN {_placed(cleaned('poles'), 'resolved_id')} q "
    f"ON q.lat BETWEEN p.lat - 0.001 AND p.lat + 0.001 AND q.lon BETWEEN p.lon - 0.001 AND p.lon + 0.001 WHERE {_METRES} <= 30 GROUP BY p.k) "
    "SELECT source_table, event_id, u.resolved_id, coalesce(a.asset_id, near.asset_id) AS asset_id, "
    "CASE WHEN a.asset_id IS NOT NULL THEN 'alias' WHEN near.asset_id IS NOT NULL THEN 'posicion' END AS link_method, "
    "CASE WHEN a.asset_id IS NULL THEN distance_m END AS distance_m "
    "FROM u LEFT JOIN a ON u.resolved_id = a.resolved_id LEFT JOIN near ON u.event_id = near.k"
)

MATCH_NEAR_SPELLINGS_SQL = (
    f"WITH u AS (SELECT resolved_id, count(*) AS n_events FROM ({UNMATCHED_EVENTS_SQL}) WHERE resolved_id IS NOT NULL GROUP BY resolved_id), "
    f"n AS (SELECT u.resolved_id, count(*) AS n_near, min(b.asset_id) AS asset_id FROM u JOIN {BRIDGE} b "
    "ON abs(length(u.resolved_id) - length(b.asset_id)) <= 1 AND levenshtein(u.resolved_id, b.asset_id) = 1 GROUP BY u.resolved_id) "
    "SELECT u.resolved_id, n_events, coalesce(n_near, 0) AS n_near, CASE WHEN n_near = 1 THEN asset_id END AS asset_id "
    "FROM u LEFT JOIN n ON u.resolved_id = n.resolved_id"
)

_MONTHLY = " UNION ALL ".join(
    f"SELECT {month} AS n, asset_id, target_priority FROM " + _target_at(f"TIMESTAMP '2025-{month:02}-01 00:00:00'") for month in range(1, 13)
)

PRIORITY_HISTORY_SQL = (
    f"WITH m AS ({_MONTHLY}), r AS (SELECT *, n - row_number() OVER (PARTITION BY asset_id, target_priority ORDER BY n) AS run FROM m) "
    "SELECT asset_id, make_timestamp(2025, min(n), 1, 0, 0, 0) AS valid_from, "
    "CASE WHEN max(n) < 12 THEN make_timestamp(2025, max(n) + 1, 1, 0, 0, 0) END AS valid_to, target_priority, count(*) AS n_refreshes "
    "FROM r GROUP BY asset_id, target_priority, run"
)


def _events(table: str, columns: str) -> str:
    return f"(SELECT {columns} FROM {linked(table, True)} WHERE asset_id IS NOT NULL)"


_WASH_TIMES = f"(SELECT DISTINCT asset_id, washed_at AS started_at FROM {linked('washes')} WHERE asset_id IS NOT NULL AND washed_at IS NOT NULL)"

WASH_CYCLES_SQL = (
    f"WITH w AS MATERIALIZED {_WASH_TIMES}, starts AS (SELECT *, 'lavado' AS start_source FROM w UNION ALL "
    f"SELECT d.asset_id, installed_at, 'instalacion' FROM {_INSTALLS} d LEFT JOIN (SELECT asset_id, min(started_at) AS f FROM w GROUP BY asset_id) f "
    "ON d.asset_id = f.asset_id WHERE installed_at IS NOT NULL AND (f IS NULL OR installed_at < f)), "
    "s AS MATERIALIZED (SELECT *, lead(started_at) OVER (PARTITION BY asset_id ORDER BY started_at) AS ended_at FROM starts), "
    f"i AS (SELECT s.asset_id, s.started_at, {_dirt('dirt_level')} AS score, {days('s.started_at', 'inspected_at')} AS age "
    f"FROM {_events('inspections', 'asset_id, inspected_at, dirt_level')} e ASOF JOIN s ON e.asset_id = s.asset_id AND e.inspected_at >= s.started_at), "
    "r AS (SELECT asset_id, started_at, count(*) AS n, min(CASE WHEN score >= 0.85 THEN age END) AS dirty, "
    "CASE WHEN min(age) < max(age) THEN greatest(regr_slope(score, age), 0) END AS slope FROM i WHERE score IS NOT NULL GROUP BY ALL), "
    f"f AS (SELECT s.asset_id, s.started_at, count(*) AS n FROM {_events('faults', 'asset_id, fault_at')} e "
    "ASOF JOIN s ON e.asset_id = s.asset_id AND e.fault_at >= s.started_at GROUP BY ALL) "
    "SELECT s.asset_id, s.started_at, start_source, ended_at, coalesce(r.n, 0) AS n_inspections, slope, dirty AS days_to_dirty, "
    "coalesce(f.n, 0) AS n_faults FROM s LEFT JOIN r ON s.asset_id = r.asset_id AND s.started_at = r.started_at "
    "LEFT JOIN f ON s.asset_id = f.asset_id AND s.started_at = f.started_at"
)

FAULT_FREE_AFTER_WASH_SQL = (
    f"WITH w AS MATERIALIZED (SELECT *, lead(started_at, 1, {AS_OF}) OVER (PARTITION BY asset_id ORDER BY started_at) AS ended_at "
    f"FROM {_WASH_TIMES} WHERE started_at < {AS_OF}), "
    f"e AS MATERIALIZED (SELECT asset_id, fault_at FROM {linked('faults')} WHERE fault_at < {AS_OF}), "
    "s AS (SELECT w.asset_id, w.started_at, any_value(ended_at) AS ended_at, min(fault_at) AS failed_at "
    "FROM w LEFT JOIN e ON w.asset_id = e.asset_id AND fault_at >= started_at AND fault_at < ended_at GROUP BY ALL), "
    f"k AS (SELECT resolved_id, min(asset_type) AS asset_type FROM {cleaned('poles')} GROUP BY ALL), "
    f"l AS MATERIALIZED (SELECT asset_type, failed_at IS NOT NULL AS failed, {days('started_at', 'coalesce(failed_at, ended_at)')} AS days "
    "FROM s LEFT JOIN k ON s.asset_id = k.resolved_id), "
    "d AS (SELECT asset_type, days, count(*) AS n_faulted FROM l WHERE failed GROUP BY ALL), "
    "r AS (SELECT d.*, (SELECT count(*) FROM l WHERE l.asset_type IS NOT DISTINCT FROM d.asset_type AND l.days >= d.days) AS n_at_risk FROM d) "
    "SELECT asset_type, days, n_at_risk, n_faulted, product(1 - n_faulted / n_at_risk) OVER (PARTITION BY asset_type ORDER BY days) AS fault_free FROM r"
)

ORACLE_SQL: dict[str, str] = {
    "normalize_code": NORMALIZE_CODE_SQL,
    "repair_ocr_digits": REPAIR_OCR_DIGITS_SQL,
    "match_code_format": MATCH_CODE_FORMAT_SQL,
    "repair_numeric_code": REPAIR_NUMERIC_CODE_SQL,
    "repair_mixed_code": REPAIR_MIXED_CODE_SQL,
    "classify_code": CLASSIFY_CODE_SQL,
    "clean_register_ids": CLEAN_REGISTER_IDS_SQL,
    "resolve_event_ids": RESOLVE_EVENT_IDS_SQL,
    "canonical_ids": CANONICAL_IDS_SQL,
    "attach_asset_id": ATTACH_ASSET_ID_SQL,
    "unmatched_events": UNMATCHED_EVENTS_SQL,
    "pole_install_dates": POLE_INSTALL_DATES_SQL,
    "duplicate_register_ids": DUPLICATE_REGISTER_IDS_SQL,
    "match_rate": MATCH_RATE_SQL,
    "id_profile": ID_PROFILE_SQL,
    "dominant_id_source": DOMINANT_ID_SOURCE_SQL,
    "id_format_report": ID_FORMAT_REPORT_SQL,
    "unmatched_sample": UNMATCHED_SAMPLE_SQL,
    "dirt_score": DIRT_SCORE_SQL,
    "fault_weight": FAULT_WEIGHT_SQL,
    "fault_recency_weight": FAULT_RECENCY_WEIGHT_SQL,
    "latest_prior_wash": LATEST_PRIOR_WASH_SQL,
    "inspection_ages": INSPECTION_AGES_SQL,
    "usable_inspections": USABLE_INSPECTIONS_SQL,
    "soiling_rate": SOILING_RATE_SQL,
    "rate_percentile": RATE_PERCENTILE_SQL,
    "fault_counts": FAULT_COUNTS_SQL,
    "fault_risk": FAULT_RISK_SQL,
    "priority_target": PRIORITY_TARGET_SQL,
    "plan_from_target": PLAN_FROM_TARGET_SQL,
    "fault_risk_all_poles": FAULT_RISK_ALL_POLES_SQL,
    "current_wash_debt": CURRENT_WASH_DEBT_SQL,
    "fault_wash_age": FAULT_WASH_AGE_SQL,
    "crew_monthly_washes": CREW_MONTHLY_WASHES_SQL,
    "backtest_priority": BACKTEST_PRIORITY_SQL,
    "recover_unmatched_events": RECOVER_UNMATCHED_EVENTS_SQL,
    "match_near_spellings": MATCH_NEAR_SPELLINGS_SQL,
    "priority_history": PRIORITY_HISTORY_SQL,
    "wash_cycles": WASH_CYCLES_SQL,
    "fault_free_after_wash": FAULT_FREE_AFTER_WASH_SQL,
}
