"""Identifier resolution and linking of event logs to the pole register.

``resolve_ids`` cleans every candidate identifier column and takes the
first non-NULL cleaned value; ``canonical_ids`` builds the key bridge from
the register; ``attach_asset_id`` links any table to it.  All of it is
column expressions plus one equi-join, so Catalyst prunes columns into the
scans and adaptive execution picks broadcast or sort-merge at run time and
splits a hot key (one pole can hold a tenth of a log).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from washrank.config import DEFAULT, EVENT_TABLES, REGISTER, TABLES, IdRules, TableDef, table_def
from washrank.functions.identifiers import as_text, normalize_id, rule_label, rule_number, rule_value
from washrank.sources.tables import check_inputs, column_or_null, known_tables

# Prefix of the stand-in join key of rows with no identifier.  It holds a
# space, which cleaning always removes, so it never equals a real key.
_UNKEYED = " unkeyed#"


def clean_id_column(df: DataFrame, column: str, rules: IdRules = DEFAULT.ids, normalized: str | None = None) -> DataFrame:
    """Add ``{column}_clean`` and ``{column}_format`` next to the raw column.

    The normalized text and the number of the rule that applies are each
    computed in their own projection, because later steps read them more
    than once.  The rule is found inside a ``transform``: written out for every
    column, the cascade makes a method too large for the JVM to compile.
    """
    norm, kind = normalized or f"_{column}_norm", f"_{column}_rule"
    out = df if normalized else df.withColumn(norm, normalize_id(F.col(column), rules))
    out = out.withColumn(kind, F.transform(F.array(norm), lambda text: rule_number(text, rules))[0])
    out = out.withColumn(f"{column}_clean", rule_value(F.col(kind), F.col(norm), rules))
    out = out.withColumn(f"{column}_format", rule_label(F.col(kind), rules)).drop(kind)
    return out if normalized else out.drop(norm)


def id_provenance(columns: list[str]) -> Column:
    """Name of the first candidate column whose cleaned value is non-NULL."""
    return F.coalesce(*[F.when(F.col(f"{c}_clean").isNotNull(), F.lit(c)) for c in columns], F.lit(None).cast("string"))


def resolve_ids(df: DataFrame, id_columns: tuple[str, ...], rules: IdRules = DEFAULT.ids, normalized: bool = False) -> DataFrame:
    """Clean each candidate column present and add ``resolved_id``,
    ``id_source`` and ``id_format`` (label of the supplying column, the NULL
    label when none supplies one), plus ``has_id``.  Fails when no candidate
    column exists.

    An unrecognised but non-NULL value in an earlier column wins over a valid
    one in a later column.

    ``has_id`` equals ``resolved_id IS NOT NULL`` but is computed from the
    normalized text alone; filters use it so that the optimizer, pushing a
    filter towards the scan, copies a small expression rather than the whole
    cascade.
    """
    present = [c for c in id_columns if c in df.columns]
    if not present:
        raise ValueError(f"none of the identifier columns {id_columns} is present")
    norm = (lambda c: F.col(c)) if normalized else (lambda c: normalize_id(F.col(c), rules))
    out = df.withColumns({f"_{c}_norm": norm(c) for c in present})
    out = out.withColumn("has_id", F.coalesce(*[F.col(f"_{c}_norm") for c in present]).isNotNull())
    for c in present:
        out = clean_id_column(out, c, rules, normalized=f"_{c}_norm")
    resolved = F.coalesce(*[F.col(f"{c}_clean") for c in present])
    fmt = F.coalesce(*[F.when(F.col(f"{c}_clean").isNotNull(), F.col(f"{c}_format")) for c in present], F.lit(rules.null_label))
    out = out.withColumn("resolved_id", resolved).withColumn("id_source", id_provenance(present)).withColumn("id_format", fmt)
    return out.drop(*[f"_{c}_norm" for c in present])


def resolve_table(df: DataFrame, name: str, rules: IdRules = DEFAULT.ids) -> DataFrame:
    return resolve_ids(df, table_def(name).id_columns, rules)


def canonical_ids(
    register: DataFrame, rules: IdRules = DEFAULT.ids, id_columns: tuple[str, ...] = table_def(REGISTER).id_columns
) -> DataFrame:
    """The key bridge: distinct non-NULL register identifiers, each mapped to
    itself.  Unrecognised and generic identifiers are valid keys.

    The register is first reduced to its distinct normalized identifier
    pairs, so the cascade runs once per distinct pair and works on plain
    columns after that aggregation.
    """
    present = [c for c in id_columns if c in register.columns]
    pairs = register.select(*[normalize_id(F.col(c), rules).alias(c) for c in present]).distinct()
    resolved = resolve_ids(pairs, tuple(present), rules, normalized=True)
    # The key is declared non-nullable (coalesce with a literal), so the
    # IS NOT NULL that joins infer on it folds away instead of dragging the
    # whole cascade into a filter below the aggregation.
    key = F.coalesce(F.col("resolved_id"), F.lit(""))
    return resolved.filter(F.col("has_id")).select(key.alias("resolved_id")).distinct().withColumn("asset_id", F.col("resolved_id"))


def attach_asset_id(resolved: DataFrame, bridge: DataFrame) -> DataFrame:
    """Left-join ``resolved`` to the bridge: every row kept, ``asset_id`` NULL
    where the identifier matches no pole.

    Rows without an identifier get a salted stand-in key, so they spread
    over all partitions instead of piling into the one that NULL hashes to.
    Each task keeps its share of the bridge in a hash table and lets the rows
    pass: sorting them would hold all rows of a busy pole in memory.
    """
    derived = {"resolved_id", "id_source", "id_format", "has_id"}
    raw = [c for c in resolved.columns if c not in derived and not c.endswith(("_clean", "_format"))]
    salt = F.concat(F.lit(_UNKEYED), F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in raw]), F.lit(1024)).cast("string"))
    # Declared non-nullable (coalesce with a literal): when a later filter
    # on asset_id turns this into an inner join, the IS NOT NULL the
    # optimizer infers on the key folds away rather than copying the
    # cleaning cascade into a filter on the scan.
    key = F.coalesce(F.when(F.col("has_id"), F.col("resolved_id")).otherwise(salt), F.lit(_UNKEYED))
    keyed = resolved.withColumn("_join_id", key)
    right = bridge.select(F.col("resolved_id").alias("_join_id"), F.col("asset_id"))
    return keyed.join(right.hint("shuffle_hash"), on="_join_id", how="left").drop("_join_id")


def unique_events(df: DataFrame, name: str) -> DataFrame:
    """One row per event id.  Rows sharing an id are resent copies of the
    same row, so an all-column distinct (a hash aggregation with map-side
    combine) removes them."""
    eid = table_def(name).event_id
    return df.distinct() if eid else df


def register_resolved(tables: Mapping[str, DataFrame], rules: IdRules = DEFAULT.ids) -> DataFrame:
    return resolve_table(tables[REGISTER], REGISTER, rules)


def bridge_of(tables: Mapping[str, DataFrame], rules: IdRules = DEFAULT.ids) -> DataFrame:
    return canonical_ids(tables[REGISTER], rules)


def linked(tables: Mapping[str, DataFrame], name: str, bridge: DataFrame | None = None, unique: bool = False, rules: IdRules = DEFAULT.ids) -> DataFrame:
    """Table ``name`` with resolved identifiers and ``asset_id``.

    For the register ``asset_id`` is the resolved identifier itself.  With
    ``unique`` an event log keeps one row per event id.
    """
    if name == REGISTER:
        return register_resolved(tables, rules).withColumn("asset_id", F.col("resolved_id"))
    df = tables[name]
    if unique:
        df = unique_events(df, name)
    bridge = bridge if bridge is not None else bridge_of(tables, rules)
    return attach_asset_id(resolve_table(df, name, rules), bridge)


def stored_bridge(register: DataFrame) -> DataFrame:
    """The key bridge of a register that was linked and stored before."""
    return register.filter("has_id").select("resolved_id", "asset_id").distinct()


def _ids_as_text(df: DataFrame, id_columns: tuple[str, ...]) -> DataFrame:
    """``df`` with its identifier columns as text, even where they are numbers."""
    numbers = [field for field in df.schema.fields if field.name in id_columns and field.dataType.simpleString() != "string"]
    return df.withColumns({field.name: as_text(F.col(field.name), field.dataType) for field in numbers}) if numbers else df


def consolidate(
    tables: Mapping[str, DataFrame], rules: IdRules = DEFAULT.ids, definitions: tuple[TableDef, ...] = TABLES
) -> dict[str, DataFrame]:
    """Every table that has a definition, with its cleaned identifiers and
    ``asset_id``; the original columns are kept and no row is dropped.  Other
    tables are skipped with a warning.  Fails when the register is missing or
    a table has none of its candidate identifier columns."""
    tables = known_tables(tables, definitions)
    check_inputs(tables, definitions)
    columns = {t.name: t.id_columns for t in definitions if tables.get(t.name) is not None}
    bridge = canonical_ids(_ids_as_text(tables[REGISTER], columns[REGISTER]), rules, columns[REGISTER])
    resolved = {name: resolve_ids(_ids_as_text(tables[name], ids), ids, rules) for name, ids in columns.items()}
    return {
        name: df.withColumn("asset_id", F.col("resolved_id")) if name == REGISTER else attach_asset_id(df, bridge)
        for name, df in resolved.items()
    }


def consolidated_rows(keyed: Mapping[str, DataFrame], definitions: tuple[TableDef, ...] = TABLES) -> DataFrame:
    """All keyed tables stacked: source table, event id, resolved id, its
    source column and asset id."""
    parts = []
    for t in definitions:
        df = keyed.get(t.name)
        if df is None:
            continue
        eid = F.col(t.event_id).cast("long") if t.event_id else F.lit(None).cast("long")
        parts.append(
            df.select(
                F.lit(t.name).alias("source_table"), eid.alias("event_id"), "resolved_id", "id_source", "asset_id"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_events(tables: Mapping[str, DataFrame], rules: IdRules = DEFAULT.ids) -> DataFrame:
    """Event rows, one per event id, that link to no pole, including rows
    with no identifier at all (``has_id`` false)."""
    bridge = bridge_of(tables, rules)
    parts = []
    for t in EVENT_TABLES:
        if tables.get(t.name) is None:
            continue
        df = linked(tables, t.name, bridge, unique=True, rules=rules)
        parts.append(
            df.filter(F.col("asset_id").isNull()).select(
                F.lit(t.name).alias("source_table"), F.col(t.event_id).cast("long").alias("event_id"), "resolved_id", "has_id"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def present_key(col: str = "resolved_id") -> Column:
    """The resolved identifier of rows already filtered on ``has_id``,
    declared non-nullable so that IS NOT NULL filters inferred by later
    joins fold away instead of copying the cleaning cascade."""
    return F.coalesce(F.col(col), F.lit(""))


def pole_install_dates(register: DataFrame) -> DataFrame:
    """One installation date per register key: the latest non-NULL date among
    its rows, with the number of rows holding the key."""
    return (
        register.filter(F.col("has_id"))
        .groupBy(present_key().alias("asset_id"))
        .agg(F.max(column_or_null(register, REGISTER, "installed_at")).cast("timestamp_ntz").alias("installed_at"), F.count(F.lit(1)).alias("n_register_rows"))
    )


def duplicate_register_ids(register: DataFrame) -> DataFrame:
    """Register identifiers held by two or more rows, with how many distinct
    installation dates and raw spellings those rows carry."""
    return (
        register.filter(F.col("has_id"))
        .groupBy(present_key().alias("asset_id"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(column_or_null(register, REGISTER, "installed_at")).alias("n_install_dates"),
            F.count_distinct("code").alias("n_spellings"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def legacy_aliases(register: DataFrame) -> DataFrame:
    """Alias list drawn from the register itself: a row whose identifier came
    from ``code`` but which also carries a different cleaned legacy
    ``alt_code`` declares that legacy value an alias of its pole."""
    if "alt_code_clean" not in register.columns:
        return register.sparkSession.createDataFrame([], "alias_id string, asset_id string")
    return (
        register.filter(
            (F.col("id_source") == F.lit("code"))
            & F.col("alt_code_clean").isNotNull()
            & (F.col("alt_code_clean") != F.col("resolved_id"))
        )
        .select(F.col("alt_code_clean").alias("alias_id"), F.col("resolved_id").alias("asset_id"))
        .distinct()
    )


def listed_aliases(aliases: DataFrame, rules: IdRules = DEFAULT.ids) -> DataFrame:
    """Alias list kept by hand (``alias``, ``code``), both sides cleaned like
    any other identifier."""
    cleaned = clean_id_column(clean_id_column(aliases, "alias", rules), "code", rules)
    return cleaned.select(F.col("alias_clean").alias("alias_id"), F.col("code_clean").alias("asset_id")).distinct()


def alias_bridge(bridge: DataFrame, aliases: DataFrame) -> DataFrame:
    """Extend the key bridge with aliases (``alias_id``, ``asset_id``).

    An alias is accepted only if it names a register key, is not itself a
    register key and points at exactly one pole; ``status`` tells which
    aliases were kept (``alias``), which rows are the register's own
    (``register``) and why others were refused.
    """
    keys = bridge.select("asset_id").distinct()
    per_alias = aliases.filter(F.col("alias_id").isNotNull() & F.col("asset_id").isNotNull()).groupBy("alias_id").agg(
        F.count_distinct("asset_id").alias("_n_targets"), F.min("asset_id").alias("asset_id")
    )
    known_target = per_alias.join(keys.withColumn("_target_known", F.lit(True)), on="asset_id", how="left")
    clash = bridge.select(F.col("resolved_id").alias("alias_id")).withColumn("_is_key", F.lit(True))
    checked = known_target.join(clash, on="alias_id", how="left")
    status = (
        F.when(F.col("_is_key").isNotNull(), F.lit("refused_is_register_key"))
        .when(F.col("_n_targets") > 1, F.lit("refused_ambiguous"))
        .when(F.col("_target_known").isNull(), F.lit("refused_unknown_pole"))
        .otherwise(F.lit("alias"))
    )
    alias_rows = checked.select(F.col("alias_id").alias("resolved_id"), "asset_id", status.alias("status"))
    own = bridge.select("resolved_id", "asset_id", F.lit("register").alias("status"))
    return own.unionByName(alias_rows)
