"""Reading and validating the four input tables.

Tables are read from Parquet (or CSV with identifiers kept as text) and
coerced to declared types: identifiers become text even when a file stores
them as numbers, event times become ``timestamp_ntz``.  Missing optional
columns are tolerated and extra columns pass through.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from washrank.config import REGISTER, TABLES, TableDef, table_def
from washrank.functions.identifiers import as_text

log = logging.getLogger(__name__)

# Declared type of every known column; anything else passes through as is.
DECLARED: dict[str, dict[str, str]] = {
    "poles": {
        "code": "string", "alt_code": "string", "district": "string", "grid": "string",
        "asset_type": "string", "lat": "double", "lon": "double", "installed_at": "timestamp_ntz",
    },
    "washes": {
        "wash_id": "bigint", "code": "string", "alt_code": "string", "washed_at": "timestamp_ntz",
        "crew": "string", "logged_at": "timestamp_ntz",
    },
    "inspections": {
        "inspection_id": "bigint", "code": "string", "alt_code": "string", "inspected_at": "timestamp_ntz",
        "dirt_level": "string", "logged_at": "timestamp_ntz",
    },
    "faults": {
        "fault_id": "bigint", "code": "string", "alt_code": "string", "fault_at": "timestamp_ntz",
        "fault_level": "string", "logged_at": "timestamp_ntz",
    },
    "crews": {
        "crew": "string", "district": "string", "daily_capacity": "int", "active": "boolean",
        "since": "timestamp_ntz",
    },
}


def coerce(df: DataFrame, name: str) -> DataFrame:
    """Cast the known columns of table ``name`` to their declared types."""
    declared = DECLARED.get(name, {})
    ids = set(table_def(name).id_columns) if name in {t.name for t in TABLES} else set()
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        want = declared.get(field.name)
        if field.name in ids:
            cols.append(as_text(c, field.dataType).alias(field.name))
        elif want is not None and field.dataType.simpleString() != want:
            cols.append(c.cast(want).alias(field.name))
        else:
            cols.append(c)
    return df.select(*cols)


def column_or_null(df: DataFrame, table: str, column: str) -> Column:
    """``column`` of ``df``, or a NULL of its declared type when absent."""
    return F.col(column) if column in df.columns else F.lit(None).cast(DECLARED[table][column])


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """Read one table and coerce its columns.

    CSV columns are found by their header names, whatever their order; an
    empty cell is NULL and other text stays exact, line breaks included.
    ``partitions`` spreads the rows over that many partitions right after the
    scan, which helps with few files that cannot be split (one Parquet row
    group, a CSV)."""
    if fmt == "csv":
        options = {"header": True, "multiLine": True, "escape": '"', "inferSchema": False}
        text = spark.read.options(**options).csv(path)
        raw = text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])
    else:
        raw = spark.read.format(fmt).load(path)
    return coerce(raw.repartition(partitions) if partitions else raw, name)


def read_inputs(
    spark: SparkSession,
    folder: str,
    names=("poles", "washes", "inspections", "faults"),
    fmt: str = "parquet",
    partitions: int | None = None,
) -> dict[str, DataFrame]:
    """Read ``{folder}/{name}.{fmt}`` for each table name."""
    return {n: read_table(spark, f"{folder}/{n}.{fmt}", n, fmt, partitions) for n in names}


def known_tables(tables: Mapping[str, DataFrame], definitions: tuple[TableDef, ...] = TABLES) -> dict[str, DataFrame]:
    """Keep the tables that have a definition; warn about the others."""
    names = {t.name for t in definitions}
    out = {}
    for name, df in tables.items():
        if name in names:
            out[name] = df
        else:
            log.warning("skipping unknown table %r", name)
    return out


def check_inputs(tables: Mapping[str, DataFrame], definitions: tuple[TableDef, ...] = TABLES) -> None:
    """Fail before any work when the register is missing or a table has no
    identifier column.  Looks at schemas only, so it runs no Spark job."""
    if tables.get(REGISTER) is None:
        raise ValueError(f"the register table {REGISTER!r} is missing")
    for t in definitions:
        df = tables.get(t.name)
        if df is not None and not set(t.id_columns) & set(df.columns):
            raise ValueError(f"table {t.name!r} has none of the identifier columns {t.id_columns}")


def validate_inputs(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], definitions: tuple[TableDef, ...] = TABLES
) -> DataFrame:
    """One row per expected table: presence, row count, number of identifier
    columns and a status of ``ok``, ``missing`` or ``no_id_column``."""
    parts = []
    for t in definitions:
        df = tables.get(t.name)
        if df is None:
            parts.append(
                spark.range(1).select(
                    F.lit(t.name).alias("table_name"), F.lit(False).alias("present"),
                    F.lit(0).cast("long").alias("n_rows"), F.lit(0).alias("id_columns"),
                    F.lit("missing").alias("status"),
                )
            )
            continue
        n_ids = len([c for c in t.id_columns if c in df.columns])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(t.name).alias("table_name"), F.lit(True).alias("present"),
                F.col("n_rows").cast("long"), F.lit(n_ids).alias("id_columns"),
                F.lit("ok" if n_ids else "no_id_column").alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
