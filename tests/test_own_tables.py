"""The whole job on tables with identifier columns of their own."""

import os

import pytest
from pyspark.sql import functions as F

from washrank.config import REGISTER, TABLES, ModelRules, Settings, TableDef
from washrank.plans.run import consolidate_to, run_wash_priority, summarize_tables
from washrank.sources.tables import read_inputs
from washrank.workspace import fresh_dir

OWN = (TableDef(REGISTER, ("pole_no", "legacy_no")), *TABLES[1:], TableDef("repairs", ("pole_ref", "plate", "old_ref"), "repair_id", "repaired_at"))


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), ("poles", "washes", "inspections", "faults", "repairs"))


def test_renamed_columns_and_a_further_table_change_no_rank(spark, inputs):
    # Few trees only to keep the test quick.
    few = ModelRules(n_trees=3)
    plain, own = fresh_dir(spark, "plain"), fresh_dir(spark, "own")
    run_wash_priority(spark, {t.name: inputs[t.name] for t in TABLES}, plain, Settings(model=few))
    renamed = {**inputs, REGISTER: inputs[REGISTER].withColumnsRenamed({"code": "pole_no", "alt_code": "legacy_no"})}
    run_wash_priority(spark, renamed, own, Settings(model=few, tables=OWN))
    rankings = [sorted(map(tuple, spark.read.parquet(f"{dest}/ranking").collect()), key=repr) for dest in (plain, own)]
    assert rankings[0] == rankings[1]
    before, after = ({r["table_name"]: r.asDict() for r in summarize_tables(spark, f"{d}/consolidated").collect()} for d in (plain, own))
    assert set(after) == set(before) | {"repairs"}
    assert (before[REGISTER].pop("main_source"), after[REGISTER].pop("main_source")) == ("code", "pole_no")
    assert all(after[name] == row for name, row in before.items())
    assert after["repairs"]["n_rows"] == inputs["repairs"].count() and after["repairs"]["main_source"] == "pole_ref"
    for report in ("id_formats", "id_profile", "match_rate", "validation"):
        tables = spark.read.parquet(f"{own}/consolidated/reports/{report}").select("table_name").distinct().collect()
        assert {r[0] for r in tables} == {t.name for t in OWN}
    written = spark.read.parquet(f"{own}/consolidated/keyed/repairs")
    assert set(inputs["repairs"].columns) < set(written.columns)


def test_identifiers_stored_as_numbers(spark):
    tables = {
        REGISTER: spark.createDataFrame([("204690031",), ("12345A",)], "pole_no string"),
        "repairs": spark.createDataFrame([(1, 204690031.0), (2, 7.0), (3, None)], "repair_id long, pole_ref double"),
    }
    keyed = consolidate_to(spark, tables, fresh_dir(spark, "numbers"), Settings(tables=OWN))
    assert [r[0] for r in keyed["repairs"].orderBy("repair_id").select("asset_id").collect()] == ["204690031", None, None]


def test_missing_register_fails_and_unknown_tables_are_skipped(spark, inputs, caplog):
    with pytest.raises(ValueError, match="poles"):
        consolidate_to(spark, {"washes": inputs["washes"]}, fresh_dir(spark, "no-register"))
    few = {REGISTER: inputs[REGISTER].limit(5), "visitors": spark.range(3).withColumn("code", F.lit("x"))}
    assert set(consolidate_to(spark, few, fresh_dir(spark, "unknown"))) == {REGISTER}
    assert "visitors" in caplog.text
