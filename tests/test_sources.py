import os

import pytest

from washrank import jobs
from washrank.config import TABLES, TableDef
from washrank.plans import linking
from washrank.sources.tables import read_table


def test_rows_spread_on_request(spark, tmp_path):
    path = str(tmp_path / "one")
    spark.range(1000).selectExpr("id AS wash_id").coalesce(1).write.parquet(path)
    assert read_table(spark, path, "washes").rdd.getNumPartitions() == 1
    spread = read_table(spark, path, "washes", partitions=5)
    assert spread.rdd.getNumPartitions() == 5
    assert sorted(r[0] for r in spread.collect()) == list(range(1000))


def test_read_table_keeps_rows_and_declared_types(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    washes = read_table(spark, f"{folder}/washes.parquet", "washes")
    raw = spark.read.parquet(f"{folder}/washes.parquet")
    assert washes.count() == raw.count()
    types = dict(washes.dtypes)
    assert types["code"] == "string" and types["washed_at"] == "timestamp_ntz" and types["wash_id"] == "bigint"
    assert sorted(map(tuple, washes.select("wash_id", "code").collect()), key=repr) == sorted(
        map(tuple, raw.select("wash_id", "code").collect()), key=repr
    )


def test_csv_columns_follow_their_header(spark, tmp_path):
    path = tmp_path / "poles.csv"
    path.write_bytes(b'lat,remark,district,code\n-12.5,x," a ""b"",\r\nc ",00123\n,y,"",\n')
    poles = read_table(spark, str(path), "poles", "csv")
    rows = {tuple(r) for r in poles.select("code", "district", "lat", "remark").collect()}
    assert rows == {("00123", ' a "b",\r\nc ', -12.5, "x"), (None, None, None, "y")}


def test_tables_are_a_setting(spark):
    poles = spark.createDataFrame([("123456789",), ("987654321",)], "code string")
    orders = spark.createDataFrame([(1, None, "123456789"), (2, "55555555", "987654321"), (3, None, None)], "id long, ref string, old string")
    definitions = (TABLES[0], TableDef("orders", ("ref", "absent", "old"), "id"))
    keyed = linking.consolidate({"poles": poles, "orders": orders, "other": poles}, definitions=definitions)
    assert set(keyed) == {"poles", "orders"} and set(orders.columns) < set(keyed["orders"].columns)
    rows = linking.consolidated_rows(keyed, definitions).filter("source_table = 'orders'")
    assert {tuple(r)[1:] for r in rows.collect()} == {
        (1, "123456789", "old", "123456789"), (2, "55555555", "ref", None), (3, None, None, None)
    }
    with pytest.raises(ValueError, match="missing"):
        linking.consolidate({"orders": orders}, definitions=definitions)
    with pytest.raises(ValueError, match="orders"):
        linking.consolidate({"poles": poles, "orders": orders.select("id")}, definitions=definitions)


def test_changed_files_are_noticed(spark, tmp_path):
    for name in ("poles", "washes", "inspections", "faults"):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = jobs._state_of(spark, str(tmp_path))
    assert jobs._state_of(spark, str(tmp_path)) == before
    spark.range(1).write.mode("append").parquet(str(tmp_path / "faults.parquet"))
    assert jobs._state_of(spark, str(tmp_path)) != before
