import os

from pyspark.sql import functions as F

from washrank.config import ModelRules, Settings
from washrank.plans.run import run_wash_priority
from washrank.sources.tables import read_inputs
from washrank.workspace import fresh_dir


def test_whole_run_summary_and_repeat(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables = read_inputs(spark, folder)
    # Fewer trees than the default only to keep the test quick.
    settings = Settings(model=ModelRules(n_trees=40))
    dest = fresh_dir(spark, "run-test")
    first = run_wash_priority(spark, tables, dest, settings).first()
    n_poles = tables["poles"].count()
    assert first["ranked_rows"] == n_poles
    assert first["planned_rows"] == min(n_poles, 120 * 30)
    assert first["plan_days"] == (first["planned_rows"] - 1) // 120 + 1
    assert first["labeled"] + first["unlabeled"] == n_poles
    assert first["mae_mean"] < first["mae_baseline"]
    for part in ("ranking", "plan", "importance", "metrics"):
        assert spark.read.parquet(f"{dest}/{part}").count() > 0
    plan = spark.read.parquet(f"{dest}/plan")
    assert plan.agg(F.count_distinct("asset_id")).first()[0] <= first["planned_rows"]
    second = run_wash_priority(spark, tables, dest, settings).first()
    assert second.asDict() == first.asDict()
