"""The configured reconciliation run: validation before reading, stored results, reruns."""

import pytest

from tessera.plans import fleet
from tessera.plans.recon_job import load_config, run_recon_job, validate_config
from tessera.session import job_dir

from .conftest import rows_of

YAML = """
source1: {{name: Legacy, path: {root}/fleet_legacy.parquet, source_type: parquet}}
source2: {{name: Data_Mart, path: {root}/fleet_mart.parquet, source_type: parquet}}
join_columns: [name, year]
columns_to_compare: [acceleration, cylinders, displacement, horsepower, miles_per_gallon, origin, weight_in_lbs]
"""


def test_config_run_matches_summary_and_reruns_replace(spark, tiny):
    cfg = load_config(YAML.format(root=tiny))
    base = job_dir(spark, "t-recon")
    first = run_recon_job(spark, cfg, "2026-01-31", "fleet", f"{base}/store", f"{base}/summary")
    assert rows_of(first) == rows_of(fleet.recon_summary(spark, tiny))
    run_recon_job(spark, cfg, "2026-01-31", "fleet", f"{base}/store", f"{base}/summary")
    stored = spark.read.parquet(f"{base}/summary")
    assert stored.count() == 5
    store = spark.read.parquet(f"{base}/store").where("_id_ = 'fleet_1_2'")
    assert store.count() == fleet.recon_only_left(spark, tiny).count()


def test_bad_configs_fail_before_reading(spark, tiny):
    text = YAML.format(root=tiny)
    with pytest.raises(ValueError):
        validate_config(spark, load_config(text.replace("join_columns: [name, year]", "join_columns: []")))
    with pytest.raises(ValueError):
        validate_config(spark, load_config(text + "inclusion: [x]\n"))
    with pytest.raises(ValueError):
        validate_config(spark, load_config(text.replace("weight_in_lbs]", "weight]")))


@pytest.mark.parametrize("keys", [["name"], ["name", "year"], ["name", "year", "origin"]])
def test_drill_down_queries_return_the_counted_rows(spark, tiny, keys):
    text = YAML.format(root=tiny).replace("join_columns: [name, year]", f"join_columns: [{', '.join(keys)}]")
    cfg = load_config(text.replace("origin, weight_in_lbs]", "weight_in_lbs]"))
    base = job_dir(spark, "t-drill")
    lines = run_recon_job(spark, cfg, "2026-01-31", "drill", f"{base}/store", f"{base}/summary").collect()
    assert len(lines) == 5 and any(line["value"] for line in lines)
    for line in lines:
        assert spark.sql(line["query"]).count() == line["value"], line["particular"]


def test_table_check_reports_passed_or_failed(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "x int, y string")
    right = spark.createDataFrame([(2, None), (3, "c"), (4, "d")], "x int, y string")
    for actual, expected, outcome in ((left, left, ("passed", 0, 0)), (left, right, ("failed", 1, 2))):
        folder = job_dir(spark, "t-verify")
        rows = fleet.verify_and_report(spark, actual, expected, folder)
        assert rows.count() == outcome[1] + outcome[2]
        assert tuple(spark.read.parquet(f"{folder}/report").first()) == outcome
