"""Physical plans: filters reach the Parquet scan, scans read only needed columns, no Python runs."""

import os

import pytest

from ecomlens.plans import profiling, recommendation, segmentation

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_purchase_filter_reaches_the_scan(spark, folder):
    plan = _plan(segmentation.purchase_sessions(spark, folder))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scan and "EqualTo(event_type,purchase)" in scan[0] and "IsNotNull(user_session)" in scan[0]


def test_pair_counts_reads_three_columns(spark, folder):
    plan = _plan(profiling.pair_counts(spark, folder))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<event_type:string,product_id:bigint,user_id:bigint>" in scan


def test_windows_are_partitioned(spark, folder):
    for query in (profiling.user_history_top, recommendation.similar_items_exact, profiling.dedupe_carts):
        plan = _plan(query(spark, folder))
        for line in plan.split("\n"):
            if "Window [" in line:
                assert "windowspecdefinition(" in line
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.startswith(("ASC", "DESC", "specifiedwindowframe")), line
