"""Physical plans stay on the JVM, avoid pair-producing joins and push filters down."""

import contextlib
import io

import pytest

from tablesync.operators.load import merge_table, sync_table
from tablesync.operators.scd2 import scd2_load
from tablesync.plans import cleansing, reports
from tablesync.plans.common import NAMES, TRACKED, latest_source, load_time
from tablesync.sources.snapshot import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def assert_clean(text: str):
    for node in PYTHON_NODES + PAIR_NODES:
        assert node not in text, node


@pytest.fixture(scope="module")
def data(data_root):
    return str(data_root / "sf0.001")


def test_merge_plan(spark, data):
    _, src = latest_source(spark, data)
    result = merge_table(src, read_table(spark, data, "contact_mirror"), "sk", TRACKED)
    text = plan(result.target)
    assert_clean(text)
    assert "EqualTo(load_no," in text
    assert "FullOuter" in text
    assert "ReadSchema: struct<load_no:int,sk:bigint,first_name:string,last_name:string,email:string>" in text
    result.release()


def test_sync_and_scd2_plans(spark, data):
    k, src = latest_source(spark, data)
    result = sync_table(src, read_table(spark, data, "contact_target"), NAMES, TRACKED)
    assert_clean(plan(result.target))
    assert_clean(plan(result.changes))
    result.release()
    history = scd2_load(src, read_table(spark, data, "contact_dim"), NAMES, TRACKED, as_of=load_time(spark, data, k))
    text = plan(history.target)
    assert_clean(text)
    history.release()


@pytest.mark.parametrize(
    "job",
    [
        cleansing.clean_columns, cleansing.clean_keep_class, cleansing.clean_case, cleansing.clean_rule_matrix,
        cleansing.clean_sql, reports.snapshot_validation, reports.dirty_value_profile, reports.approx_changed_keys,
        reports.scd2_integrity_check, reports.checksum_collisions, reports.history_report,
    ],
)
def test_job_plans_stay_native(spark, data, job):
    assert_clean(plan(job(spark, data)))


def test_cleansing_is_one_narrow_projection(spark, data):
    text = plan(cleansing.clean_columns(spark, data))
    assert "Exchange" not in text
    assert "codegen id" in text
