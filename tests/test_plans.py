"""Physical plans: filters reach the scan, no Python UDFs, no cartesian products."""

import io
from contextlib import redirect_stdout

from strata.plans import sales_reports


def plan_text(df):
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_state_filter_reaches_the_scan(spark, raw_dir):
    text = plan_text(sales_reports.ny_totals_live(spark, raw_dir))
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,NY)" in text or "EqualTo(state,NY)" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_columns_are_pruned(spark, raw_dir):
    text = plan_text(sales_reports.state_value_profile(spark, raw_dir))
    assert "ReadSchema: struct<state:string>" in text


def test_dimension_is_broadcast_after_size_check(spark, raw_dir):
    text = plan_text(sales_reports.cleaned_live(spark, raw_dir))
    assert "BroadcastHashJoin" in text
