"""Plan shape: no Python in the jobs, scans read only what they use, day filters reach the scan."""

from __future__ import annotations

import pytest

from shopstream.plans import revenue

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonMapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_reads_only_the_order_columns_it_uses(spark, sf_small):
    plan = _plan(revenue.revenue_daily_series(spark, sf_small))
    schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "create_time" in schema and "total_amount" in schema
    for unused in ("consignee", "delivery_address", "order_comment", "trade_body"):
        assert unused not in schema
