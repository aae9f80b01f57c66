"""Stored tables are read in part, or joined where they lie, as their plans show."""

from __future__ import annotations

import re
import uuid

from shopstream.plans import revenue


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tables_by_order_join_without_a_shuffle(spark, sf_small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in _plan(revenue.stored_basket_summary(spark, sf_small))
        assert "Exchange" in _plan(revenue.order_basket_summary(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
