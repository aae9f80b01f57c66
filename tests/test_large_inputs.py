"""Work that must not pile up in one task, the driver or many files as tables grow."""

from __future__ import annotations

import contextlib
import glob
import io
import uuid

import pytest

from shopstream import session
from shopstream.plans import behaviour, recommend


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture
def many_tasks(monkeypatch):
    """Few rows a task, so that the small tables count as large ones."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)


def test_alert_windows_deal_their_rows_by_number(spark, sf_small, many_tasks):
    n = -(-spark.read.parquet(f"{sf_small}/action_feed.parquet").where("mid IS NOT NULL").count() // 100)
    assert f", {n}), REPARTITION_BY_NUM" in _plan(behaviour.alert_windows(spark, sf_small))


def test_recommendations_deal_their_candidates_by_number(spark, sf_small, many_tasks):
    assert "REPARTITION_BY_NUM" in _plan(recommend.item_recommendations(spark, sf_small))


def test_rings_pass_nothing_through_the_driver(spark, sf_small):
    assert "Broadcast" not in _plan(behaviour.account_device_rings(spark, sf_small))
