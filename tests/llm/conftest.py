"""Fixtures for the text operators."""

import pytest

from shardwright import scratch
from shardwright.llm import components, skew
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def hot_keys(monkeypatch):
    """Treat keys with a few rows as hot, so that joins are salted."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(components, "BROADCAST_NODES", 0)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plans of the intermediate tables that the test writes."""
    plans, save_table = [], scratch.save_table

    def record_plan_and_save(df, *args):
        plans.append(get_executed_plan(df))
        return save_table(df, *args)

    monkeypatch.setattr(scratch, "save_table", record_plan_and_save)
    return plans
