"""Fixtures for exercising the operators' large-table code paths."""

import pytest

from mailyield.llm import secret_scan, tables


@pytest.fixture
def as_if_large(configured, monkeypatch):
    """Disable broadcasting of any data that grows with the corpus."""
    monkeypatch.setattr(tables, "BROADCAST_BYTES", 0)
    for module in (tables, secret_scan):
        monkeypatch.setattr(module, "BROADCAST_ROWS", 0)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
