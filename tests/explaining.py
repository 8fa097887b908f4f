"""Helpers for checking physical plans for operators that do not scale."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        frame.explain(mode)
    return stdout.getvalue()


@contextmanager
def written_frames() -> Iterator[list[DataFrame]]:
    """Yield a list that captures every DataFrame written within the block."""
    frames = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, frame):
        frames.append(frame)
        original_init(writer, frame)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield frames


def assert_scalable(frame: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-wise Python UDFs.

    Single-partition shuffles are allowed only for partial aggregates.
    """
    plan = plan_of(frame)
    assert not any(operator in plan for operator in UNSCALABLE_OPERATORS), plan
    for operator, child in pairwise(plan.splitlines()):
        assert "Exchange SinglePartition" not in operator or "[partial_" in child, plan
