"""Fault injection helpers that simulate node loss by failing a job or dropping its shuffle data."""

from contextlib import contextmanager
from itertools import count

import pytest

FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1, *, after: bool = False):
    """Inject a failure at the given call of ``owner.name`` and assert that the block raises it.

    If ``after`` is true, the original call completes before the error is raised.
    """
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def simulate_shuffle_loss(spark) -> None:
    """Unregister all of the executor's shuffle outputs so that Spark treats them as lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
