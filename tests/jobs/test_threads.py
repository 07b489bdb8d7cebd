import threading
import time
from pathlib import Path

import pytest

from runsieve.jobs.threads import run_concurrently
from runsieve.sources.scratch import scratch_path, scratch_scope


def test_steps_run_concurrently_and_preserve_result_order(spark):
    second_ran = threading.Event()
    assert run_concurrently(spark, [lambda: second_ran.wait(30), second_ran.set]) == [
        True,
        None,
    ]


def test_exception_propagates_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(time.sleep(0.2))]
        )
    assert completed


def test_steps_inherit_caller_scratch_scope(spark):
    def get_scratch_dir() -> Path:
        return Path(scratch_path(spark, "step")).parent

    with scratch_scope(spark):
        assert run_concurrently(spark, [get_scratch_dir]) == [get_scratch_dir()]
