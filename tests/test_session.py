"""Test concurrent job execution."""

import time
from threading import Barrier

import pytest

from yieldlab.session import run_concurrently


def test_jobs_run_concurrently_with_own_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_job(name):
        sc.setLocalProperty("job", f"{sc.getLocalProperty('job')}/{name}")
        barrier.wait()
        return sc.getLocalProperty("job")

    sc.setLocalProperty("job", "load")
    assert run_concurrently(spark, lambda: run_job("a"), lambda: run_job("b")) == [
        "load/a",
        "load/b",
    ]
    assert sc.getLocalProperty("job") == "load"


def test_exception_is_raised_after_other_jobs_complete(spark):
    completed = []

    def run_slow_job():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_job)
    assert completed == ["slow"]
