"""Tests for Spark session defaults and concurrent action execution."""

import threading

import pytest

from remitscope.session import build_session, run_concurrently


def test_defaults_do_not_override_startup_config(spark):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == time_zone != "UTC"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=60)

    def action(result):
        barrier.wait()
        return result

    assert run_concurrently(spark, [lambda: action("a"), lambda: action("b")]) == [
        "a",
        "b",
    ]


def test_error_is_raised_after_all_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(9).count())]
        )
    assert counts == [9]
