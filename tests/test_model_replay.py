"""Demand model replay uses a column-pruned history, and a slow model version does not block the others."""

from threading import Event

import pytest
from tallyshelf.session import run_concurrently


def test_queued_action_starts_when_any_running_action_finishes(spark):
    third_started = Event()
    assert run_concurrently(
        spark, lambda: third_started.wait(30), lambda: 2, third_started.set, at_once=2
    ) == [True, 2, None]
    assert run_concurrently(spark, at_once=2) == []
