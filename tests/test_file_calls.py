"""Tests that storage calls use threads only at high latency, with the same results either way."""

import threading
from types import SimpleNamespace

import pytest

from shardwright import tasks
from shardwright.storage import Folder

QUICK, SLOW = 0.0001, 0.03


@pytest.fixture
def call_each():
    return tasks.make_io_starmap(None, Folder("gs://captures/frames"))


@pytest.fixture
def takes(monkeypatch):
    """Return a stub call that advances a fake clock and yields whether a worker thread ran it."""
    clock = SimpleNamespace(now=0.0)
    caller_thread = threading.current_thread()
    monkeypatch.setattr(tasks, "perf_counter", lambda: clock.now, raising=False)

    def simulate_call(seconds: float):
        clock.now += seconds
        yield threading.current_thread() is not caller_thread

    return simulate_call


def test_low_latency_store_uses_no_threads(call_each, takes):
    in_thread = [
        threaded for (threaded,) in call_each(takes, zip([SLOW] + [QUICK] * 2000))
    ]
    assert in_thread == [False] * 2001


def test_high_latency_store_keeps_using_threads_across_batches(call_each, takes):
    assert [threaded for (threaded,) in call_each(takes, zip([SLOW] * 20))] == [
        False
    ] * 2 + [True] * 18
    assert [threaded for (threaded,) in call_each(takes, zip([SLOW] * 3))] == [True] * 3


def test_switches_to_threads_when_latency_increases(call_each, takes):
    in_thread = [
        threaded for (threaded,) in call_each(takes, zip([QUICK] * 100 + [SLOW] * 20))
    ]
    assert not any(in_thread[:100]) and all(in_thread[105:])


@pytest.mark.parametrize("seconds", [QUICK, SLOW])
def test_preserves_order_of_null_duplicate_and_empty_calls(call_each, takes, seconds):
    def repeat_value(value, times: int):
        list(takes(seconds))
        yield from [value] * times

    calls = [(None, 1), ("a", 0), ("a", 2), ("a", 2), ("", 1)] * 5
    assert list(map(list, call_each(repeat_value, calls))) == [
        [value] * n for value, n in calls
    ]
    assert not list(call_each(repeat_value, []))
    with pytest.raises(TypeError):
        list(call_each(repeat_value, [*calls, ("a", None)]))
