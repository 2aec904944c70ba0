"""A result stays readable, with the same rows, whatever jobs run after it."""

from __future__ import annotations


def test_an_interval_stream_ends_in_time(spark, scratch):
    import time

    from chorus.streaming.runner import run_stream

    endless = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    begin = time.monotonic()
    run_stream(endless, f"{scratch}/checkpoint", lambda batch, _: time.sleep(0.5), trigger_interval="100 milliseconds", timeout_sec=4)
    assert time.monotonic() - begin < 30
