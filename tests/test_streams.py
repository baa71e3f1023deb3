"""Streaming jobs over replay logs: watermarks, serving tables and restarts."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from tickflow.schemas import CANDLE_ROWS
from tickflow.sources import replay
from tickflow.sources.replay import stage_replay_log


def _candle(symbol, seconds, seq):
    row = {f.name: None for f in CANDLE_ROWS.fields}
    row.update(symbol=symbol, open_time=seconds * 1000, close_time=seconds * 1000 + 59999,
               high="2", low="1", close="1.5", volume="1", run_id=1, seq=seq)
    return tuple(row[f.name] for f in CANDLE_ROWS.fields)


def test_very_long_histories_take_fewer_micro_batches_in_the_same_order(spark, tmp_path):
    log = str(tmp_path / "log")
    assert stage_replay_log(spark.range(136).orderBy("id", ascending=False), log, "id", rows_per_batch=1) == 8
    rows = spark.read.parquet(log).collect()
    assert sorted((r["id"], r["batch"], r["micro"]) for r in rows) == [(i, i, i // 17) for i in range(136)]


def test_files_of_a_replay_log_are_dealt_out_evenly_to_tasks(spark, tmp_path):
    log = str(tmp_path / "log")
    stage_replay_log(spark.range(136), log, "id", rows_per_batch=1)
    names = [n.rsplit("/", 1)[-1] for n in spark.read.parquet(log).inputFiles() if "micro=8" not in n]
    tasks = Counter(n.split("-")[1] for n in names)
    assert sorted(tasks.values()) == [2, 2, 2, 2]


def test_several_tasks_can_read_a_micro_batch(spark, tmp_path):
    log = str(tmp_path / "log")
    stage_replay_log(spark.range(600_000), log, "id", rows_per_batch=600_000)
    assert pq.ParquetFile(next((tmp_path / "log" / "micro=0").glob("*.parquet"))).num_row_groups > 2
