"""The keyed table and the live board, with stops in the middle of a batch."""

import os

import pytest
from pyspark.sql import functions as F

from frostline.operators import state
from frostline.operators.board import operations_board
from frostline.plans.keyed import KeyedTable
from frostline.session import work_path
from frostline.sources import messages
from frostline.sources.tables import read_table
from frostline.streaming import board
from frostline.streaming.sources import topic_mirror_stream

ROW = "k string, part int, v int"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_keyed_table_keeps_the_newest_row_of_each_key(spark):
    root = work_path(spark, "keyed")
    table = KeyedTable(spark, root, ["k", "part"], most_folders=3)
    assert table.read() is None
    want = {}
    for i in range(9):
        changed = {("a", i % 3): i, (None, 1): i, (f"k{i}", None): i}
        gone = {key for key in changed if changed[key] % 4 == 3}
        rows = spark.createDataFrame([(*key, v) for key, v in changed.items()], ROW)
        assert table.apply(f"batch {i}", rows, deleted=F.col("v") % 4 == 3)
        want = {key: v for key, v in (want | changed).items() if key not in gone}
        assert _rows(table.read().select("k", "part", "v")) == sorted([(*key, v) for key, v in want.items()], key=str)
    again = KeyedTable(spark, root, ["k", "part"])
    assert not again.apply("batch 8", spark.createDataFrame([("a", 0, -1)], ROW))
    assert _rows(again.read()) == _rows(table.read())


def test_keyed_table_writes_only_changed_rows(spark):
    root = work_path(spark, "keyed_size")
    table = KeyedTable(spark, root, ["id"])
    table.apply("all", spark.range(50_000).withColumn("v", F.rand(1)))
    table.apply("few", spark.range(3).withColumn("v", F.lit(0.0)))
    written = [spark.read.parquet(os.path.join(root, entry[2])).count() for entry in table._entries]
    assert written == [50_000, 3] and table.read().count() == 50_000


def test_a_failed_batch_leaves_the_table_as_it_was(spark):
    table = KeyedTable(spark, work_path(spark, "keyed_failure"), ["id"])
    table.apply("first", spark.range(3))
    with pytest.raises(Exception):
        table.apply("second", spark.range(5).withColumn("id", F.raise_error(F.lit("stopped half way")).cast("long")))
    assert table.read().count() == 3 and not table.applied("second")


@pytest.fixture(scope="module")
def topic(spark, sf001):
    folder = work_path(spark, "board_topic")
    records = read_table(spark, sf001, "sensor_messages")
    for i in range(3):
        records.where(F.col("topic_offset") % 3 == i).coalesce(1).write.parquet(f"{folder}/c{i}")
    return folder + "/*"


def test_board_after_a_stop_in_mid_batch_equals_the_batch_job(spark, sf001, topic, monkeypatch):
    root = work_path(spark, "board")
    dimensions = [read_table(spark, sf001, n) for n in ("spoilage_reference", "container_metadata", "market_price_data")]
    applied = KeyedTable.apply

    def stopped(table, batch_id, rows, deleted=None):
        """Fails in the second batch, when its rows are written but not yet in the log."""
        if batch_id.endswith("#1"):
            rows.write.parquet(os.path.join(table.root, "left-over"))
            raise RuntimeError("stopped")
        return applied(table, batch_id, rows, deleted)

    monkeypatch.setattr(KeyedTable, "apply", stopped)
    board.start_landing(topic_mirror_stream(spark, topic, 1), root, available_now=True).awaitTermination()
    with pytest.raises(Exception, match="stopped"):
        board.start_board(spark, root, *dimensions, available_now=True, max_files_per_trigger=1).awaitTermination()
    assert 0 < board.read_board(spark, root).count()
    monkeypatch.undo()
    for _ in range(2):  # the second run finds nothing new
        board.run_board(spark, topic_mirror_stream(spark, topic, 1), root, *dimensions, until_caught_up=True)

    decoded = messages.decode_messages(read_table(spark, sf001, "sensor_messages"), zone="+08:00")
    accepted = messages.accepted_readings(decoded)
    assert _rows(board.read_raw_readings(spark, root)) == _rows(accepted)
    assert _rows(board.read_rejected_messages(spark, root)) == _rows(messages.rejected_records(decoded))
    want = operations_board(state.container_state(accepted), *dimensions)

    def rounded(df):
        return _rows(df.withColumn("best_market_profit", F.round("best_market_profit", 4)))

    assert rounded(board.read_board(spark, root)) == rounded(want)
    assert want.where("risk_level is null").count() and want.where("best_market_id is not null").count()


def test_board_command_runs_until_it_has_caught_up(spark, sf001, topic, capsys):
    from frostline.__main__ import main

    root = work_path(spark, "board_command")
    assert main(["board", "--tables", sf001, "--root", root]) == 2
    assert main(["board", "--tables", sf001, "--root", root, "--topic-folder", topic, "--zone", "UTC", "--until-caught-up"]) == 0
    decoded = messages.decode_messages(read_table(spark, sf001, "sensor_messages"))
    assert _rows(board.read_raw_readings(spark, root)) == _rows(messages.accepted_readings(decoded))


def test_board_runs_until_it_is_stopped(spark, sf001, topic):
    """Without --until-caught-up both queries go on; stopping one ends the run and the other."""
    import threading
    import time

    root = work_path(spark, "board_running")
    dimensions = [read_table(spark, sf001, n) for n in ("spoilage_reference", "container_metadata", "market_price_data")]
    others = {q.id for q in spark.streams.active}
    run = threading.Thread(target=board.run_board, args=(spark, topic_mirror_stream(spark, topic), root, *dimensions), kwargs={"interval": "1 second"})
    run.start()
    deadline = time.time() + 120
    while time.time() < deadline and board.read_board(spark, root).isEmpty():
        time.sleep(1)
    assert run.is_alive() and not board.read_board(spark, root).isEmpty()
    mine = [q for q in spark.streams.active if q.id not in others]
    assert len(mine) == 2
    mine[0].stop()
    run.join(timeout=60)
    assert not run.is_alive() and not any(q.isActive for q in mine)
