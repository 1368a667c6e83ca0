"""Streams over the feed, stopped and started again, against the same feed read at once."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from compare import data_dir, normalize
from liftboard.operators.feed import latest_player_weeks
from liftboard.plans.analysis import analyze
from liftboard.sources import read_player_weeks, typed_weekly
from liftboard.streaming import baseline, leaderboard, snapshot
from liftboard.streaming.versions import VersionedTable


def rows_of(df):
    return normalize([tuple(r) for r in df.collect()])


def test_snapshot_survives_stops_between_and_inside_batches(spark, tmp_path, monkeypatch):
    feed = read_player_weeks(spark, os.path.join(data_dir("odd"), "player_weeks.parquet"))
    source, table, checkpoint = (str(tmp_path / name) for name in ("loads", "table", "checkpoint"))
    loads = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    start = lambda: snapshot.start_snapshot(spark, source, table, checkpoint, max_files_per_trigger=2)

    loads[0].coalesce(3).write.parquet(source)
    start()
    before = rows_of(snapshot.read_snapshot(spark, table))

    # The second load is merged and written, but the run ends before it counts.
    loads[1].coalesce(1).write.mode("append").parquet(source)
    with monkeypatch.context() as patch:
        def stop(*args):
            raise RuntimeError("stopped")
        patch.setattr(VersionedTable, "publish", stop)
        with pytest.raises(StreamingQueryException):
            start()
    assert rows_of(snapshot.read_snapshot(spark, table)) == before

    loads[2].coalesce(1).write.mode("append").parquet(source)
    start()
    start()
    assert rows_of(snapshot.read_snapshot(spark, table)) == rows_of(latest_player_weeks(feed))


def test_leaderboard_equals_that_of_all_loads_after_every_batch(spark, tmp_path):
    feed = read_player_weeks(spark, os.path.join(data_dir("sf0.001"), "player_weeks.parquet"))
    source, log, published, checkpoint = (str(tmp_path / name) for name in ("loads", "log", "published", "checkpoint"))
    # The second load has two seasons only, the last one nothing that is analysed.
    parts = [feed.where("season % 3 != 0 or week < 9"), feed.where("season in (2012, 2015) and week >= 9"),
             feed.where("season % 3 = 0 and season not in (2012, 2015) and week >= 9"), feed.where("season_type = 'POST'").limit(5)]
    for k, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(source)
        leaderboard.start_leaderboard(spark, source, log, published, checkpoint)
        want = analyze(typed_weekly(read_player_weeks(spark, source))).board
        assert rows_of(leaderboard.read_published(spark, published)) == rows_of(want)
    assert len(rows_of(want)) > 0


def test_reads_touch_current_partitions_only_and_replaced_ones_go(spark, tmp_path):
    schema = spark.range(0).selectExpr("cast(id as int) as season", "id as x").schema
    table = VersionedTable(str(tmp_path / "table"), schema, ["season"])
    rows = lambda *r: spark.createDataFrame(r, schema)
    for batch, data in enumerate([rows((1, 1), (2, 1)), rows((1, 2)), rows((1, 3)), rows((3, 4))]):
        table.replace(data, table.places(data), batch)
        table.replace(rows((1, 99)), {"season=1"}, batch)
    current = table.read(spark)
    assert sorted(map(tuple, current.collect())) == [(1, 3), (2, 1), (3, 4)]
    assert len(current.inputFiles()) >= 3 and "PartitionFilters: [concat_ws" in current._jdf.queryExecution().toString()
    assert len(list((tmp_path / "table" / "rows").glob("*/*/*.parquet"))) == 3
    assert sorted(map(tuple, table.read(spark, {"season=2"}).collect())) == [(2, 1)]


@pytest.mark.parametrize(
    "stream",
    [snapshot.stream_player_weeks_snapshot, baseline.stream_season_baseline, leaderboard.stream_leaderboard_refresh],
)
def test_a_rewritten_file_is_read_again(spark, tmp_path, stream):
    feed = pq.read_table(os.path.join(data_dir("sf0.001"), "player_weeks.parquet"))
    third = len(feed) // 3

    def run(folder, name, rows, modified):
        path = tmp_path / folder / f"{name}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(rows, path)
        os.utime(path, (modified, modified))
        return rows_of(stream(spark, str(path.parent)))

    first = run("feed", "player_weeks", feed[:third], 10**9)
    # More rows at the same time of change, then as many rows at another time, then a new file.
    longer = run("feed", "player_weeks", feed[: 2 * third], 10**9)
    assert longer == run("longer", "player_weeks", feed[: 2 * third], 10**9) != first
    assert run("feed", "player_weeks", feed[:third], 10**9 + 1) == first
    assert run("feed", "player_weeks_2", feed[third:], 10**9 + 2) == run("whole", "player_weeks", feed, 10**9)
