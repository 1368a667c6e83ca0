"""How often jobs shuffle the feed, which decides what they cost on large tables."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.operators import attribution as A
from liftboard.operators import feed as Fd
from liftboard.operators import fixed_effects as Fe
from liftboard.operators import identity as Id
from liftboard.operators import quality as Qa
from liftboard.plans import feed_jobs as FJ
from liftboard.plans.analysis import analyze
from liftboard.sources import read_player_weeks, typed_weekly
from liftboard.streaming import snapshot
from liftboard.streaming.versions import VersionedTable


@pytest.fixture
def feed(spark):
    # Made-up player-weeks: a receiver's row twice, restated once, and a passer.
    def row(player, position, yards, hour):
        values = dict(season=2010, week=1, season_type="REG", recent_team="AAAA", player_id=player, player_display_name=player,
                      position=position, attempts=5, receiving_yards=yards, ingested_at=dt.datetime(2010, 9, 9, hour))
        return tuple(values.get(c) for c in S.PLAYER_WEEKS_COLUMNS)

    return spark.createDataFrame([row("r", "WR", 1.0, 1), row("r", "WR", 1.0, 1), row("r", "WR", 2.0, 2), row("q", "QB", 0.0, 1)], S.PLAYER_WEEKS)


@pytest.fixture
def folder(spark, feed, tmp_path):
    feed.write.parquet(str(tmp_path / "player_weeks.parquet"))
    spark.createDataFrame([], S.STAT_CORRECTIONS).write.parquet(str(tmp_path / "stat_corrections.parquet"))
    return str(tmp_path)


def plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def shuffles(rows):
    return plan(rows).count(" Exchange ")


def test_latest_view_shuffles_the_feed_once(feed):
    latest = Fd.latest_player_weeks(feed)
    assert shuffles(latest) == 1
    assert sorted((r.player_id, r.receiving_yards) for r in latest.collect()) == [("q", 0.0), ("r", 2.0)]


def test_latest_view_takes_one_pass_over_the_sorted_rows(feed):
    latest = plan(Fd.latest_player_weeks(feed))
    assert latest.count("Window") == 1 and latest.count("- Sort [") == 1


def test_latest_view_of_odd_copies(spark):
    # Made-up loads: player, yards, targets and hour. Copies with signed zeros, NaN and nulls; a restatement with two rows; rows without an id.
    loads = [("z", 0.0, 1, 1), ("z", -0.0, 1, 1), ("n", float("nan"), None, 1), ("n", float("nan"), None, 1), ("r", 1.0, 1, 1), ("r", 3.0, 1, 2), ("r", 2.0, 1, 2),
             ("r", 3.0, 1, 2), (None, 1.0, 1, 1), (None, 1.0, 1, 1), (None, 2.0, 1, 2), ("u", 1.0, 1, None), ("u", 2.0, 1, 1), ("v", 1.0, 1, None)]

    def row(player, yards, targets, hour):
        values = dict(season=2010, week=1, season_type="REG", recent_team="AAAA", player_id=player, player_display_name="x", position="WR",
                      receiving_yards=yards, targets=targets, ingested_at=hour and dt.datetime(2010, 9, 9, hour))
        return tuple(values.get(c) for c in S.PLAYER_WEEKS_COLUMNS)

    latest = Fd.latest_player_weeks(spark.createDataFrame([row(*x) for x in loads], S.PLAYER_WEEKS))
    found = sorted(f"{r.player_id} {r.receiving_yards} {r.targets}" for r in latest.collect())
    assert found == ["None 1.0 1", "None 2.0 1", "n nan None", "r 2.0 1", "r 3.0 1", "u 2.0 1", "v 1.0 1", "z 0.0 1"]


def test_latest_view_has_no_negative_zeros(feed):
    signed = feed.withColumn("receiving_yards", F.lit(-0.0))
    assert {str(r.receiving_yards) for r in Fd.latest_player_weeks(signed).collect()} == {"0.0"}


def test_corrections_are_merged_without_another_shuffle_of_the_feed(spark, folder):
    assert shuffles(FJ.corrected_feed(spark, folder)) == 2  # the feed and the corrections


def test_corrected_baseline_adds_only_the_shuffle_of_its_sums(spark, folder):
    assert shuffles(FJ.corrected_season_baseline(spark, folder)) == 3


def test_quality_summary_shuffles_the_feed_once(feed):
    summary = Qa.weekly_quality_summary(feed)
    assert shuffles(summary) == 2  # the feed and the sums
    assert [r[:] for r in summary.select("rows", "repeated_copies", "restated_keys").collect()] == [(4, 1, 1)]


def test_unmatched_players_take_three_scans_and_normalise_spellings_once(spark, folder):
    identified = plan(Id.identify_unmatched(read_player_weeks(spark, f"{folder}/player_weeks.parquet")))
    assert identified.count("FileScan") == 3
    # One for the rows without an id, one above the groups of each spelling.
    assert len(re.findall(r"ArrowEvalPython.*\n", identified)) == 2
    assert re.search(r"ArrowEvalPython.*\n[^\n]*SortAggregate\(key=\[season#\d+, recent_team#\d+, player_display_name#\d+\]", identified)


def test_unmatched_players_on_rows_with_gaps(spark, feed):
    # Made-up rows: team, id, name, and the id and source to find.
    cases = [
        ("A", "p1", "Ann Lee", "p1", "given"), ("A", "p1", "ann  lee", "p1", "given"), ("A", None, " ANN LEE", "p1", "matched"), ("A", None, " ANN LEE", "p1", "matched"),
        ("A", "p2", "Bo", "p2", "given"), ("A", "p3", "BO", "p3", "given"), ("A", "00-0000000", "bo", "name:bo", "name"),
        (None, "p4", "Cy", "p4", "given"), (None, None, "Cy", "name:cy", "name"), (None, None, None, None, "none"),
        ("A", "p5", " ", "p5", "given"), ("A", "00-0000000", " ", "00-0000000", "none"), (None, None, "", None, "none"), ("A", "p6", None, "p6", "given"),
    ]
    rows = [tuple({"season": 2010, "recent_team": t, "player_id": i, "player_display_name": n}.get(c) for c in S.PLAYER_WEEKS_COLUMNS) for t, i, n, *_ in cases]
    found = Id.identify_unmatched(spark.createDataFrame(rows, S.PLAYER_WEEKS))
    columns = ["recent_team", "player_display_name", "player_id", "id_source"]
    assert sorted(map(repr, map(tuple, found.select(*columns).collect()))) == sorted(repr((t, n, i, s)) for t, _, n, i, s in cases)
    assert Id.identify_unmatched(feed.limit(0)).count() == 0


def test_snapshot_writes_weeks_from_the_shuffle_of_the_merge(feed, tmp_path, monkeypatch):
    merged = []
    monkeypatch.setattr(VersionedTable, "replace", lambda self, rows, places, batch_id: merged.append(rows))
    snapshot.upsert_batch(feed, 0, snapshot.snapshot_table(str(tmp_path / "table")))
    assert shuffles(merged[0]) == 1


def test_weeks_of_a_batch_are_told_apart_before_they_are_named(feed, tmp_path, monkeypatch):
    plans, collect = [], type(feed).collect
    monkeypatch.setattr(type(feed), "collect", lambda rows: (plans.append(plan(rows)), collect(rows))[1])
    # Made-up rows: some of them without a week.
    rows = feed.unionByName(feed.withColumn("week", F.lit(None).cast("int")))
    assert snapshot.snapshot_table(str(tmp_path)).places(rows) == {"season=2010/week=1", "season=2010/week=null"}
    assert re.search(r"HashAggregate\(keys=\[season#\d+, week#\d+\]", plans[0])


def test_weeks_of_a_receiver_with_a_team_are_credited_together(feed):
    passers = feed.where("position = 'QB'")
    credited = A.attribute_to_primary(feed.where("position = 'WR'"), A.primary_qb(passers))
    assert re.search(r"SortMergeJoin \[season#\d+, recent_team#\d+\]", plan(credited))
    assert [r.qb_id for r in credited.collect()] == ["q"] * 3


def test_stints_are_summed_up_where_a_team_s_weeks_have_met(feed):
    stints = plan(analyze(typed_weekly(feed)).stints)
    assert re.search(r"HashAggregate\(keys=\[season#.*partial_count.*\n.*\n(.*\n)?.*\n.*SortMergeJoin \[season#\d+, recent_team#\d+\]", stints)


def test_corrected_leaderboard_reads_the_stored_stints(spark, folder, monkeypatch):
    boards = []
    write = FJ.write_ordered_csv
    monkeypatch.setattr(FJ, "write_ordered_csv", lambda board, *to: (boards.append(board), write(board, *to)))
    FJ.corrected_leaderboard(spark, folder)
    files = boards[0].inputFiles()
    assert files and not [f for f in files if "/corrected_feed/" in f]


def test_steps_of_the_fixed_effects_leave_the_matrix_in_place_and_broadcast_nothing(spark, monkeypatch):
    plans, write = {}, Fe._Store.__call__
    monkeypatch.setattr(Fe._Store, "__call__", lambda self, rows, name: (plans.update({name: plan(rows)}), write(self, rows, name))[1])
    # Made-up stints of receivers who share passers.
    rows = [(2010 + k % 3, f"q{k % 5}", f"p{k % 7}", 6 + k % 4, k % 11 / 5, k % 4 / 3) for k in range(60)]
    stints = spark.createDataFrame(rows, "season int, qb_id string, player_id string, games_together long, era_adj_ypg double, era_adj_tdpg double")
    assert Fe.passer_fixed_effects(stints).count() == 5
    steps = {name: text for name, text in plans.items() if re.match("(state|moved|groups|near)-", name)}
    assert {"moved-1", "near-0"} <= set(steps) and not [name for name, text in steps.items() if "Broadcast" in text]
    # The unknowns move to the matrix, the sums to their unknowns, and these to the sums.
    assert steps["moved-1"].count("ENSURE_REQUIREMENTS") == 3
