"""Core operators on small rows built here, odd rows included (ties, NULL ids and names)."""

from __future__ import annotations

from pyspark.sql import functions as F

from liftboard.functions import ratio
from liftboard.operators import attribution as A
from liftboard.operators import ranking as R
from liftboard.operators import scoring as Sc

PASSER_COLS = "season int, week int, recent_team string, player_id string, player_display_name string, attempts long"


def test_primary_passer_tie_goes_to_lowest_id_and_skips_null_ids(spark):
    # Made-up passer rows for the test.
    rows = [
        (2010, 1, "AAA", "00-2", "Second", 30),
        (2010, 1, "AAA", "00-1", "First", 30),      # tie on attempts: lowest id wins
        (2010, 1, "AAA", "00-3", "Third", 12),
        (2010, 2, "AAA", None, "Nobody", 40),       # most attempts but no id
        (2010, 2, "AAA", "00-4", None, 25),         # winner by id; its name comes from the row without one
        (2010, 2, "BBB", "00-5", "Fifth", 0),
        (None, 3, "AAA", "00-6", "Sixth", 10),      # no season: not a team-week
    ]
    got = {
        (r.season, r.week, r.recent_team): (r.qb_id, r.qb_name)
        for r in A.primary_qb(spark.createDataFrame(rows, PASSER_COLS)).collect()
    }
    assert got[(2010, 1, "AAA")] == ("00-1", "First")
    assert got[(2010, 2, "AAA")] == ("00-4", "Nobody")
    assert got[(2010, 2, "BBB")] == ("00-5", "Fifth")
    assert len(got) == 3


def test_career_starts_counts_team_weeks(spark):
    rows = [(2010, w, "AAA", "00-1", "First", 30) for w in range(1, 6)] + [
        (2011, 1, "BBB", "00-1", "First", 10),
        (2011, 1, "BBB", "00-2", "Second", 20),
    ]
    starts = A.career_starts(A.primary_qb(spark.createDataFrame(rows, PASSER_COLS)))
    assert {r.qb_id: r.career_starts for r in starts.collect()} == {"00-1": 5, "00-2": 1}


def test_ratio_is_null_on_zero_or_null_denominator(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0), (1.0, None)], "a double, b double")
    assert [r.q for r in df.select(ratio("a", "b").alias("q")).collect()] == [0.5, None, None]


def _board(spark, scores):
    return spark.createDataFrame(
        [(f"00-{i}", f"P{i}", s, s, 0.0, 10) for i, s in enumerate(scores)],
        "qb_id string, qb_name string, net_blended double, elev_blended double, "
        "depr_blended double, qualifying_receivers long",
    )


def test_ranks_run_on_over_many_partitions(spark):
    # Made-up scores, many of them equal.
    board = _board(spark, [(k * 37 % 50) / 7 for k in range(400)]).withColumn("half", F.expr("if(qb_id < '00-2', null, 'b')"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = R.rank_leaderboard(board, partition_by=("half",))
        whole = R.rank_leaderboard(board)
        plans = [d._jdf.queryExecution().executedPlan().toString() for d in (whole, R.top_bottom(whole))]
        ends = [r["rank"] for r in R.top_bottom(whole).orderBy("rank").collect()]
        got, all_rows = ranked.collect(), whole.orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    order = lambda r: (-round(r.net_blended, 9), r.qb_id)
    assert [r["rank"] for r in all_rows] == list(range(1, 401)) and all_rows == sorted(all_rows, key=order)
    for half in (None, "b"):
        rows = sorted((r for r in got if r.half == half), key=order)
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) > 100
    assert ends == [*range(1, 11), *range(396, 401)]
    # No window sorts the board itself.
    assert not any("row_number" in p or "net_blended" in line for p in plans for line in p.splitlines() if "Window" in line)


def test_rank_is_unique_in_score_order_with_ties_broken_by_id(spark):
    ranked = R.rank_leaderboard(_board(spark, [0.5, 0.9, 0.5, -0.1]))
    order = [(r.rank, r.qb_id) for r in ranked.orderBy("rank").collect()]
    assert order == [(1, "00-1"), (2, "00-0"), (3, "00-2"), (4, "00-3")]


def test_excerpt_lists_each_passer_once_when_ends_overlap(spark):
    ranked = R.rank_leaderboard(_board(spark, [0.1 * i for i in range(12)]))
    ex = R.top_bottom(ranked).collect()
    assert sorted(r.rank for r in ex) == list(range(1, 13))
    ranked = R.rank_leaderboard(_board(spark, [0.1 * i for i in range(20)]))
    assert sorted(r.rank for r in R.top_bottom(ranked).collect()) == list(range(1, 11)) + list(range(16, 21))


def test_report_has_one_line_per_passer(spark):
    ranked = R.rank_leaderboard(_board(spark, [0.3, -0.2]))
    lines = R.format_report(ranked.withColumn("career_starts", F.lit(60).cast("long")))
    assert [r[0] for r in lines.select(lines.columns[-1]).orderBy(lines.columns[-1]).collect()] == [
        "1     P0                         +0.30   0.30   0.00     10      60",
        "2     P1                         -0.20  -0.20   0.00     10      60",
    ]


# Published results of the method: receivers, highs and lows in yards and touchdowns, and the
# expected count of four passers, then elevation, depression and net score.
PUBLISHED = [
    (19, 6, 5, 1, 3, 3.3642857142857143, 1.634819532908705, 0.5944798301486199, 1.0403397027600851),
    (17, 9, 11, 5, 3, 6.354112554112554, 1.5737838942635238, 0.6295135577054094, 0.9442703365581144),
    (20, 4, 2, 11, 5, 5.711652236652236, 0.5252420623140716, 1.4006454995041908, -0.8754034371901193),
    (16, 5, 4, 10, 8, 4.528113553113553, 0.9937913321333955, 1.987582664266791, -0.9937913321333955),
]


def test_scores_equal_published_ones(spark):
    totals = spark.createDataFrame(
        [(str(k), "", *r[:5], 1.0, r[5]) for k, r in enumerate(PUBLISHED)],
        "qb_id string, qb_name string, qualifying_receivers long, ypg_highs long, tdpg_highs long, ypg_lows long, tdpg_lows long, "
        "expected_equal double, expected_seasons double",
    )
    starts = spark.createDataFrame([("0", 52)], "qb_id string, career_starts long")
    for row in Sc.score_passers(totals, starts).collect():
        want = PUBLISHED[int(row.qb_id)][6:]
        assert all(abs(a - b) < 1e-9 for a, b in zip((row.elev_blended, row.depr_blended, row.net_blended), want))
