"""CSV outputs keep strings exact and rows in order."""

from __future__ import annotations

import glob

from compare import data_dir
from liftboard.plans.store_jobs import full_analysis_run
from liftboard.sources import read_csv, write_csv, write_ordered_csv

# Made-up names that a careless reader or writer would change.
NAMES = [" A B ", "A B", "", None, 'said "x", he', "two\nlines", "back\\slash", "\\", "tab\t", "été"]


def test_strings_come_back_exactly(spark, tmp_path):
    df = spark.createDataFrame([(k, n) for k, n in enumerate(NAMES)], "k long, name string")
    for _ in range(2):  # a second run replaces the first
        write_csv(df, f"{tmp_path}/names")
        assert dict(map(tuple, read_csv(spark, f"{tmp_path}/names", df.schema).collect())) == dict(enumerate(NAMES))


def test_files_have_a_header_and_follow_the_order(spark, tmp_path):
    df = spark.range(500).selectExpr("(id * 7) % 500 AS k", "'x' AS name").repartition(7)
    write_ordered_csv(df, f"{tmp_path}/ordered", ["k"])
    rows = []
    for name in sorted(glob.glob(f"{tmp_path}/ordered/part-*")):
        with open(name) as file:
            head, *lines = file.read().splitlines()
        assert head == "k,name"
        rows += [int(x.split(",")[0]) for x in lines]
    assert rows == list(range(500))


def test_a_second_full_run_replaces_the_first(spark):
    folder = data_dir("sf0.001")
    first, second = ({r.output: r.row_count for r in full_analysis_run(spark, folder).collect()} for _ in range(2))
    assert first == second and set(first) == {"leaderboard", "pairs", "baseline"} and first["baseline"] == 19
