"""The current view of the feed: re-deliveries collapsed, restatements resolved,
stat corrections merged.

All steps need the rows of a player-week together. The feed is therefore shuffled
once, by the key of the corrections, and sorted once; each later step finds its rows
in place, because the keys begin alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from liftboard import schema as S

# A correction addresses every row of this key.
CORRECTION_KEY = ["season", "week", "season_type", "recent_team", "player_id"]

# A player-week version: rows with equal values here are loads of the same row.
VERSION_KEY = [*CORRECTION_KEY, "player_display_name", "position"]

# Measures a correction replaces.
CORRECTED_MEASURES = ["attempts", "receptions", "targets", "receiving_yards", "receiving_tds"]


def all_present(cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def number_copies(feed: DataFrame, place: Sequence[str] = CORRECTION_KEY) -> DataFrame:
    """The feed with a number ``_copy`` for each row, from 1, among the rows that equal it.

    Rows come out sorted by VERSION_KEY, and dealt out by the columns ``place``. These
    must be equal for all rows of a player-week.
    """
    # Equal rows share a rank and take successive row numbers.
    loads = _loads(place)
    return feed.repartition(*place).withColumn("_copy", F.row_number().over(loads) - F.rank().over(loads) + 1)


def _version(place: Sequence[str]) -> list[str]:
    """VERSION_KEY and the columns of ``place``, which tell Spark that rows of a version are together."""
    return [*VERSION_KEY, *(c for c in place if c not in VERSION_KEY)]


def _loads(place: Sequence[str]) -> WindowSpec:
    """The loads of a version, latest first, with equal rows side by side."""
    rest = [c for c in S.PLAYER_WEEKS_COLUMNS if c not in [*VERSION_KEY, "ingested_at"]]
    return Window.partitionBy(*_version(place)).orderBy(F.desc("ingested_at"), *rest)


def latest_player_weeks(feed: DataFrame, place: Sequence[str] = CORRECTION_KEY) -> DataFrame:
    """Collapse exact copies and keep each version key's latest load.

    For keys without a NULL, the rows at the key's latest ``ingested_at``
    stay (several if they differ); rows with a NULL key part all stay. The
    result is idempotent and independent of row order. For ``place`` see
    ``number_copies``.
    """
    # Both columns come from one pass over the sorted rows; a filter between them would make it two.
    rows = number_copies(feed, place).withColumn("_latest", F.first("ingested_at").over(_loads(place)))
    latest = F.col("ingested_at").eqNullSafe(F.col("_latest"))
    current = rows.where((F.col("_copy") == 1) & (~all_present(VERSION_KEY) | latest))
    # Copies may differ in the sign of a zero; whichever stays, it shows none.
    unsigned = {f.name: F.when(F.col(f.name) == 0, 0.0).otherwise(F.col(f.name)) for f in S.PLAYER_WEEKS if f.dataType.typeName() == "double"}
    return current.withColumns(unsigned).select(*S.PLAYER_WEEKS_COLUMNS)


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """One correction per key: the latest ``corrected_at``, ties to the highest id.

    Re-delivered copies count once; keys with a NULL part take no part. A
    grouped max over a struct led by (corrected_at, correction_id) picks the
    winner and carries its fields, so no join is needed.
    """
    fields = ["corrected_at", "correction_id", "action", "player_display_name", "position"]
    fields += CORRECTED_MEASURES
    best = (
        corrections.where(all_present(CORRECTION_KEY))
        .groupBy(*CORRECTION_KEY)
        .agg(F.max(F.struct(*fields)).alias("_w"))
    )
    return best.select(*CORRECTION_KEY, *[F.col("_w").getField(f).alias(f) for f in fields])


def apply_stat_corrections(current: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into the current feed view; adds ``corrected_by``.

    A key's winning correction applies only when it is later than every
    current row of the key. 'update' and 'insert' replace the five measures
    of all rows of the key; 'void' removes them; 'update' or 'insert' on a key
    with no row adds one, loaded at the correction's time.

    One full join does it all: rows without a correction, corrected rows and
    corrections without a row.
    """
    loaded = F.max("ingested_at").over(Window.partitionBy(*CORRECTION_KEY))
    target = current.withColumn("_loaded", loaded).alias("t")
    c = winning_corrections(corrections).alias("c")
    both = target.join(c, [F.col(f"t.{k}") == F.col(f"c.{k}") for k in CORRECTION_KEY], "full")
    # Keys of corrections are complete, so a missing season tells which side has no row.
    added = F.col("t.season").isNull() & F.col("c.season").isNotNull()
    later = F.col("t._loaded").isNull() | (F.col("c.corrected_at") > F.col("t._loaded"))
    applies = F.coalesce(F.col("c.season").isNotNull() & later, F.lit(False))
    stays = F.when(added, F.col("c.action").isin("update", "insert")).otherwise(~applies | ~F.col("c.action").eqNullSafe("void"))

    def value(name: str) -> Column:
        old = F.col(f"t.{name}")
        if name in CORRECTED_MEASURES:
            return F.when(applies, F.col(f"c.{name}")).otherwise(old)
        if name in VERSION_KEY:
            return F.when(added, F.col(f"c.{name}")).otherwise(old)
        return F.when(added, F.col("c.corrected_at")).otherwise(old) if name == "ingested_at" else old

    return both.where(stays).select(*(value(n).alias(n) for n in S.PLAYER_WEEKS_COLUMNS), F.when(applies, F.col("c.correction_id")).alias("corrected_by"))


def restated_rows(feed: DataFrame) -> DataFrame:
    """Player-weeks loaded at two or more different times, with the span of versions."""
    return (
        feed.where(all_present(CORRECTION_KEY))
        .groupBy(*CORRECTION_KEY)
        .agg(
            F.count_distinct("ingested_at").alias("versions"),
            F.count(F.lit(1)).alias("rows"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "season", "season_type", "week", "recent_team", "player_id", "versions", "rows",
            "first_ingested_at", "last_ingested_at",
        )
    )
