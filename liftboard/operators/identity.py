"""One identity per player: unified names and positions, and ids for unmatched players.

Stints, pairs and leaderboard rows are keyed by names and positions as well as ids,
so a name spelled in two ways splits them. The provider's placeholder id holds a
tenth of the feed and stands for many people; its rows never take part in a join on
the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liftboard import schema as S
from liftboard.config import PLACEHOLDER_ID
from liftboard.functions import normalize_name

RECEIVER_POSITIONS = ("WR", "TE")


def has_own_id():
    """Whether a row's player id stands for one person."""
    return F.coalesce(F.col("player_id") != PLACEHOLDER_ID, F.lit(False))


def player_identities(feed: DataFrame) -> DataFrame:
    """player_id, its most frequent name and its more frequent receiver position.

    Rows are first counted per id and name, so a player with many rows is summed up
    before the shuffle. Ties go to the first name by code point and to 'WR'.
    """
    n, name = F.count(F.lit(1)), F.col("player_display_name")
    positions = [F.count_if(F.col("position") == p).alias(p) for p in RECEIVER_POSITIONS]
    by_name = feed.where(has_own_id()).groupBy("player_id", "player_display_name").agg(n.alias("n"), *positions)
    best = F.min(F.when(name.isNotNull(), F.struct((-F.col("n")).alias("n"), name)))
    return by_name.groupBy("player_id").agg(
        best.getField("player_display_name").alias("name"),
        F.when(F.sum("WR") >= F.sum("TE"), "WR").otherwise("TE").alias("receiver_position"),
    )


def unify_identities(feed: DataFrame) -> DataFrame:
    """The feed with one name and one receiver position for each player id.

    Rows without an id, or with the placeholder, stay as they are, and so do positions
    other than 'WR' and 'TE'. Unifying a unified feed changes nothing.
    """
    known = feed.where(has_own_id()).join(player_identities(feed), "player_id")
    position = F.when(F.col("position").isin(*RECEIVER_POSITIONS), F.col("receiver_position")).otherwise(F.col("position"))
    known = known.withColumns({"player_display_name": F.col("name"), "position": position})
    return known.select(*S.PLAYER_WEEKS_COLUMNS).unionByName(feed.where(~has_own_id()).select(*S.PLAYER_WEEKS_COLUMNS))


def identify_unmatched(feed: DataFrame) -> DataFrame:
    """The feed with an id for every row that has a name, and where the id is from (``id_source``).

    'given': the row had an id of its own. 'matched': among the rows with an own id,
    exactly one player has the season, team and normalised name of this row. 'name':
    the id is made of the normalised name, so namesakes share it. 'none': no name.
    """
    name, team, norm = F.col("player_display_name"), F.col("recent_team"), F.col("norm")
    # Without coalesce, Spark would normalise all rows just to drop nulls.
    normal = F.coalesce(normalize_name(name), F.lit(""))
    # Ids are first compared for each spelling, so that a spelling is normalised once and not in every row.
    known = feed.where(has_own_id() & team.isNotNull() & name.isNotNull())
    spellings = known.groupBy("season", "recent_team", "player_display_name").agg(F.min("player_id").alias("first"), F.max("player_id").alias("last"))
    key = ["season", "recent_team", "sought"]
    players = spellings.withColumn("sought", normal).groupBy(*key).agg(F.min("first").alias("matched"), F.max("last").alias("last"))
    players = players.where("matched = last").drop("last")

    named = feed.where(~has_own_id() & name.isNotNull()).withColumn("norm", F.nullif(normal, F.lit("")))
    # Rows without a team or with a blank name match nothing. They are sought by a hash, or they would all meet in one task.
    # No normalised name has its capitals.
    alone = F.concat(F.lit("ROW "), F.xxhash64(*S.PLAYER_WEEKS_COLUMNS).cast("string"))
    named = named.withColumns({
        "sought": F.when(team.isNotNull() & norm.isNotNull(), norm).otherwise(alone),
        "player_id": F.coalesce(F.concat(F.lit("name:"), norm), "player_id"),
        "id_source": F.when(norm.isNotNull(), "name").otherwise("none"),
    })
    named = named.join(players, key, "left").withColumns({
        "player_id": F.coalesce("matched", "player_id"),
        "id_source": F.when(F.col("matched").isNotNull(), "matched").otherwise(F.col("id_source")),
    })
    others = feed.where(has_own_id() | name.isNull()).withColumn("id_source", F.when(has_own_id(), "given").otherwise("none"))
    columns = [*S.PLAYER_WEEKS_COLUMNS, "id_source"]
    return others.select(*columns).unionAll(named.select(*columns))
