"""Who plays where: squads from year to year, and players who change clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def squad_turnover(players: DataFrame) -> DataFrame:
    """Players kept, new and gone per club and year, against the club's previous year with a squad.

    A squad is the set of ids of a club in a year.  Each player is compared with their own last
    year at the club, so no squad is gathered in one place.
    """
    squads = players.filter(F.col("year").isNotNull()).select("club", "year", "id").distinct()
    own_years = Window.partitionBy("club", "id").orderBy("year")
    seen = squads.withColumn("last_year", F.lag("year").over(own_years))
    # One row for each of a club's years and of the years its players were there before.
    counts = seen.groupBy("club", "year", "last_year").agg(F.count("*").alias("n"))
    club_years = Window.partitionBy("club").orderBy("year")
    sizes = counts.groupBy("club", "year").agg(F.sum("n").alias("num_players"))
    sizes = sizes.select("*", F.lag("year").over(club_years).alias("previous_year"), F.lag("num_players").over(club_years).alias("before"))
    kept = counts.select("club", "year", F.col("last_year").alias("previous_year"), F.col("n").alias("kept"))
    joined = sizes.join(kept, ["club", "year", "previous_year"], "left")
    kept_or_none = F.coalesce("kept", F.lit(0).cast("long"))
    return joined.select(
        "club", "year", "previous_year", "num_players",
        kept_or_none.alias("players_kept"),
        (F.col("num_players") - kept_or_none).alias("players_new"),
        (F.coalesce("before", F.lit(0).cast("long")) - kept_or_none).alias("players_left"),
    )


def player_transfers(players: DataFrame) -> DataFrame:
    """A row for each edition in which a player's club differs from that of their edition before.

    If an edition has a player at several clubs, the first in code-point order counts.
    """
    known = players.filter(F.col("id").isNotNull() & F.col("game_version").isNotNull())
    at_club = known.groupBy("id", "game_version", "club").agg(F.max("overall").alias("overall"), F.min("name").alias("name"))
    chosen = at_club.groupBy("id", "game_version").agg(F.min(F.struct("club", "overall", "name")).alias("now"))
    editions = Window.partitionBy("id").orderBy("game_version")
    moves = chosen.select("id", "game_version", "now", F.lag("game_version").over(editions).alias("from_version"), F.lag("now").over(editions).alias("before"))
    return moves.filter(F.col("now.club") != F.col("before.club")).select(
        "id", F.col("game_version").alias("to_version"), "now.name", "from_version", F.col("before.club").alias("from_club"),
        F.col("now.club").alias("to_club"), F.col("before.overall").alias("from_overall"), F.col("now.overall").alias("to_overall"),
    )
