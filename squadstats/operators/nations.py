"""Players by country: national sides, young players, origins, and rankings on a given day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_integer
from .as_of import as_of_join
from .partitioning import bounded_broadcast
from .repair import same_name

ELEVEN = 11
YOUNG = 21  # years of age at which a player no longer counts as young
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def ranks_by_release(landed_rankings: DataFrame) -> DataFrame:
    """(country_id, day, rank_in_force): the rank that each release gives a country, by ISO date.  Of
    several in one release the lowest counts; rows without a valid date or rank are left out.
    """
    day = F.substring("rank_date", 1, 10)
    dated = landed_rankings.select(F.col("id").alias("country_id"), day.alias("day"), parse_integer("rank").alias("rank"))
    valid = dated.where(F.col("day").rlike(ISO_DATE) & F.col("day").try_cast("date").isNotNull() & F.col("rank").isNotNull())
    return valid.groupBy("country_id", "day").agg(F.min("rank").alias("rank_in_force"))


def squad_ranks_on_day(matched: DataFrame, landed_rankings: DataFrame, month: int, day: int) -> DataFrame:
    """Per club and year of ``matched`` (players with country_id, year and rank), the mean of the
    countries' ranks in force on that day of that year, and of their best ranks of the year.
    """
    on_day = F.concat(F.lpad(F.col("year").cast("string"), 4, "0"), F.lit(f"-{month:02d}-{day:02d}"))
    dated = matched.select("club", "year", "country_id", "rank", on_day.alias("day"))
    in_force = as_of_join(dated, ranks_by_release(landed_rankings), "country_id", "day", "rank_in_force")
    return in_force.groupBy("club", "year").agg(
        F.count("*").alias("num_players"),
        F.count("rank_in_force").alias("num_in_force"),
        F.avg("rank_in_force").alias("average_rank_in_force"),
        F.avg(F.when(F.col("rank_in_force").isNotNull(), F.col("rank"))).alias("average_best_rank"),
    )


def national_elevens(matched: DataFrame) -> DataFrame:
    """Each country's eleven best players of a year, and where their strength and the country's
    ranking place it among all countries with eleven players.
    """
    best = matched.groupBy("country_id", "year", "id").agg(
        F.max("overall").alias("overall"), F.max("potential").alias("potential"), F.min("rank").alias("rank"), F.min("nationality").alias("nationality"))
    order = Window.partitionBy("country_id", "year").orderBy(F.desc("overall"), F.desc_nulls_last("potential"), "id")
    # Each task keeps its own eleven before players of a country meet.
    chosen = best.where("overall is not null").withColumn("place", F.row_number().over(order)).where(F.col("place") <= ELEVEN)
    sides = chosen.groupBy("country_id", "year").agg(
        F.min("nationality").alias("nationality"),
        F.transform(F.array_sort(F.collect_list(F.struct("place", "id"))), lambda p: p["id"]).alias("eleven"),
        F.avg("overall").alias("average_overall"), F.min("rank").alias("rank")).where(F.size("eleven") == ELEVEN)
    standing = lambda by: F.rank().over(Window.partitionBy("year").orderBy(by)).cast("long")
    placed = sides.withColumns({"strength_standing": standing(F.desc("average_overall")), "rank_standing": standing(F.asc("rank"))})
    return placed.withColumn("difference", F.col("rank_standing") - F.col("strength_standing"))


def previous_editions(players: DataFrame) -> DataFrame:
    """(game_version, previous_version); there are as many rows as game editions."""
    editions = players.select("game_version").distinct()
    return editions.withColumn("previous_version", F.lag("game_version").over(Window.orderBy("game_version")))


def young_players(players: DataFrame) -> DataFrame:
    """Every player under 21 of each country and edition, with the country's number of such players
    and their average potential, in that edition and the one before.

    Countries are told apart without case and superfluous spaces.
    """
    spelling = F.trim(F.regexp_replace("nationality", " +", " "))
    young = players.where(F.col("age") < YOUNG).withColumns({"country": same_name("nationality"), "spelling": spelling})
    one_each = young.groupBy("country", "game_version", "id").agg(
        F.min("name").alias("name"), F.min("age").alias("age"), F.max("potential").alias("potential"))
    figures = bounded_broadcast(one_each.groupBy("country", "game_version").agg(F.count("*").alias("young_players"), F.avg("potential").alias("average_potential")))
    before = figures.select(
        "country", F.col("game_version").alias("previous_version"),
        F.col("young_players").alias("previous_young_players"), F.col("average_potential").alias("previous_average_potential"))
    names = young.groupBy("country").agg(F.min("spelling").alias("nationality"))
    compared = (
        figures.join(F.broadcast(previous_editions(players)), "game_version").join(before, ["country", "previous_version"], "left").join(names, "country")
        .withColumn("previous_young_players", F.when(F.col("previous_version").isNotNull(), F.coalesce("previous_young_players", F.lit(0).cast("long"))))
    )
    return one_each.join(bounded_broadcast(compared), ["country", "game_version"]).select(
        "nationality", "game_version", "id", "name", "age", "potential", "young_players", "average_potential",
        "previous_young_players", "previous_average_potential")


#: The areas and times by which origins are counted.
ORIGIN_LEVELS = tuple((*area, *time) for area in (("confederation", "country_id"), ("confederation",), ()) for time in (("year",), ()))


def _origin_groups(rows: DataFrame) -> list[Column]:
    """The group of a row on each level; columns by which a level doesn't split are null."""
    kinds = {c: rows.schema[c].dataType for c in ("confederation", "country_id", "year")}
    return [
        F.struct(F.lit(n).alias("level"), *[(F.col(c) if c in level else F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()])
        for n, level in enumerate(ORIGIN_LEVELS)]


def _members(matched: DataFrame, member: str, name: str) -> DataFrame:
    """How many different values of ``member`` each group has, on every level.

    All places of a member come together, which are no more than countries and years, so that it is
    counted once in each of its groups.  Rows are dealt out before they are reduced: no task holds
    more than its share, however large its part of the input or a single club is.
    """
    places = matched.select(member, "confederation", "country_id", "year").where(F.col(member).isNotNull())
    once = places.repartition(member, "country_id", "year").distinct().repartition(member)
    own = once.groupBy(member).agg(F.concat(*[F.collect_set(group) for group in _origin_groups(once)]).alias("groups"))
    return own.select(F.explode("groups").alias("group")).groupBy("group").agg(F.count("*").alias(name))


def player_origins(matched: DataFrame) -> DataFrame:
    """Players, clubs and average rating by country, by confederation and for the world, each for
    every year and for all years.  Columns by which a level doesn't split are null.

    Players, clubs and ratings are counted apart, each from the columns it needs.
    """
    once = matched.drop("row_index").repartition("id").distinct()
    rated = once.groupBy("confederation", "country_id", "year", "nationality").agg(F.sum("overall").alias("overall"), F.count("overall").alias("rated"))
    ratings = rated.select("*", F.explode(F.array(*_origin_groups(rated))).alias("group")).groupBy("group").agg(
        F.min("nationality").alias("nationality"), _ratio(F.sum("overall"), F.sum("rated")).alias("average_overall"))
    found = ratings.join(_members(matched, "id", "num_players"), "group", "left").join(_members(matched, "club", "num_clubs"), "group", "left")
    counted = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("num_players", "num_clubs")]
    split_by_country = F.col("group.level").isin([n for n, level in enumerate(ORIGIN_LEVELS) if "country_id" in level])
    return found.select(
        "group.confederation", "group.country_id", "group.year", F.when(split_by_country, F.col("nationality")).alias("nationality"),
        *counted, "average_overall")


def _ratio(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)
