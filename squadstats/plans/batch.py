"""Batch layer: landed players and ranking releases to published serving tables.

One Spark application runs what used to be a chain of separate load, SQL and publish
scripts.  Each stage writes its table (replacing earlier contents) and the next
stage reads the written table, so the lineage is cut at every hand-off and a lost
executor only recomputes the current stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, ingest, ranking, totals
from ..sources.outputs import DEFAULT_FORMAT, write_and_read, write_table


@dataclass(frozen=True)
class BatchLayout:
    """Where the batch layer writes its tables."""

    root: str

    @property
    def players(self) -> str:
        return f"{self.root}/players"

    @property
    def rankings(self) -> str:
        return f"{self.root}/rankings"

    @property
    def best_rank(self) -> str:
        return f"{self.root}/best_rank"

    @property
    def team_totals(self) -> str:
        return f"{self.root}/team_totals"

    @property
    def directory(self) -> str:
        return f"{self.root}/team_directory"

    @property
    def serving(self) -> str:
        return f"{self.root}/serving"


@dataclass(frozen=True)
class BatchView:
    """The written batch tables, read back."""

    players: DataFrame
    rankings: DataFrame
    best_rank: DataFrame
    team_totals: DataFrame
    directory: DataFrame
    serving: DataFrame


def publish_sorted(df: DataFrame, path: str, keys: tuple[str, ...], fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``df`` range-partitioned and sorted by ``keys``, so files follow key order
    and lookups by the leading key skip whole files by their min/max statistics.
    """
    write_table(df.orderBy(*keys), path, fmt)


def build_batch_view(
    spark: SparkSession,
    landed_players: DataFrame,
    landed_rankings: DataFrame,
    layout: BatchLayout,
    fmt: str = DEFAULT_FORMAT,
) -> BatchView:
    """Run the whole batch layer on landed rows and return the written tables."""
    players = write_and_read(spark, ingest.clean_players(landed_players), layout.players, fmt)
    return build_from_players(spark, players, landed_rankings, layout, fmt)


def build_from_players(
    spark: SparkSession,
    players: DataFrame,
    landed_rankings: DataFrame,
    layout: BatchLayout,
    fmt: str = DEFAULT_FORMAT,
) -> BatchView:
    """Run the batch layer on a stored table of typed players and return the written tables.

    Writes typed rankings, best ranks, team totals, the club directory, and the serving rows ordered by club then year.  The serving table
    keeps a ``club`` column beside ``team_year`` so readers filter on it directly.
    """
    rankings = write_and_read(spark, ingest.clean_rankings(landed_rankings), layout.rankings, fmt)
    best = write_and_read(spark, ranking.best_rank(rankings), layout.best_rank, fmt)
    team_totals = write_and_read(spark, totals.team_totals(enrich.enrich_players(players, best)), layout.team_totals, fmt)
    publish_sorted(totals.team_directory(players), layout.directory, ("unique_team",), fmt)
    publish_sorted(totals.serving_rows(team_totals, keep_club=True), layout.serving, ("club", "year"), fmt)
    reader = spark.read.format(fmt)
    return BatchView(
        players=players,
        rankings=rankings,
        best_rank=best,
        team_totals=team_totals,
        directory=reader.load(layout.directory),
        serving=reader.load(layout.serving),
    )


def write_editions(players: DataFrame, path: str) -> None:
    """Write typed players to the table at ``path``, a folder for each edition that they have.  These
    replace the edition's earlier rows; all other editions stay as they are.
    """
    players.write.mode("overwrite").partitionBy("game_version").option("partitionOverwriteMode", "dynamic").parquet(path)


def reload_edition(spark: SparkSession, path: str, edition: str, scraped: DataFrame, landed_rankings: DataFrame, layout: BatchLayout) -> BatchView:
    """Replace ``edition`` in the players table at ``path`` (see :func:`write_editions`) by ``scraped``
    rows of the same columns, and build the batch view from it at ``layout``.

    The new view is built first and the table changed last, so a reload that fails changes neither.
    Without scraped rows nothing is replaced.
    """
    stored = spark.read.schema(scraped.schema).parquet(path)
    fresh = write_and_read(spark, scraped.where(F.col("game_version") == F.lit(edition)), f"{layout.root}/reloaded")
    if fresh.isEmpty():
        return build_from_players(spark, stored, landed_rankings, layout)
    others = stored.where(~F.col("game_version").eqNullSafe(F.lit(edition)))
    view = build_from_players(spark, others.unionByName(fresh), landed_rankings, layout)
    write_editions(fresh, path)
    return view


def serving_without_club(serving: DataFrame) -> DataFrame:
    """Published serving rows in their 21-column layout."""
    return serving.drop("club")


def ordered_directory(directory: DataFrame) -> DataFrame:
    """The club directory in ascending code-point order."""
    return directory.orderBy(F.col("unique_team"))


# Catalog names of the published batch tables.
CATALOG_TABLES = ("players", "rankings", "best_rank", "team_totals", "team_directory", "serving")


def register_in_catalog(spark: SparkSession, layout: BatchLayout, database: str | None = None, fmt: str = DEFAULT_FORMAT) -> list[str]:
    """Make the published batch tables queryable by name with ``spark.sql``.

    With a ``database`` they become external catalog tables over the written files
    (nothing is copied); without one, temporary views of this session.  Returns the
    names registered.
    """
    paths = dict(zip(CATALOG_TABLES, (layout.players, layout.rankings, layout.best_rank, layout.team_totals, layout.directory, layout.serving)))
    names = []
    for name, path in paths.items():
        if database:
            qualified = f"{database}.{name}"
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            spark.catalog.createTable(qualified, path=path, source=fmt)
            names.append(qualified)
        else:
            spark.read.format(fmt).load(path).createOrReplaceTempView(name)
            names.append(name)
    return names
