"""Scraping stored listing pages: which pages to fetch, which fetch to read, and how
to turn the first table of each page into numbered, deduplicated player rows.

Pages are rows of a table (``page_id``, ``url``, ``fetched_at``, ``status``, ``html``),
so extraction is a set of column expressions over partitions of pages.  The HTML is
dealt out evenly over the cores and parsed once into compact rows; choosing each url's
latest fetch and everything after it work on those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import html as H
from ..functions import money
from ..functions.numbers import parse_integer
from ..sources.outputs import checkpoint, fresh_folder, write_and_read
from .partitioning import bounded_broadcast, deal_out

PAGES = 300
STRIDE = 61
BASE_URL = "https://ratings.example.org/players?r="
MIN_CELLS = 15
# Cells that hold a number or an amount, and their fields.
SHORT_CELLS = (2, 3, 4, 6, 7, 9, 10, 11, 12, 13, 14)
SHORT_FIELDS = ("age", "overall", "potential", "value", "wage", "pac", "sho", "pas", "dri", "def", "phy")
CELL_BREAK = "\x1f"
# The legacy scraper dated the 09 edition one year late; the legacy mode keeps it.
LATE_DATED_EDITIONS = {"GAME 09": 2010}

PLAYER_FIELDS = (
    "id", "name", "age", "nationality", "overall", "potential", "club", "value", "wage",
    "pac", "sho", "pas", "dri", "def", "phy", "game_version", "year",
)


def url_parameter(url, name: str):
    """Value of query parameter ``name`` in a URL, or null."""
    pattern = rf"[?&]{name}=([^&#]*)"
    u = F.col(url) if isinstance(url, str) else url
    return F.when(u.rlike(pattern), F.regexp_extract(u, pattern, 1))


def dated_editions(editions: DataFrame, year_overrides: dict[str, int] | None = None) -> DataFrame:
    """Editions with some labels given another year (the reproducing mode)."""
    year = F.col("year")
    for label, forced in (year_overrides or {}).items():
        year = F.when(F.col("label") == label, F.lit(forced)).otherwise(year)
    return editions.select("roster_id", "label", year.cast("int").alias("year"))


def page_manifest(editions: DataFrame, pages: int = PAGES, stride: int = STRIDE, base_url: str = BASE_URL) -> DataFrame:
    """Every listing page to fetch: ``pages`` offsets ``stride`` apart per edition.

    The offsets are generated per edition row (``sequence`` and ``explode``), not by
    joining with a range.
    """
    offsets = F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("i")
    return editions.select("roster_id", "label", "year", offsets).select(
        "roster_id",
        (F.col("i") * stride).cast("int").alias("page_offset"),
        "label",
        "year",
        F.concat(
            F.lit(base_url), F.col("roster_id"), F.lit("&set=true&offset="),
            (F.col("i") * stride).cast("string"),
        ).alias("url"),
    )


def _unreadable():
    """Why extraction cannot read a fetch, or null: it needs status 200 and a body with a ``tbody``."""
    return (
        F.when(~F.col("status").eqNullSafe(200), F.lit("status"))
        .when(F.col("html").isNull(), F.lit("empty"))
        .when(~H.has_tbody("html"), F.lit("no_table"))
    )


def _fetch_flags(listing: DataFrame) -> DataFrame:
    """Per fetch, without the page body: whether it is usable."""
    return listing.select("page_id", "url", "fetched_at", "status", _unreadable().isNull().alias("usable"))


def usable_fetches(listing: DataFrame) -> DataFrame:
    """For every url, the usable fetch to read: status 200, a body with a ``tbody``,
    latest ``fetched_at``, then the larger ``page_id``.
    """
    latest = F.max(F.struct("fetched_at", "page_id"))
    return (
        _fetch_flags(listing)
        .filter("usable")
        .groupBy("url")
        .agg(latest.alias("pick"))
        .select(
            "url",
            F.col("pick.page_id").alias("page_id"),
            F.col("pick.fetched_at").alias("fetched_at"),
            url_parameter("url", "r").alias("roster_id"),
            parse_integer(url_parameter("url", "offset")).alias("page_offset"),
        )
    )


def fetch_gaps(manifest: DataFrame, listing: DataFrame) -> DataFrame:
    """Manifest pages with no usable fetch, with the attempts made and the last status."""
    per_url = _fetch_flags(listing).groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("last"),
        F.max(F.col("usable").cast("int")).alias("any_usable"),
    )
    return (
        manifest.join(per_url, "url", "left")
        .filter(F.coalesce(F.col("any_usable"), F.lit(0)) == 0)
        .select(
            "roster_id", "page_offset", "url",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
            F.col("last.status").alias("last_status"),
        )
    )


def table_rows(listing: DataFrame) -> DataFrame:
    """Rows of the first ``tbody`` of every page with a body: position and cell count."""
    body = H.first_tbody("html")
    return (
        deal_out(listing.filter(F.col("html").isNotNull()))
        .select("page_id", "url", "status", F.posexplode(H.table_rows(body)).alias("row_pos", "tr"))
        .select("page_id", "url", "status", F.col("row_pos").cast("int").alias("row_pos"), "tr",
                H.count_cells("tr").cast("int").alias("n_cells"))
    )


def parsed_rows(listing: DataFrame) -> DataFrame:
    """Every table row of every readable fetch, parsed once into compact fields.

    The HTML is dealt out evenly and parsed in a single pass; everything
    downstream works on these rows.  A page whose table body has no rows keeps one
    row with a null ``row_pos``, so it still counts as that url's latest fetch.  A fetch that
    cannot be read keeps one row too, which says why in ``unreadable``.
    Columns: page metadata, ``row_pos``, ``n_cells``, the player fields (value and
    wage in both readings) and the money texts.  The result is written as a table, of
    which the fetch choice reads three columns, and the extraction the others.
    """
    unreadable = _unreadable()
    bodies = listing.select("page_id", "url", "fetched_at", unreadable.alias("unreadable"), F.when(unreadable.isNull(), F.col("html")).alias("html"))
    pages = deal_out(bodies).select(
        "page_id", "url", "fetched_at", "unreadable",
        url_parameter("url", "r").alias("roster_id"),
        parse_integer(url_parameter("url", "offset")).alias("page_offset"),
        F.posexplode_outer(H.table_rows(H.first_tbody("html"))).alias("row_pos", "tr"),
    )
    with_cells = pages.select(
        "page_id", "url", "fetched_at", "unreadable", "roster_id", "page_offset",
        F.col("row_pos").cast("int").alias("row_pos"),
        H.count_cells("tr").cast("int").alias("n_cells"),
        F.when(H.count_cells("tr") >= MIN_CELLS, H.row_cells("tr")).alias("cells"),
    )
    cells = F.col("cells")
    cell0_img = H.first_tag(cells[0], "img")
    cell1_link = H.first_tag(cells[1], "a")
    cell1_img = H.first_tag(cells[1], "img")
    texts = with_cells.select(
        "page_id", "url", "fetched_at", "unreadable", "roster_id", "page_offset", "row_pos", "n_cells",
        H.attribute(cell0_img, "id").alias("raw_id"),
        H.attribute(cell1_link, "data-tooltip").alias("raw_name"),
        H.attribute(cell1_img, "title").alias("raw_nationality"),
        H.first_link_text(cells[5]).alias("raw_club"),
        # Numbers and money in one text, so that their character references are decoded together.
        F.array_join(F.transform(F.array(*[cells[i] for i in SHORT_CELLS]), H.without_tags), CELL_BREAK, "").alias("raw_short"),
    )
    decoded = texts.select(
        "page_id", "url", "fetched_at", "unreadable", "roster_id", "page_offset", "row_pos", "n_cells",
        H.unescape("raw_id").alias("id"), H.unescape("raw_name").alias("name"), H.unescape("raw_nationality").alias("nationality"),
        H.unescape("raw_club").alias("club"),
        F.transform(F.split(H.unescape("raw_short"), CELL_BREAK), H.without_whitespace).alias("short"),
    )
    short = {field: F.when(F.col("n_cells") >= MIN_CELLS, F.col("short")[i]) for i, field in enumerate(SHORT_FIELDS)}
    split = decoded.select("*", short["value"].alias("value_text"), short["wage"].alias("wage_text"))
    typed = split.select(
        "page_id", "url", "fetched_at", "unreadable", "roster_id", "page_offset", "row_pos", "n_cells", "id", "name", "nationality",
        *[parse_integer(short[f]).alias(f) for f in ("age", "overall", "potential")],
        "club", "value_text", "wage_text",
        money.value_in_millions("value_text").alias("value_millions"),
        money.wage_in_thousands("wage_text").alias("wage_thousands"),
        money.value_stripped("value_text").alias("value_stripped"),
        money.wage_stripped("wage_text").alias("wage_stripped"),
        *[parse_integer(short[f]).alias(f) for f in ("pac", "sho", "pas", "dri", "def", "phy")],
    )
    return write_and_read(listing.sparkSession, typed, fresh_folder(listing.sparkSession, "page-rows"))


def latest_fetch_rows(rows: DataFrame) -> DataFrame:
    """Rows of each url's latest readable fetch (latest ``fetched_at``, then larger
    ``page_id``).  The choice is an aggregate per url, combined map-side, so a url
    fetched very often costs one partial row per task.
    """
    pick = (
        rows.filter(F.col("unreadable").isNull())
        .groupBy("url")
        .agg(F.max(F.struct("fetched_at", "page_id")).alias("pick"))
        .select("url", F.col("pick.page_id").alias("page_id"))
    )
    return rows.join(pick, ["url", "page_id"], "left_semi")


def player_rows(parsed: DataFrame) -> DataFrame:
    """Full-width rows (15 cells or more) of the latest readable fetch of each url, from
    :func:`parsed_rows`."""
    return latest_fetch_rows(parsed).filter(F.col("n_cells") >= MIN_CELLS)


def money_cells(rows: DataFrame, editions: DataFrame) -> DataFrame:
    """Value and wage of each row of a known edition, scaled to their units and in the
    stripped reading."""
    known = bounded_broadcast(editions.select("roster_id").distinct())
    return rows.join(known, "roster_id", "left_semi").select(
        "page_id", "row_pos", "value_text", "wage_text",
        "value_millions", "wage_thousands", "value_stripped", "wage_stripped",
    )


def extract_players(parsed: DataFrame, editions: DataFrame, *, stripped_money: bool = False) -> DataFrame:
    """Typed player fields of every full-width row of the usable pages, tagged with
    the edition whose roster id is the url's ``r`` parameter.

    Also keeps ``page_offset`` for numbering.  ``stripped_money`` reads value and
    wage without scaling, as the legacy landing did.
    """
    rows = player_rows(parsed).select(
        "page_id", "row_pos", "roster_id", "page_offset", "id", "name", "nationality",
        "age", "overall", "potential", "club",
        F.col("value_stripped" if stripped_money else "value_millions").alias("value"),
        F.col("wage_stripped" if stripped_money else "wage_thousands").alias("wage"),
        "pac", "sho", "pas", "dri", "def", "phy",
    )
    tags = bounded_broadcast(
        editions.select("roster_id", F.col("label").alias("game_version"), "year")
    )
    return rows.join(tags, "roster_id", "inner").select(
        "page_id", "row_pos", *PLAYER_FIELDS, "page_offset"
    )


def dedup_players(players: DataFrame) -> DataFrame:
    """Distinct player rows over the 17 fields, nulls equal to nulls."""
    return players.select(*PLAYER_FIELDS).dropDuplicates(list(PLAYER_FIELDS))


def number_players(players: DataFrame) -> DataFrame:
    """Deduplicated rows numbered from 0 by first occurrence: edition label, page
    offset, row position.

    Each distinct row keeps its first position (a map-side combined aggregate, so
    repeated copies collapse before the shuffle).  The rows are then range-partitioned
    and sorted by that position and checkpointed, which fixes partitions and order.
    A partition's first index is the running sum of the row counts of the partitions
    before it: that table has one row per partition, not per row or page, so it is
    small whatever the input.  Inside a partition the index grows with the row's
    position.  No step gathers all rows, or all pages, in one task.
    """
    first_seen = players.groupBy(*PLAYER_FIELDS).agg(
        F.min(F.struct(F.col("game_version").alias("label"), "page_offset", "row_pos")).alias("first")
    )
    order = [F.col("first.label"), F.col("first.page_offset"), F.col("first.row_pos")]
    ordered = checkpoint(
        first_seen.repartitionByRange(*order).sortWithinPartitions(*order).select(
            *PLAYER_FIELDS, F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row_id")
        )
    )
    # monotonically_increasing_id puts the partition id in the upper bits and the
    # position inside the partition in the lower 33 bits.
    position = F.col("row_id") - F.shiftleft(F.col("part").cast("long"), 33)
    sizes = ordered.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return ordered.join(F.broadcast(starts), "part").select(
        (F.col("start") + position).cast("long").alias("index"), *PLAYER_FIELDS
    )


def page_rejects(parsed: DataFrame) -> DataFrame:
    """Stored pages that cannot be read, and short rows of the readable ones, from :func:`parsed_rows`."""
    reason = F.coalesce("unreadable", F.when(F.col("n_cells") < MIN_CELLS, F.lit("short_row")))
    return parsed.select("page_id", "row_pos", "url", reason.alias("reason")).filter(F.col("reason").isNotNull())
