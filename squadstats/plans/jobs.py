"""One job per report or table, each a function of ``(spark, folder)``.

``folder`` holds the input tables as Parquet (``scraped_players``,
``ranking_releases``, ``ranking_archives``, ``listing_pages``, ``editions``,
``form_submissions``, ``player_messages``).  Jobs that write tables put them under
the session's ``spark.checkpoint.dir`` (see :func:`squadstats.sources.outputs.job_folder`)
and return what they published.  Every call works on the tables as they are then.  Lookup and report jobs that take a club pick the
featured club: the club with the most clean player rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .._shipping import print_lines
from ..operators import cells, comparison, enrich, events, forecast, ingest, intervals, merge, monitoring, nations, pages, ranking, repair, report, shortlist, sketches, squads, totals
from ..operators.partitioning import spread_for_cpu_work
from ..schemas import RANKING_FIELDS, all_text
from ..sources import archives
from ..sources.csv_files import read_csv, write_csv
from ..sources.outputs import fresh_folder, job_folder, work_root, write_and_read, write_table
from ..sources.tables import landed_players, landed_rankings, read_table, table_path
from ..streaming import topic
from ..streaming.batches import stored_stream
from ..streaming.resent import ResentPlayers
from ..streaming.speed_layer import SpeedLayer, StateRegistry
from ..streaming.submissions import DeliveryWatch, SubmissionBursts
from . import batch as B
from . import scrape as S
from . import serving as V
from .published import PublishedView

# ------------------------------------------------------------------ helpers


def _tag(folder: str) -> str:
    return hashlib.sha1(folder.encode()).hexdigest()[:10]


def _layout(spark: SparkSession, folder: str, name: str = "batch") -> B.BatchLayout:
    return B.BatchLayout(job_folder(spark, f"{name}-{_tag(folder)}"))


def _clean_players(spark, folder):
    return ingest.clean_players(landed_players(spark, folder))


def _clean_rankings(spark, folder):
    return ingest.clean_rankings(landed_rankings(spark, folder))


def _serving(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows computed from the tables of ``folder``; nothing is written."""
    best = ranking.best_rank(_clean_rankings(spark, folder))
    return totals.serving_rows(totals.team_totals(enrich.enrich_players(_clean_players(spark, folder), best)), keep_club=True)


def _table_glob(folder: str, table: str = "player_messages") -> str:
    """A stored table as a one-file glob (file streams need a glob or folder)."""
    path = table_path(folder, table)
    head, _, name = path.rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


def _speed_layer(spark: SparkSession, folder: str, name: str) -> SpeedLayer:
    """A speed layer with new state that has applied the whole stored topic as a stream."""
    layer = SpeedLayer(spark, f"{fresh_folder(spark, name)}/state")
    layer.run_available(layer.folder_source(_table_glob(folder)))
    return layer


def _merged(spark: SparkSession, folder: str, *, stream_adds_country: bool = True) -> DataFrame:
    """Batch totals plus the increments of every stored message."""
    return merge.merge_totals(_serving(spark, folder), event_deltas(spark, folder), stream_adds_country=stream_adds_country)


def _messages(spark, folder):
    return spread_for_cpu_work(read_table(spark, folder, "player_messages"))


def largest_clubs(spark: SparkSession, folder: str, n: int) -> list[str | None]:
    """The ``n`` clubs with the most clean player rows (ties: first in code-point order),
    filled up with None when there are fewer; lookups for None return no rows."""
    rows = _clean_players(spark, folder).groupBy("club").count().orderBy(F.desc("count"), F.asc("club")).limit(n).collect()
    return [r["club"] for r in rows] + [None] * (n - len(rows))


def featured_club(spark: SparkSession, folder: str) -> str | None:
    """The club with the most clean player rows, or None when there is no clean player."""
    return largest_clubs(spark, folder, 1)[0]


# ------------------------------------------------------------- ingestion


def typed_players(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed player row typed, before any filtering."""
    return ingest.type_players(landed_players(spark, folder))


def players_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean typed players with the country-year key, written as the players table."""
    path = f"{_layout(spark, folder, 'ingest').root}/players"
    return write_and_read(spark, _clean_players(spark, folder), path)


def players_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed player rows dropped for a missing or placeholder club."""
    return ingest.rejected_players(landed_players(spark, folder))


def rankings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed ranking releases with year and key, written as the rankings table."""
    path = f"{_layout(spark, folder, 'ingest').root}/rankings"
    return write_and_read(spark, _clean_rankings(spark, folder), path)


def rankings_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack downloaded ranking archives, report unreadable ones, append the rows of
    archives not yet appended to the raw rankings folder, and return the rows."""
    root = fresh_folder(spark, "archives")
    unpacked = write_and_read(spark, archives.unpack_archives(read_table(spark, folder, "ranking_archives")), f"{root}/unpacked")
    problems = write_and_read(spark, archives.archive_problems(unpacked), f"{root}/problems")
    print_lines(problems.select(F.concat_ws(" ", F.lit("unreadable archive"), "archive_name", "problem").alias("line")), "line")
    rows = archives.archive_rows(unpacked)
    raw_rankings = f"{_layout(spark, folder, 'raw-rankings').root}/archive_rows"
    archives.append_new_archives(spark, rows, raw_rankings)
    return rows.drop("fetched_at")


def best_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Best yearly rank of each country with its confederation."""
    return ranking.best_rank(_clean_rankings(spark, folder))


def best_rank_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Best yearly rank fanned out over every confederation held that year."""
    return ranking.best_rank_fanned_out(_clean_rankings(spark, folder))


def confederation_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Country-years listed under more than one confederation."""
    return ranking.confederation_conflicts(_clean_rankings(spark, folder))


def players_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Clean players with their nationality's best rank and confederation."""
    return enrich.enrich_players(_clean_players(spark, folder), ranking.best_rank(_clean_rankings(spark, folder)))


def players_enriched_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Clean players joined to the fanned-out best ranks."""
    return enrich.enrich_players(
        _clean_players(spark, folder), ranking.best_rank_fanned_out(_clean_rankings(spark, folder))
    )


def unmatched_nationalities(spark: SparkSession, folder: str) -> DataFrame:
    """Nationality-years of clean players that match no ranking."""
    return enrich.unmatched_nationalities(_clean_players(spark, folder), ranking.best_rank(_clean_rankings(spark, folder)))


# ---------------------------------------------------------------- totals


def team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Squad totals per club and year, written as the team totals table."""
    path = f"{_layout(spark, folder, 'totals').root}/team_totals"
    return write_and_read(spark, totals.team_totals(players_enriched(spark, folder)), path)


def team_totals_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Squad totals with fanned-out ranks and decimal edition labels."""
    return totals.team_totals(players_enriched_compat(spark, folder), decimal_label=True)


def published_view(spark: SparkSession, folder: str) -> PublishedView:
    """The batch view of ``folder``'s tables.  Its place does not depend on the application, so a later one finds it."""
    return PublishedView(spark, f"{work_root(spark)}/squadstats/batch/{_tag(folder)}")


def batch_view_build(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch layer; publishes its serving rows as the newest view and returns them."""
    layout = B.BatchLayout(fresh_folder(spark, f"batch-{_tag(folder)}"))
    B.build_batch_view(spark, landed_players(spark, folder), landed_rankings(spark, folder), layout)
    return B.serving_without_club(published_view(spark, folder).adopt(layout.serving, None))


def edition_reload(spark: SparkSession, folder: str, edition: str | None = None) -> DataFrame:
    """Replace an edition (by default the last) in the players table by its scraped pages, and publish
    the batch view with it.
    """
    editions = _editions(spark, folder)
    edition = edition or editions.agg(F.max("label")).first()[0]
    root = fresh_folder(spark, f"reload-{_tag(folder)}")
    players = _clean_players(spark, folder)
    B.write_editions(players, f"{root}/players_by_edition")
    scraped = S.scrape_pages(_page_rows(spark, folder), editions, legacy=True).where(F.col("game_version") == F.lit(edition))
    S.land_players_csv(spark, scraped, f"{root}/players_csv")
    landed = ingest.clean_players(S.read_landed_players_csv(spark, f"{root}/players_csv")).select(*players.columns)
    layout = B.BatchLayout(f"{root}/view")
    B.reload_edition(spark, f"{root}/players_by_edition", edition, landed, landed_rankings(spark, folder), layout)
    return B.serving_without_club(published_view(spark, folder).adopt(layout.serving, None))


def published_club_report(spark: SparkSession, folder: str, club: str | None = None) -> DataFrame:
    """A club's yearly report looked up in the published batch view, which is built if there is none,
    plus the players streamed since.  It shows the tables as they were when the view was published.
    """
    view = published_view(spark, folder)
    if view.folder() is None:
        batch_view_build(spark, folder)
    club = club or featured_club(spark, folder)
    return V.history(report.team_report(view.serve(event_deltas(spark, folder), club)), club)


def team_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Clubs offered for selection, published sorted by club."""
    path = f"{_layout(spark, folder, 'directory').root}/team_directory"
    B.publish_sorted(totals.team_directory(_clean_players(spark, folder)), path, ("unique_team",))
    return B.ordered_directory(spark.read.parquet(path))


def clubs_without_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Directory clubs with no totals in any year."""
    players = _clean_players(spark, folder)
    best = ranking.best_rank(_clean_rankings(spark, folder))
    return totals.clubs_without_totals(
        totals.team_directory(players), totals.team_totals(enrich.enrich_players(players, best))
    )


def csv_roundtrip_players(spark: SparkSession, folder: str) -> DataFrame:
    """Land the player rows as CSV and read them back with the fixed 18-column layout."""
    path = f"{_layout(spark, folder, 'csv').root}/players_csv"
    write_csv(landed_players(spark, folder), path)
    return S.read_landed_players_csv(spark, path)


def csv_roundtrip_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the ranking releases as CSV and read them back with the 9-column layout."""
    path = f"{_layout(spark, folder, 'csv').root}/rankings_csv"
    write_csv(landed_rankings(spark, folder), path)
    return read_csv(spark, path, all_text(RANKING_FIELDS))


# --------------------------------------------------------------- reports


def team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly averages from batch totals alone."""
    return report.team_report(report.totals_for_report(totals.team_totals(players_enriched(spark, folder))))


def team_report_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Batch yearly averages with fanned-out ranks and decimal labels."""
    return report.team_report(report.totals_for_report(team_totals_compat(spark, folder)))


def serving_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Published serving rows as long key-column-value cells."""
    return cells.to_cells(B.serving_without_club(_serving(spark, folder)))


def cells_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Serving cells folded back into typed rows."""
    return cells.from_cells(serving_cells(spark, folder))


# -------------------------------------------------------------- messages


def event_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the valid new-player messages."""
    return events.valid_events(events.decode_messages(_messages(spark, folder)))


def event_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """New-player messages that cannot be applied, with the first reason."""
    return events.rejected_messages(events.decode_messages(_messages(spark, folder)))


def event_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Counter increments of each valid message."""
    return events.event_deltas(event_decode(spark, folder))


def stream_status_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Status line of every applied message, each also printed by the task that has it."""
    lines = events.status_lines(events.decode_messages(_messages(spark, folder)))
    written = write_and_read(spark, lines, f"{fresh_folder(spark, 'status')}/lines")
    print_lines(written, "line")
    return written


def new_player_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Encode form submissions as messages and append them to a folder topic."""
    topic_path = f"{fresh_folder(spark, 'publish')}/topic"
    encoded = events.encode_submissions(read_table(spark, folder, "form_submissions"))
    topic.append_to_folder_topic(topic.as_topic_messages(encoded, "submission_id", "submitted_at"), topic_path)
    return spark.read.parquet(topic_path).select(F.col("msg_offset").alias("submission_id"), "value")


def speed_layer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running totals per club and year of every valid message, via the stream."""
    return _speed_layer(spark, folder, "speed").totals()


def speed_layer_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The speed layer subscribed from the latest offset: the stored messages are the
    backlog it skips, and the form submissions published after it starts are applied.
    """
    root = fresh_folder(spark, "latest")
    topic_path = f"{root}/topic"
    topic.append_to_folder_topic(_messages(spark, folder), topic_path)
    layer = SpeedLayer(spark, f"{root}/state")
    source = layer.folder_source(topic_path, from_latest=True)
    encoded = events.encode_submissions(read_table(spark, folder, "form_submissions"))
    topic.append_to_folder_topic(topic.as_topic_messages(encoded, "submission_id", "submitted_at"), topic_path)
    layer.run_available(source)
    return layer.totals()


def merged_team_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Batch totals plus every streamed increment, per club and year."""
    return _merged(spark, folder)


def merged_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly averages of batch plus streamed players."""
    return report.team_report(_merged(spark, folder))


def merged_report_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Merged yearly averages where streamed players add no country rank."""
    return report.team_report(_merged(spark, folder, stream_adds_country=False))


def point_lookup(spark: SparkSession, folder: str, club: str | None = None, year: int | None = None) -> DataFrame:
    """Merged totals of one club in one year; by default the featured club in its latest year."""
    club = club or featured_club(spark, folder)
    merged = _merged(spark, folder)
    if year is None:
        year = merged.filter(F.col("club") == club).agg(F.max("year")).first()[0]
    return V.lookup(merged, club, year)


def team_history(spark: SparkSession, folder: str, club: str | None = None) -> DataFrame:
    """All yearly merged totals of a club (by default the featured one), ascending year."""
    return V.history(_merged(spark, folder), club or featured_club(spark, folder))


def team_report_serving(spark: SparkSession, folder: str, club: str | None = None) -> DataFrame:
    """The served yearly report of a club (by default the featured one), ascending year."""
    return V.history(merged_report(spark, folder), club or featured_club(spark, folder))


def team_report_display(spark: SparkSession, folder: str, club: str | None = None) -> DataFrame:
    """A club's report as shown: nineteen columns, ascending year."""
    return report.display_report(team_report_serving(spark, folder, club)).orderBy("year")


def stream_only_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Club-years known only from messages."""
    return events.stream_only_keys(event_decode(spark, folder), _serving(spark, folder))


def batch_refresh_merge(spark: SparkSession, folder: str, applied_offset: int | None = None) -> DataFrame:
    """Publish a rebuilt batch view that replaces the increments up to a message offset, and
    serve it with the later ones.  By default the offset is the middle of those stored.
    """
    if applied_offset is None:
        bounds = _messages(spark, folder).agg(F.min("msg_offset"), F.max("msg_offset")).first()
        applied_offset = None if bounds[0] is None else (bounds[0] + bounds[1]) // 2
    view = PublishedView(spark, _layout(spark, folder, "refreshed").root)
    view.publish(_serving(spark, folder), applied_offset)
    return view.serve(event_deltas(spark, folder))


def absorb_streamed_players(spark: SparkSession, folder: str, through: int | None = None) -> DataFrame:
    """Publish the batch view with the players of all messages up to ``through`` (by default the
    last) folded in, so that readers add only later messages.  The view lies under a name that
    does not depend on the application.
    """
    if through is None:
        through = _messages(spark, folder).agg(F.max("msg_offset")).first()[0]
    view = PublishedView(spark, f"{work_root(spark)}/squadstats/published/{_tag(folder)}")
    counted = merge.merge_totals(_serving(spark, folder), event_deltas(spark, folder).filter(F.col("msg_offset") <= F.lit(through)))
    return view.publish(counted, through).withColumn("applied_offset", F.lit(through).cast("long"))


def stream_replay_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the whole topic into new state, switch serving to it (replacing the
    previous increments) and serve the merged totals."""
    states = StateRegistry(spark, job_folder(spark, f"speed-states-{_tag(folder)}"))
    states.switch(_speed_layer(spark, folder, "replay").state_dir)
    return merge.merge_totals(_serving(spark, folder), SpeedLayer(spark, states.current()).key_totals())


def submissions_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Form submissions published, streamed and merged into the yearly report."""
    root = fresh_folder(spark, "submissions")
    topic_path = f"{root}/topic"
    encoded = events.encode_submissions(read_table(spark, folder, "form_submissions"))
    topic.append_to_folder_topic(topic.as_topic_messages(encoded, "submission_id", "submitted_at"), topic_path)
    layer = SpeedLayer(spark, f"{root}/state")
    layer.run_available(layer.folder_source(topic_path))
    return report.team_report(merge.merge_totals(_serving(spark, folder), layer.key_totals()))


def submission_bursts(spark: SparkSession, folder: str, gap: int = 600) -> DataFrame:
    """Bursts of form submissions for one team, less than ``gap`` seconds apart, read as a stream."""
    watch = SubmissionBursts(spark, fresh_folder(spark, "bursts"), gap)
    watch.start(stored_stream(spark, _table_glob(folder, "form_submissions"))).awaitTermination()
    return watch.bursts()


def undelivered_submissions(spark: SparkSession, folder: str, limit: int = 3600) -> DataFrame:
    """Submissions whose message did not reach the topic within ``limit`` seconds, from both as streams."""
    watch = DeliveryWatch(spark, fresh_folder(spark, "delivery"), limit)
    streams = [stored_stream(spark, _table_glob(folder, table)) for table in ("form_submissions", "player_messages")]
    for query in watch.start(*streams):
        query.awaitTermination()
    return watch.undelivered()


def withdraw_resent_players(spark: SparkSession, folder: str) -> DataFrame:
    """What to add to the totals so that every player sent more than once counts once."""
    resent = ResentPlayers(spark, fresh_folder(spark, "resent"))
    resent.start(stored_stream(spark, _table_glob(folder))).awaitTermination()
    return resent.corrections()


# ----------------------------------------------------------------- pages


def _listing(spark, folder):
    return read_table(spark, folder, "listing_pages")


def _page_rows(spark, folder):
    return pages.parsed_rows(_listing(spark, folder))


def _editions(spark, folder):
    return read_table(spark, folder, "editions")


def page_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages to fetch for every edition."""
    return pages.page_manifest(_editions(spark, folder))


def page_manifest_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Page manifest with the 09 edition dated one year late."""
    return pages.page_manifest(pages.dated_editions(_editions(spark, folder), pages.LATE_DATED_EDITIONS))


def usable_page_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """The one stored fetch to read for every listing url."""
    return pages.usable_fetches(_listing(spark, folder))


def page_fetch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Expected pages with no usable fetch."""
    return pages.fetch_gaps(pages.page_manifest(_editions(spark, folder)), _listing(spark, folder))


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the first table body of every stored page."""
    return pages.table_rows(_listing(spark, folder)).select("page_id", "row_pos", "n_cells")


def html_players(spark: SparkSession, folder: str) -> DataFrame:
    """Typed player fields of the usable pages, tagged with their edition."""
    return pages.extract_players(_page_rows(spark, folder), _editions(spark, folder)).drop("page_offset")


def money_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Value and wage cells read both ways."""
    return pages.money_cells(pages.player_rows(_page_rows(spark, folder)), _editions(spark, folder))


def players_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct extracted player rows."""
    return pages.dedup_players(pages.extract_players(_page_rows(spark, folder), _editions(spark, folder)))


def page_scrape_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Whole scraping job: numbered player rows written as the player CSV, with the
    pages and rows that yield no player written as a rejects table."""
    root = _layout(spark, folder, "scrape").root
    parsed = _page_rows(spark, folder)
    write_table(pages.page_rejects(parsed), f"{root}/rejects")
    return S.land_players_csv(spark, S.scrape_pages(parsed, _editions(spark, folder)), f"{root}/players_csv")


def page_scrape_extract_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Scraping job in the legacy landing format (unscaled money, late 09 edition)."""
    path = f"{_layout(spark, folder, 'scrape').root}/players_csv_legacy"
    scraped = S.scrape_pages(_page_rows(spark, folder), _editions(spark, folder), legacy=True)
    return S.land_players_csv(spark, scraped, path)


def page_extract_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages and rows that yield no player."""
    return pages.page_rejects(_page_rows(spark, folder))


def pages_to_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages through scraping, landing, cleaning, ranking and totals."""
    layout = _layout(spark, folder, "pages-batch")
    csv_path = f"{layout.root}/players_csv"
    scraped = S.scrape_pages(_page_rows(spark, folder), _editions(spark, folder), legacy=True)
    S.land_players_csv(spark, scraped, csv_path)
    landed = S.read_landed_players_csv(spark, csv_path)
    view = B.build_batch_view(spark, landed, landed_rankings(spark, folder), layout)
    return B.serving_without_club(view.serving)


# ------------------------------------------------------- squads and rivals


def club_squad_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Players kept, new and gone per club and year."""
    return squads.squad_turnover(_clean_players(spark, folder))


def player_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Players who changed clubs between game editions."""
    return squads.player_transfers(_clean_players(spark, folder))


def club_rival_comparison(spark: SparkSession, folder: str, club: str | None = None, rival: str | None = None) -> DataFrame:
    """Two clubs' yearly averages side by side; by default those of the two largest clubs."""
    if club is None or rival is None:
        largest = largest_clubs(spark, folder, 2)
        club, rival = club or largest[0], rival or largest[1]
    return comparison.rival_comparison(merged_report(spark, folder), club, rival)


def club_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Every club's place among the clubs of its year, and the skill in which it lags most."""
    return comparison.standings(_merged(spark, folder))


# ------------------------------------------------------------------ repair


def _money_rows(spark, folder):
    known = _editions(spark, folder).select("roster_id").distinct()
    return pages.player_rows(_page_rows(spark, folder)).join(known, "roster_id", "left_semi")


def landed_country_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed player's intended year and the ranking of their country, however it is written."""
    matched = repair.match_countries(_clean_players(spark, folder), _editions(spark, folder), landed_rankings(spark, folder))
    return matched.select("row_index", "nationality", "year", "country_id", "rank", "confederation")


def landed_money_units(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed player's value and wage in euros."""
    restored = repair.restore_units(_clean_players(spark, folder), _money_rows(spark, folder))
    return restored.select("row_index", "value_euros", "wage_euros")


def repaired_team_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly squad averages from repaired player rows, which are written with their totals."""
    root = _layout(spark, folder, "repaired").root
    landed = _clean_players(spark, folder)
    once = landed.dropDuplicates([c for c in landed.columns if c != "row_index"])
    matched = repair.match_countries(once, _editions(spark, folder), landed_rankings(spark, folder))
    players = write_and_read(spark, repair.restore_units(matched, _money_rows(spark, folder)), f"{root}/players")
    return repair.repaired_report(write_and_read(spark, repair.repaired_totals(players), f"{root}/totals"))


# --------------------------------------------------- countries and markets


def ranked_players(spark, folder):
    """Clean players of ranked countries, with their edition's year and their country's ranking."""
    matched = repair.match_countries(_clean_players(spark, folder), _editions(spark, folder), landed_rankings(spark, folder))
    return matched.where("country_id is not null")


def squad_rank_on_day(spark: SparkSession, folder: str, month: int = 10, day: int = 1) -> DataFrame:
    """Each squad's average country ranking by the rankings in force on one day of the year."""
    return nations.squad_ranks_on_day(ranked_players(spark, folder), landed_rankings(spark, folder), month, day)


def national_elevens(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's best eleven players against its ranking, year by year."""
    columns = "country_id", "year", "nationality", "eleven", "average_overall", "rank", "strength_standing", "rank_standing", "difference"
    return nations.national_elevens(ranked_players(spark, folder)).select(*columns)


def country_pipeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every player under 21 per country and edition, beside the country's figures of the edition before."""
    return nations.young_players(_clean_players(spark, folder))


def player_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Where players come from: by country, confederation and the world, per year and in all."""
    return nations.player_origins(ranked_players(spark, folder))


def top_ten_stints(spark: SparkSession, folder: str, places: int = 10) -> DataFrame:
    """Players whose time at a club overlaps a time of their country among the first of the rankings."""
    spells = intervals.top_spells(nations.ranks_by_release(landed_rankings(spark, folder)), places)
    return intervals.stints_in_spells(intervals.club_stints(ranked_players(spark, folder)), spells)


def distinct_players_over_years(spark: SparkSession, folder: str, years: int = 5) -> DataFrame:
    """About how many different players each club had in each year and in the ``years`` years up to it,
    from yearly sketches that are written as a table of their own.
    """
    dated = repair.match_countries(_clean_players(spark, folder), _editions(spark, folder), landed_rankings(spark, folder))
    stored = write_and_read(spark, sketches.yearly_sketches(dated), f"{fresh_folder(spark, 'sketches')}/clubs")
    return sketches.players_of_recent_years(stored, years)


def player_rating_forecast(spark: SparkSession, folder: str, edition: str | None = None) -> DataFrame:
    """Every player's rating in an edition (by default the last), forecast from earlier ones alone."""
    players = _clean_players(spark, folder)
    return forecast.forecast_ratings(players, edition or players.agg(F.max("game_version")).first()[0] or "")


def replacement_shortlist(spark: SparkSession, folder: str, club: str | None = None, edition: str | None = None, most: int = 5) -> DataFrame:
    """For each player of a club, the cheapest players elsewhere who are at least as good.  By
    default for the featured club, in the last edition.
    """
    edition = edition or _clean_players(spark, folder).agg(F.max("game_version")).first()[0] or ""
    # Written, so that rows are typed where they were dealt to and not by the few tasks that scan the edition.
    players = write_and_read(spark, ingest.clean_players(landed_players(spark, folder), edition=edition), f"{fresh_folder(spark, 'shortlist')}/players")
    priced = repair.restore_units(players, _money_rows(spark, folder))
    return shortlist.replacements(priced, club or featured_club(spark, folder), most)


# ------------------------------------------------------------- monitoring


def club_year_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year change of every served average, per club."""
    return monitoring.year_on_year_changes(merged_report(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside by player, message and page ingestion, per source and reason."""
    return monitoring.quarantine_summary(
        players_rejects(spark, folder), event_rejects(spark, folder), page_extract_rejects(spark, folder)
    )


def edition_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per edition: expected and usable pages, extracted, distinct and landed rows."""
    listing, editions = _listing(spark, folder), _editions(spark, folder)
    extracted = pages.extract_players(_page_rows(spark, folder), editions)
    return monitoring.edition_coverage(
        editions,
        pages.page_manifest(editions),
        pages.usable_fetches(listing),
        extracted,
        pages.dedup_players(extracted),
        landed_players(spark, folder),
    )


def rejected_submissions_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Form submissions whose message would be rejected, per day and reason."""
    return monitoring.rejected_submissions_by_day(read_table(spark, folder, "form_submissions"))
