"""Jobs run on tables that have their columns but no rows.

One job per code path, to keep the suite short: ingestion, rankings, the batch view, merged
serving and lookups, message decoding and the stream, publishing, pages, archives and the
monitoring views.
"""

import inspect

import pyarrow.parquet as pq
import pytest

from squadstats.plans import jobs

TABLES = (
    "editions", "scraped_players", "listing_pages", "ranking_releases",
    "ranking_archives", "form_submissions", "player_messages",
)
JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and inspect.signature(fn).return_annotation in ("DataFrame", jobs.DataFrame)
)


@pytest.fixture(scope="module")
def empty_folder(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        pq.write_table(pq.read_table(f"{small}/{t}.parquet").slice(0, 0), folder / f"{t}.parquet")
    return str(folder)


COVERING = (
    "typed_players", "players_ingest", "best_rank_compat", "confederation_conflicts",
    "batch_view_build", "team_totals_compat", "merged_report", "point_lookup", "team_report_display",
    "cells_pivot", "event_rejects", "speed_layer_stream", "submissions_to_report", "new_player_publish",
    "page_scrape_extract", "page_fetch_gaps", "money_parse", "rankings_archive_ingest",
    "quarantine_summary", "edition_coverage", "club_year_changes",
    "club_squad_turnover", "player_transfers", "club_rival_comparison", "club_standings", "repaired_team_report",
    "absorb_streamed_players",
)


def test_covering_jobs_exist():
    assert set(COVERING) <= set(JOBS)
    assert len(JOBS) >= 55


@pytest.mark.parametrize("name", COVERING)
def test_job_on_empty_tables(spark, empty_folder, name):
    assert getattr(jobs, name)(spark, empty_folder).count() == 0
