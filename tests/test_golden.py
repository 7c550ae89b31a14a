"""Hand-computed totals and reports on small invented inputs."""

import json

import pytest
from pyspark.sql import functions as F

from squadstats.operators import enrich, events, ingest, merge, ranking, report, totals
from squadstats.schemas import PLAYER_FIELDS, RANKING_FIELDS, all_text

# Invented players: quotes and a comma in names, a club whose name extends another,
# an unranked nationality, a missing club and a placeholder club id.
PLAYERS = [
    ("0", "1", 'Ana "Ace" Bell', "24", "Avalon", "80", "85", "North FC", "1.5", "10", "70", "60", "65", "75", "40", "68", "GAME 11", "2010"),
    ("1", "2", "Bo Cruz", "29", "Borea, Rep.", "69", "70", "North FC", "1.0", "15", "61", "50", "55", "60", "71", "72", "GAME 11", "2010"),
    ("2", "1", 'Ana "Ace" Bell', "25", "Avalon", "82", "85", "North FC", "0.0", "0", "71", "62", "66", "76", "41", "69", "GAME 12", "2011"),
    ("3", "3", "Cy Diaz", "21", "Coral", "60", "75", "North FC II", "3.5", "4", "66", "55", "50", "58", "45", "60", "GAME 11", "2010"),
    ("4", "4", "Di Eno", "30", "Nowhere", "65", "65", "Étoile", "2.0", "5", "50", "50", "50", "50", "50", "50", "GAME 11", "2010"),
    ("5", "5", "Ed Fox", "27", "Avalon", "70", "70", "", "1.0", "1", "50", "50", "50", "50", "50", "50", "GAME 11", "2010"),
    ("6", "6", "Flo Gray", "27", "Avalon", "70", "70", "111648", "1.0", "1", "50", "50", "50", "50", "50", "50", "GAME 11", "2010"),
]

# Invented releases: Avalon's best of 55, 50 and 60 is 50; Coral changes confederation.
RANKINGS = [
    ("1", "55", "Avalon", "AVA", "700", "690", "0", "UEFA", "2010-02-03"),
    ("1", "50", "Avalon", "AVA", "720", "700", "5", "UEFA", "2010-07-14"),
    ("1", "60", "Avalon", "AVA", "650", "720", "-10", "UEFA", "2010-12-15"),
    ("1", "40", "Avalon", "AVA", "800", "650", "20", "UEFA", "2011-03-09 00:00:00"),
    ("2", "9", "Borea, Rep.", "BOR", "1200", "1190", "0", "CONMEBOL", "2010-02-03"),
    ("2", "10", "Borea, Rep.", "BOR", "1180", "1200", "-1", "CONMEBOL", "2010-07-14"),
    ("3", "80", "Coral", "COR", "400", "400", "0", "OFC", "2010-02-03"),
    ("3", "70", "Coral", "COR", "450", "400", "10", "AFC", "2010-07-14"),
    ("3", "70", "Coral", "COR", "450", "400", "10", "AFC", "2010-07-14"),
]

DEFAULT_TOTALS = {
    "North FC!2010": (2010, 2, 25, 2, 149, 155, 131, 110, 120, 135, 111, 140, 1, 0, 1, 0, 0, 0, 59, "GAME 11"),
    "North FC!2011": (2011, 1, 0, 0, 82, 85, 71, 62, 66, 76, 41, 69, 1, 0, 0, 0, 0, 0, 40, "GAME 12"),
    "North FC II!2010": (2010, 1, 4, 4, 60, 75, 66, 55, 50, 58, 45, 60, 0, 1, 0, 0, 0, 0, 70, "GAME 11"),
}
FANNED_OUT_TOTALS = {
    "North FC!2010": (2010, 2, 25, 2, 149, 155, 131, 110, 120, 135, 111, 140, 1, 0, 1, 0, 0, 0, 59, "GAME 2011.0"),
    "North FC!2011": (2011, 1, 0, 0, 82, 85, 71, 62, 66, 76, 41, 69, 1, 0, 0, 0, 0, 0, 40, "GAME 2012.0"),
    "North FC II!2010": (2010, 2, 8, 7, 120, 150, 132, 110, 100, 116, 90, 120, 0, 1, 0, 0, 0, 1, 140, "GAME 2011.0"),
}

# Invented messages: an update, a new key with two flags, a decimal measure, a cut-off text.
MESSAGES = [
    '{"team_year":"North FC!2010","european":false,"african":true,"namerican":false,"samerican":false,"asian":false,"oceania":false,"potential":"94","overall":"91","pace":"79","defending":"39","shooting":"70","passing":"60","dribbling":"75","physical":"70","wages":"20","country":"31"}',
    '{"team_year":"New FC!2020","european":true,"asian":true,"potential":"70","overall":"66","pace":"50","defending":"50","shooting":"50","passing":"50","dribbling":"50","physical":"50","wages":"0","country":"12"}',
    '{"team_year":"North FC!2010","potential":"70","overall":"7.5","pace":"50","defending":"50","shooting":"50","passing":"50","dribbling":"50","physical":"50","wages":"1","country":"12"}',
    '{"team_year":',
]


@pytest.fixture(scope="module")
def landed(spark):
    return (
        spark.createDataFrame(PLAYERS, all_text(PLAYER_FIELDS)),
        spark.createDataFrame(RANKINGS, all_text(RANKING_FIELDS)),
    )


def _by_key(df):
    return {r["team_year"]: tuple(r)[1:] for r in df.collect()}


def _batch_totals(landed, fanned_out=False):
    players, rankings = landed
    clean_players = ingest.clean_players(players)
    clean_rankings = ingest.clean_rankings(rankings)
    best = ranking.best_rank_fanned_out(clean_rankings) if fanned_out else ranking.best_rank(clean_rankings)
    return totals.team_totals(enrich.enrich_players(clean_players, best), decimal_label=fanned_out)


def test_totals_default(landed):
    serving = totals.serving_rows(_batch_totals(landed))
    assert _by_key(serving) == DEFAULT_TOTALS


def test_totals_fanned_out(landed):
    serving = totals.serving_rows(_batch_totals(landed, fanned_out=True))
    assert _by_key(serving) == FANNED_OUT_TOTALS


def test_best_rank_worked_example(landed):
    best = ranking.best_rank(ingest.clean_rankings(landed[1]))
    got = {r["country_year"]: (r["rank"], r["confederation"], r["year"]) for r in best.collect()}
    assert got["Avalon2010"] == (50, "UEFA", 2010)
    assert got["Coral2010"] == (70, "AFC", 2010)
    assert got["Avalon2011"] == (40, "UEFA", 2011)


def test_directory_keeps_unranked_clubs_and_drops_placeholders(landed):
    players = ingest.clean_players(landed[0])
    directory = [r[0] for r in totals.team_directory(players).orderBy("unique_team").collect()]
    assert directory == ["North FC", "North FC II", "Étoile"]
    missing = totals.clubs_without_totals(totals.team_directory(players), _batch_totals(landed))
    assert [r[0] for r in missing.collect()] == ["Étoile"]
    rejects = sorted(tuple(r) for r in ingest.rejected_players(landed[0]).collect())
    assert rejects == [(5, ""), (6, "111648")]


def test_batch_report(landed):
    rep = {(r["club"], r["year"]): r for r in report.team_report(report.totals_for_report(_batch_totals(landed))).collect()}
    first = rep[("North FC", 2010)]
    assert (first["num_players"], first["overall_ratings"], first["wages_money"], first["values_money"], first["country_ratings"]) == (2, 75, 13, 1, 30)
    second = rep[("North FC", 2011)]
    assert (second["overall_ratings"], second["wages_money"], second["values_money"], second["country_ratings"]) == (82, None, None, 40)


def _merged(spark, landed, stream_adds_country=True, messages=MESSAGES):
    msgs = spark.createDataFrame(list(enumerate(messages)), "msg_offset long, value string")
    deltas = events.event_deltas(events.valid_events(events.decode_messages(msgs)))
    serving = totals.serving_rows(_batch_totals(landed))
    return merge.merge_totals(serving, deltas, stream_adds_country=stream_adds_country)


def test_merged_report(spark, landed):
    rep = {(r["club"], r["year"]): r for r in report.team_report(_merged(spark, landed)).collect()}
    north = rep[("North FC", 2010)]
    assert (north["num_players"], north["overall_ratings"], north["wages_money"], north["values_money"], north["country_ratings"]) == (3, 80, 15, 1, 30)
    assert north["african_players"] == 1
    new = rep[("New FC", 2020)]
    assert (new["num_players"], new["overall_ratings"], new["wages_money"], new["values_money"], new["country_ratings"]) == (1, 66, None, None, 12)
    assert (new["european_players"], new["asian_players"], new["african_players"]) == (1, 1, 0)
    assert new["game_version"] == "GAME 21"


def test_merged_report_without_streamed_country(spark, landed):
    rep = {(r["club"], r["year"]): r for r in report.team_report(_merged(spark, landed, stream_adds_country=False)).collect()}
    assert rep[("North FC", 2010)]["country_ratings"] == 20
    assert rep[("New FC", 2020)]["country_ratings"] is None


def test_thirty_copies_in_one_batch_all_count(spark, landed):
    merged = _merged(spark, landed, messages=[MESSAGES[0]] * 30)
    row = merged.filter(F.col("team_year") == "North FC!2010").first()
    assert row["num_players"] == 32


def test_rejects_give_first_reason(spark):
    msgs = spark.createDataFrame(list(enumerate(MESSAGES)), "msg_offset long, value string")
    rejected = {r["msg_offset"]: r["reason"] for r in events.rejected_messages(events.decode_messages(msgs)).collect()}
    assert rejected == {2: "number", 3: "json"}


def test_display_report(spark, landed):
    rep = report.team_report(report.totals_for_report(_batch_totals(landed)))
    shown = report.display_report(rep.filter(F.col("club") == "North FC")).orderBy("year").collect()
    assert [r["wages_money"] for r in shown] == ["13", " - "]
    assert len(shown[0]) == 19 and "club" not in shown[0].asDict()


def test_message_json_is_valid_for_every_encoded_submission(spark):
    # Invented form rows: ticked, unticked and oddly ticked boxes, a missing team.
    schema = (
        "submission_id long, submitted_at timestamp, team string, year string, european string, african string, "
        "namerican string, samerican string, asian string, oceania string, potential string, overall string, "
        "pace string, defending string, shooting string, passing string, dribbling string, physical string, "
        "wages string, country string"
    )
    rows = [
        (1, None, 'Kessel & "Brann"', "2016", "on", None, "", "0", "false", None, "64", "59", "70", "62", "47", "69", "48", "71", "3", "59"),
        (1, None, 'Kessel & "Brann"', "2016", "on", None, "", "0", "false", None, "64", "59", "70", "62", "47", "69", "48", "71", "3", "59"),
        (2, None, None, "2016", None, None, None, None, None, None, "64", None, "70", "62", "47", "69", "48", "71", " 3", "n/a"),
    ]
    encoded = {r["submission_id"]: json.loads(r["value"]) for r in events.encode_submissions(spark.createDataFrame(rows, schema)).collect()}
    assert set(encoded) == {1, 2}
    assert encoded[1]["team_year"] == 'Kessel & "Brann"!2016'
    assert [encoded[1][f] for f in ("european", "african", "namerican", "samerican", "asian", "oceania")] == [True, False, False, True, True, False]
    assert "team_year" not in encoded[2] and "overall" not in encoded[2] and encoded[2]["wages"] == " 3"
