"""Squads, transfers, rivals, standings and repaired rows against plain-Python readings of the rules."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from squadstats.operators import comparison, squads
from squadstats.plans import jobs

PLAYERS = "id string, club string, year int, game_version string, overall int, name string"


@pytest.fixture(scope="module")
def players(spark, small):
    return jobs.players_ingest(spark, small).cache()


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def expected_turnover(players):
    squad = defaultdict(set)
    for p in players:
        if p["year"] is not None:
            squad[p["club"], p["year"]].add(p["id"])
    for (club, year), ids in squad.items():
        earlier = [y for c, y in squad if c == club and y < year]
        before = squad[club, max(earlier)] if earlier else set()
        yield club, year, max(earlier, default=None), len(ids), len(ids & before), len(ids - before), len(before - ids)


def test_squad_turnover(spark, players):
    assert rows(squads.squad_turnover(players)) == Counter(expected_turnover(players.collect()))
    # Invented squads: "b" returns after a year away, and a squad is replaced as a whole.
    invented = [("a", "X", 2006), ("b", "X", 2006), ("a", "X", 2007), ("a", "X", 2007), ("b", "X", 2009), ("a", "X", 2009), ("c", "X", 2010), ("a", "Y", 2010), ("a", "X", None)]
    assert rows(squads.squad_turnover(spark.createDataFrame(invented, "id string, club string, year int"))) == Counter([
        ("X", 2006, None, 2, 0, 2, 0), ("X", 2007, 2006, 1, 1, 0, 1), ("X", 2009, 2007, 2, 1, 1, 0), ("X", 2010, 2009, 1, 0, 1, 2), ("Y", 2010, None, 1, 0, 1, 0)])


def test_transfers(spark, players):
    seen = defaultdict(lambda: defaultdict(list))
    for p in players.collect():
        seen[p["id"]][p["game_version"]].append(p)
    expected = []
    for player, editions in seen.items():
        before = None
        for version in sorted(editions):
            club = min(p["club"] for p in editions[version])
            overall = max((p["overall"] for p in editions[version] if p["club"] == club and p["overall"] is not None), default=None)
            if before and before[1] != club:
                expected.append((player, version, *before[:2], club, before[2], overall))
            before = version, club, overall
    assert rows(squads.player_transfers(players).drop("name")) == Counter(expected)


def test_rivals_and_standings(spark, small):
    report = jobs.merged_report(spark, small).cache()
    club, rival = jobs.largest_clubs(spark, small, 2)
    by_year = {(r["club"], r["year"]): r for r in report.collect()}
    compared = comparison.rival_comparison(report, club, rival).collect()
    assert {r["year"] for r in compared} == {y for c, y in by_year if c in (club, rival)}
    for r in compared:
        own, other = by_year.get((club, r["year"])), by_year.get((rival, r["year"]))
        for c in comparison.COMPARED:
            a, b = own and own[c], other and other[c]
            assert (r[c], r[f"rival_{c}"], r[f"{c}_difference"]) == (a, b, None if None in (a, b) else a - b)
    swapped = {r["year"]: r for r in comparison.rival_comparison(report, rival, club).collect()}
    assert all((swapped[r["year"]]["pace_ratings_difference"] or 0) == -(r["pace_ratings_difference"] or 0) for r in compared)
    assert comparison.rival_comparison(report, "nobody", None).isEmpty()

    merged = jobs.merged_team_totals(spark, small).collect()
    place = {(r["club"], r["year"]): r for r in jobs.club_standings(spark, small).collect()}
    assert len(place) == len(merged)
    for m in merged:
        same_year = [x for x in merged if x["year"] == m["year"]]
        own = {}
        for s in comparison.STANDINGS:
            c = f"{s}_ratings"
            better = sum(x[c] is not None and m[c] is not None and x[c] * m["num_players"] > m[c] * x["num_players"] for x in same_year)
            own[s] = None if m[c] is None else better + 1
        got = place[m["club"], m["year"]]
        assert (got["num_clubs"], [got[f"{s}_standing"] for s in own]) == (len(same_year), list(own.values()))
        known = [own[s] for s in comparison.SKILLS if own[s] is not None]
        assert got["weakest_skill"] == (next(s for s in comparison.SKILLS if own[s] == max(known)) if known else None)


def test_every_exact_match_keeps_a_rank(spark, small, players):
    # The 09 edition is landed with another year than it is given here.
    ranked = players.where("game_version != 'GAME 09'").join(jobs.best_rank(spark, small), "country_year", "left_semi")
    assert ranked.join(jobs.landed_country_match(spark, small).where("rank is not null"), "row_index", "left_anti").isEmpty()


def test_repaired_report_counts_repeated_rows_once(spark, small):
    matched = {r["row_index"]: r for r in jobs.landed_country_match(spark, small).collect()}
    euros = {r["row_index"]: r for r in jobs.landed_money_units(spark, small).collect()}
    squads_ = defaultdict(dict)
    for p in jobs.players_ingest(spark, small).collect():
        m = matched[p["row_index"]]
        if m["rank"] is not None:
            squads_[p["club"], m["year"]][tuple(v for k, v in p.asDict().items() if k != "row_index")] = (p["overall"], m["rank"], euros[p["row_index"]]["value_euros"])

    def average(values, n):
        known = [v for v in values if v is not None]
        return int((2 * sum(known) + n) // (2 * n)) if known else None

    got = {(r["club"], r["year"]): (r["num_players"], r["overall_ratings"], r["country_ratings"], r["average_value_euros"]) for r in jobs.repaired_team_report(spark, small).collect()}
    expected = {k: (len(s), *(average(c, len(s)) for c in zip(*s.values()))) for k, s in squads_.items()}
    assert got == {k: (*v[:3], v[3] or None) for k, v in expected.items()}
