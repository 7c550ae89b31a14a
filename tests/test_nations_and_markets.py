"""Countries, rankings on a day, origins and shortlists against plain-Python readings of the rules."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from random import Random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from squadstats.operators import as_of, ingest, nations, shortlist
from squadstats.plans import jobs
from squadstats.sources.tables import landed_players, landed_rankings


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def matched(spark, folder):
    return jobs.ranked_players(spark, folder).cache()


def rows(df):
    return Counter(tuple(map(settled, r)) for r in df.collect())


def settled(value):
    """Means are compared to nine decimals."""
    return round(value, 9) if isinstance(value, float) else tuple(value) if isinstance(value, list) else value


def average(values):
    values = [v for v in values if v is not None]
    return round(mean(values), 9) if values else None


def valid_day(text):
    try:
        return len(text) == 10 and bool(date.fromisoformat(text))
    except ValueError:
        return False


@pytest.mark.parametrize("month, day", [(10, 1), (2, 29)])
def test_ranks_in_force(spark, folder, matched, month, day):
    releases = defaultdict(dict)
    for r in landed_rankings(spark, folder).collect():
        when = (r["rank_date"] or "")[:10]
        if valid_day(when) and (r["rank"] or "").strip().isdigit():
            rank = int(r["rank"])
            releases[r["id"]][when] = min(rank, releases[r["id"]].get(when, rank))
    squads = defaultdict(list)
    for p in matched.collect():
        earlier = [d for d in releases[p["country_id"]] if d <= f"{p['year']}-{month:02d}-{day:02d}"]
        squads[p["club"], p["year"]].append((releases[p["country_id"]][max(earlier)] if earlier else None, p["rank"]))
    expected = [(*key, len(s), sum(r is not None for r, _ in s), average([r for r, _ in s]), average([best for r, best in s if r is not None])) for key, s in squads.items()]
    assert rows(nations.squad_ranks_on_day(matched, landed_rankings(spark, folder), month, day)) == Counter(expected)


def test_what_was_in_force(spark):
    # Made-up times: before any value, at one, between two, and keys without history.
    asked = [("a", 1), ("a", 2), ("a", 2), ("a", 5), ("a", 9), ("b", 3), (None, 3)]
    history = [("a", 2, "x"), ("a", 6, "y"), ("c", 1, "z")]
    joined = as_of.as_of_join(spark.createDataFrame(asked, "k string, t int"), spark.createDataFrame(history, "k string, t int, v string"), "k", "t", "v")
    assert rows(joined) == Counter([("a", 1, None), ("a", 2, "x"), ("a", 2, "x"), ("a", 5, "x"), ("a", 9, "y"), ("b", 3, None), (None, 3, None)])


def test_national_elevens(spark, matched):
    best = {}
    for p in matched.collect():
        key = p["country_id"], p["year"], p["id"]
        overall, potential = best.get(key, (-1, -1))
        best[key] = max(overall, -1 if p["overall"] is None else p["overall"]), max(potential, -1 if p["potential"] is None else p["potential"])
    ranks = {(p["country_id"], p["year"]): p["rank"] for p in matched.collect()}
    sides = defaultdict(list)
    for (country, year, player), (overall, potential) in best.items():
        if overall >= 0:
            sides[country, year].append((-overall, -potential, player))
    sides = {key: sorted(s)[:11] for key, s in sides.items() if len(s) >= 11}
    total = {key: -sum(o for o, _, _ in s) for key, s in sides.items()}
    expected = []
    for (country, year), side in sides.items():
        same_year = [k for k in sides if k[1] == year]
        strength = 1 + sum(total[k] > total[country, year] for k in same_year)
        ranking = 1 + sum(ranks[k] < ranks[country, year] for k in same_year)
        expected.append((country, year, tuple(p for _, _, p in side), round(total[country, year] / 11, 9), ranks[country, year], strength, ranking, ranking - strength))
    found = nations.national_elevens(matched)
    assert rows(found.select("country_id", "year", "eleven", "average_overall", "rank", "strength_standing", "rank_standing", "difference")) == Counter(expected)
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def folded(name):
    return " ".join(part for part in name.split(" ") if part)


def test_young_players(spark, folder):
    players = jobs.players_ingest(spark, folder).cache()
    own, spellings = defaultdict(list), defaultdict(set)
    for p in players.collect():
        if p["age"] is not None and p["age"] < 21:
            country = folded(p["nationality"]).lower()
            own[country, p["game_version"], p["id"]].append(p)
            spellings[country].add(folded(p["nationality"]))
    squads = defaultdict(dict)
    for (country, version, player), seen in own.items():
        squads[country, version][player] = min(p["age"] for p in seen), max((p["potential"] for p in seen if p["potential"] is not None), default=None)
    versions = sorted({r["game_version"] for r in players.select("game_version").collect()})
    expected = []
    for (country, version), squad in squads.items():
        place = versions.index(version)
        before = squads.get((country, versions[place - 1]), {}) if place else None
        figures = lambda s: (None, None) if s is None else (len(s), average([potential for _, potential in s.values()]))
        expected += [(min(spellings[country]), version, player, *one, *figures(squad), *figures(before)) for player, one in squad.items()]
    assert rows(nations.young_players(players).drop("name")) == Counter(expected)


def test_origins_count_each_level_by_itself(spark, matched):
    once = {tuple(v for c, v in p.asDict().items() if c != "row_index"): p for p in matched.collect()}.values()
    levels = defaultdict(list)
    for p in once:
        for area in ((p["confederation"], p["country_id"]), (p["confederation"], None), (None, None)):
            for year in (p["year"], None):
                levels[*area, year].append(p)
    expected = [(*key, len({p["id"] for p in own}), len({p["club"] for p in own}), average([p["overall"] for p in own])) for key, own in levels.items()]
    found = nations.player_origins(matched)
    assert rows(found.drop("nationality")) == Counter(expected)
    assert found.where("(nationality is null) != (country_id is null)").isEmpty()
    # No task holds a copy of its rows for every level.
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()


def test_players_of_one_edition_are_dealt_out(spark, small):
    landed = landed_players(spark, small)
    edition = landed.agg({"game_version": "max"}).first()[0]
    found = ingest.clean_players(landed.coalesce(1), edition=edition)
    assert rows(found) == rows(ingest.clean_players(landed).where(found.game_version == edition))
    assert found.select(F.spark_partition_id()).distinct().count() > 4


PLAYER = "row_index long, id string, name string, club string, overall int, pac int, sho int, pas int, dri int, def int, phy int, value_euros decimal(24,4)"


def test_replacements(spark):
    chance, players = Random(4), []  # an invented edition
    for i in range(400):
        ratings = [chance.choice([None, 0, 120]) if chance.random() < 0.02 else chance.randint(40, 90) // 3 * 3 for _ in range(7)]
        ratings = [r if r is None or chance.random() < 0.6 else 60 for r in ratings]
        players.append((i, str(chance.randrange(300)), f"p{i}", chance.choice("XYZ"), *ratings, chance.choice([None, 0, 1, 99, 100, 1000, 2500, 10**6])))
    players.append((1000, *players[5][1:]))
    frame = spark.createDataFrame([(*p[:-1], None if p[-1] is None else Decimal(p[-1])) for p in players], PLAYER)
    once = {p[1:]: p for p in reversed(players)}.values()
    expected = []
    for p in once:
        if p[3] == "X" and None not in p[4:]:
            good = [c for c in once if c[3] != "X" and c[1] != p[1] and None not in c[4:] and all(a >= b for a, b in zip(c[4:11], p[4:11])) and 0 < c[-1] < p[-1]]
            for place, c in enumerate(sorted(good, key=lambda c: (c[-1], -c[4], c[0]))[:3], 1):
                expected.append((p[0], place, p[1], p[2], p[-1], c[0], c[1], c[2], c[3], c[4], c[-1]))
    assert len(expected) > 50
    found = shortlist.replacements(frame, "X", 3)
    assert rows(found) == Counter(expected)
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert shortlist.replacements(frame, "nobody", 3).isEmpty() and shortlist.replacements(frame, None, 3).isEmpty()
