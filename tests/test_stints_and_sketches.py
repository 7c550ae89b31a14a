"""Stints at clubs against times at the top of the rankings, and players counted by sketches."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import pytest

from squadstats.operators import intervals, sketches
from squadstats.operators.nations import ranks_by_release
from squadstats.plans import jobs
from squadstats.sources.tables import landed_rankings, read_table

ROWS = "id int, country string, a date, b date"
SPANS = "span int, country string, c date, d date"


def rows(df):
    return Counter(map(tuple, df.collect()))


def made_up_times(random, n, start=date(2000, 1, 1)):
    for i in range(n):
        first = start + timedelta(random.randrange(2000))
        last = None if random.random() < 0.2 else first + timedelta(random.choice([-3, 0, 1, 30, 900]))
        yield i, random.choice(["x", "x", "y", None]), None if random.random() < 0.05 else first, last


@pytest.mark.parametrize("width", [7, 366, 5000])
def test_every_overlap_comes_once(spark, width):
    random = Random(width)
    left, right = list(made_up_times(random, 60)), list(made_up_times(random, 60))
    never = date.max

    def valid(key, first, last):
        return key is not None and first is not None and (last is None or last >= first)

    expected = Counter(
        (i, j) for i, k, a, b in left for j, m, c, d in right
        if k == m and valid(k, a, b) and valid(m, c, d) and a <= (d or never) and c <= (b or never))
    joined = intervals.overlap_join(
        spark.createDataFrame(left, ROWS), spark.createDataFrame(right, SPANS), "country", ("a", "b"), ("c", "d"), width)
    assert expected and rows(joined.select("id", "span")) == expected


def test_times_that_touch(spark):
    # Made-up times: a last day shared, a day missed, and two that have not ended.
    left = [(1, "x", date(2001, 1, 1), date(2001, 12, 31)), (2, "x", date(2005, 1, 1), None)]
    right = [(1, "x", date(2001, 12, 31), date(2002, 5, 1)), (2, "x", date(2002, 1, 1), date(2004, 12, 31)), (3, "x", date(2030, 1, 1), None)]
    joined = intervals.overlap_join(spark.createDataFrame(left, ROWS), spark.createDataFrame(right, SPANS), "country", ("a", "b"), ("c", "d"))
    assert rows(joined.select("id", "span")) == Counter([(1, 1), (2, 3)])


def test_nothing_overlaps_nothing(spark):
    empty = spark.createDataFrame([], ROWS), spark.createDataFrame([], SPANS)
    assert intervals.overlap_join(*empty, "country", ("a", "b"), ("c", "d")).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_stints_in_top_ten(spark, data_dir, size):
    folder = str(data_dir / size)
    releases = defaultdict(dict)
    for country, day, rank in ranks_by_release(landed_rankings(spark, folder)).collect():
        releases[country][day] = rank
    spells = defaultdict(list)
    for country, ranks in releases.items():
        begun = None
        for day in sorted(ranks):
            if ranks[day] <= 10:
                begun = begun or date.fromisoformat(day)
            elif begun:
                spells[country].append((begun, date.fromisoformat(day) - timedelta(1)))
                begun = None
        if begun:
            spells[country].append((begun, None))
    years = defaultdict(set)
    for p in jobs.ranked_players(spark, folder).collect():
        if None not in (p["id"], p["club"], p["year"]):
            years[p["id"], p["club"], p["country_id"]].add(p["year"])
    expected = Counter()
    for (player, club, country), seen in years.items():
        for first in (y for y in seen if y - 1 not in seen):
            last = next(y for y in range(first, 3000) if y + 1 not in seen)
            for begun, ended in spells[country]:
                shared = (min(date(last, 12, 31), ended or date.max) - max(date(first, 1, 1), begun)).days + 1
                if shared > 0:
                    expected[player, club, country, first, last, begun, ended, shared] += 1
    assert rows(jobs.top_ten_stints(spark, folder).drop("nationality")) == expected


def test_sketches_stay_within_their_bound(spark):
    # Made-up squads far larger than real ones, so that sketches have to estimate; half of each year's players stay.
    players = spark.range(60_000).selectExpr("explode(array(0, 1)) as later", "id").selectExpr(
        "'club' as club", "cast(2000 + id div 20000 + later as int) as year", "cast(id as string) as id")
    yearly = sketches.yearly_sketches(players).cache()

    def close(estimate, true):
        return abs(estimate - true) <= sketches.ERROR_BOUND * true

    for first, last in ((2000, 2000), (2001, 2002), (2000, 2003), (1990, 2001)):
        true = players.where(f"year between {first} and {last}").select("id").distinct().count()
        assert close(sketches.players_in_span(yearly, first, last).first()["num_players"], true)
    recent = {r["year"]: r for r in sketches.players_of_recent_years(yearly, 2).collect()}
    assert sorted(recent) == [2000, 2001, 2002, 2003]
    assert close(recent[2002]["num_players"], 40_000) and close(recent[2002]["num_players_in_span"], 60_000)
