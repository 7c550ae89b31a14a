"""Page extraction against an independent extractor built on ``html.parser``."""

import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squadstats.functions import html as H
from squadstats.operators import pages
from squadstats.plans import scrape

JAVA_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")
INT = re.compile(r"[+-]?[0-9]+")
MONEY = re.compile(r"€([0-9]+(?:\.[0-9]+)?|\.[0-9]+)([MK]?)")


class FirstTableBody(HTMLParser):
    """Rows of the first tbody: per cell its first img and a attributes, first link
    text and whole text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.state = "before"
        self.rows = []
        self.cell = None
        self.in_link = False

    def handle_starttag(self, tag, attrs):
        if tag == "tbody" and self.state == "before":
            self.state = "inside"
        if self.state != "inside":
            return
        if tag == "tr":
            self.rows.append([])
        elif tag == "td" and self.rows:
            self.cell = {"img": None, "a": None, "link_text": None, "text": ""}
            self.rows[-1].append(self.cell)
        elif self.cell is not None:
            if tag == "img" and self.cell["img"] is None:
                self.cell["img"] = dict(attrs)
            if tag == "a" and self.cell["a"] is None:
                self.cell["a"] = dict(attrs)
                self.cell["link_text"] = ""
                self.in_link = True

    def handle_endtag(self, tag):
        if self.state != "inside":
            return
        if tag == "tbody":
            self.state = "after"
        elif tag == "a":
            self.in_link = False
        elif tag == "td":
            self.cell = None
            self.in_link = False

    def handle_data(self, data):
        if self.state == "inside" and self.cell is not None:
            self.cell["text"] += data
            if self.in_link:
                self.cell["link_text"] += data


def _int(text):
    t = JAVA_SPACE.sub("", text)
    if INT.fullmatch(t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def _money(text, scale):
    m = MONEY.fullmatch(JAVA_SPACE.sub("", text))
    if not m:
        return None
    amount = Decimal(m.group(1))
    factor = {"M": Decimal(1), "K": Decimal("0.001"), "": Decimal("0.000001")}[m.group(2)]
    if scale == "value":
        return (amount * factor).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return int((amount * factor * 1000).quantize(Decimal("1"), rounding=ROUND_HALF_UP))


def _stripped(text, deleted, kind):
    t = JAVA_SPACE.sub("", text)
    for ch in deleted:
        t = t.replace(ch, "")
    t = t.strip(" ")
    if kind == "value" and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    if kind == "wage" and re.fullmatch(r"[+-]?[0-9]+", t):
        return int(t)
    return None


def brute_force_players(folder, legacy=False):
    listing = pq.read_table(f"{folder}/listing_pages.parquet").to_pylist()
    editions = {e["roster_id"]: e for e in pq.read_table(f"{folder}/editions.parquet").to_pylist()}
    best = {}
    for p in listing:
        usable = p["status"] == 200 and p["html"] is not None and re.search(r"(?i)<tbody[\s>/]", p["html"])
        if usable:
            key = (p["fetched_at"], p["page_id"])
            if p["url"] not in best or key > best[p["url"]][0]:
                best[p["url"]] = (key, p)
    out = []
    for _, p in best.values():
        roster = re.search(r"[?&]r=([^&#]*)", p["url"]).group(1)
        offset = int(re.search(r"[?&]offset=([^&#]*)", p["url"]).group(1))
        parser = FirstTableBody()
        parser.feed(p["html"])
        for pos, cells in enumerate(parser.rows):
            if len(cells) < 15 or roster not in editions:
                continue
            ed = editions[roster]
            img0, a1, img1 = cells[0]["img"] or {}, cells[1]["a"] or {}, cells[1]["img"] or {}
            out.append({
                "page_id": p["page_id"], "row_pos": pos, "page_offset": offset,
                "id": img0.get("id"), "name": a1.get("data-tooltip"), "nationality": img1.get("title"),
                "age": _int(cells[2]["text"]), "overall": _int(cells[3]["text"]), "potential": _int(cells[4]["text"]),
                "club": cells[5]["link_text"],
                "value": _stripped(cells[6]["text"], "€MK", "value") if legacy else _money(cells[6]["text"], "value"),
                "wage": _stripped(cells[7]["text"], "€K", "wage") if legacy else _money(cells[7]["text"], "wage"),
                **{f: _int(cells[i]["text"]) for i, f in zip(range(9, 15), ("pac", "sho", "pas", "dri", "def", "phy"))},
                "game_version": ed["label"], "year": 2010 if legacy and ed["label"] == "GAME 09" else ed["year"],
            })
    return out


FIELDS = ("page_id", "row_pos", *pages.PLAYER_FIELDS)


@pytest.fixture(scope="module")
def folders(data_dir):
    return [str(data_dir / name) for name in ("sf0.001", "odd") if (data_dir / name).exists()]


def test_extracted_players_match_brute_force(spark, folders):
    from squadstats.plans import jobs

    for folder in folders:
        expected = Counter(tuple(r[f] for f in FIELDS) for r in brute_force_players(folder))
        got = Counter(tuple(r) for r in jobs.html_players(spark, folder).select(*FIELDS).collect())
        assert got == expected, folder


def _numbered(rows):
    rows = sorted(rows, key=lambda r: (r["game_version"], r["page_offset"], r["row_pos"]))
    seen, expected = set(), []
    for r in rows:
        key = tuple(r[f] for f in pages.PLAYER_FIELDS)
        if key not in seen:
            seen.add(key)
            expected.append((len(expected), *key))
    return expected


def test_numbering_matches_brute_force(spark, folders):
    from squadstats.plans import jobs

    for folder in folders:
        expected = _numbered(brute_force_players(folder))
        got = sorted(tuple(r) for r in jobs.page_scrape_extract(spark, folder).collect())
        assert got == expected, folder
        dedup = Counter(tuple(r) for r in jobs.players_dedup(spark, folder).collect())
        assert dedup == Counter(e[1:] for e in expected)


def test_legacy_scrape_matches_brute_force(spark, folders):
    from squadstats.plans import jobs

    for folder in folders:
        expected = _numbered(brute_force_players(folder, legacy=True))
        got = sorted(tuple(r) for r in jobs.page_scrape_extract_compat(spark, folder).collect())
        assert got == expected, folder


# An invented listing page in the site's layout: entities, padded numbers, a free agent
# row, an advertisement row and a second table that must be ignored.
PAGE = """<html><body><table><thead><tr><th>x</th></tr></thead><tbody class="list">
<tr><td><img id="7"></td>
<td><a data-tooltip="Gil O&#39;Hara">G. O'Hara</a><img title="Avalon"></td>
<td>22</td><td> <span>71</span> </td><td><span>80</span></td>
<td><a href="/team/1">Hill &amp; Dale</a> 2009 ~ 2013</td>
<td>€500K</td><td>€5K</td><td>1700</td>
<td>77</td><td>64</td><td>66</td><td>72</td><td>35</td><td>61</td>
</tr>
<tr class="ad"><td colspan="15">advert</td></tr>
<tr><td><img id="8"></td><td><a data-tooltip="Free &quot;Agent&quot;">F. A.</a><img title="Coral"></td>
<td>30</td><td>60</td><td>61</td><td><div>Free</div></td><td>€0</td><td>€500</td><td>1</td>
<td>1</td><td>2</td><td>3</td><td>4</td><td>5</td><td>6</td></tr>
</tbody></table><table><tbody><tr><td>ignored</td></tr></tbody></table></body></html>"""


def test_invented_page(spark):
    from datetime import datetime
    from decimal import Decimal

    listing = spark.createDataFrame(
        [(1, "https://ratings.example.org/players?r=110030&set=true&offset=61", datetime(2020, 1, 1), 200, PAGE)],
        "page_id long, url string, fetched_at timestamp, status int, html string",
    )
    editions = spark.createDataFrame([("110030", "GAME 11", 2010)], "roster_id string, label string, year int")
    parsed = pages.parsed_rows(listing)
    got = [r.asDict() for r in pages.extract_players(parsed, editions).orderBy("row_pos").collect()]
    assert len(got) == 2
    first, second = got
    assert (first["id"], first["name"], first["nationality"], first["club"]) == ("7", "Gil O'Hara", "Avalon", "Hill & Dale")
    assert (first["age"], first["overall"], first["potential"]) == (22, 71, 80)
    assert (first["value"], first["wage"]) == (Decimal("0.5"), 5)
    assert [first[f] for f in ("pac", "sho", "pas", "dri", "def", "phy")] == [77, 64, 66, 72, 35, 61]
    assert (first["page_offset"], first["row_pos"], first["year"]) == (61, 0, 2010)
    assert (second["name"], second["club"], second["wage"], second["row_pos"]) == ('Free "Agent"', None, 1, 2)
    stripped = pages.extract_players(parsed, editions, stripped_money=True).orderBy("row_pos").first()
    assert (stripped["value"], stripped["wage"]) == (Decimal("500"), 5)
    rows = [(r["row_pos"], r["n_cells"]) for r in pages.table_rows(listing).orderBy("row_pos").collect()]
    assert rows == [(0, 15), (1, 1), (2, 15)]
    rejects = [(r["row_pos"], r["reason"]) for r in pages.page_rejects(parsed).collect()]
    assert rejects == [(1, "short_row")]


def test_manifest_and_compat_dating(spark):
    editions = spark.createDataFrame([("090856", "GAME 09", 2008), ("110030", "GAME 11", 2010)], "roster_id string, label string, year int")
    manifest = pages.page_manifest(editions, pages=3)
    assert [tuple(r) for r in manifest.orderBy("roster_id", "page_offset").collect()][:2] == [
        ("090856", 0, "GAME 09", 2008, "https://ratings.example.org/players?r=090856&set=true&offset=0"),
        ("090856", 61, "GAME 09", 2008, "https://ratings.example.org/players?r=090856&set=true&offset=61"),
    ]
    dated = pages.dated_editions(editions, pages.LATE_DATED_EDITIONS)
    assert sorted(tuple(r) for r in dated.collect()) == [("090856", "GAME 09", 2010), ("110030", "GAME 11", 2010)]
    assert scrape.EXTRACTED_SCHEMA.fieldNames()[0] == "index"


def test_numbering_across_many_partitions(spark):
    import random

    rnd = random.Random(7)
    # Invented extracted rows: 40 pages of 3 editions, with copies repeated on later pages.
    base = []
    for label in ("GAME 07", "GAME 08", "GAME 10"):
        for offset in range(0, 61 * 40, 61):
            for pos in range(25):
                pid = rnd.randrange(400)
                base.append((label, offset, pos, str(pid), f"P{pid}", 20 + pid % 9))
    schema = "game_version string, page_offset int, row_pos int, id string, name string, age int"
    df = spark.createDataFrame(base, schema).repartition(13)
    rows = df.select(
        "page_offset", "row_pos",
        *[df[f] if f in df.columns else _missing_field(f) for f in pages.PLAYER_FIELDS],
    )
    got = sorted(tuple(r) for r in pages.number_players(rows).select("index", "game_version", "id", "name", "age").collect())
    seen, expected = set(), []
    for label, offset, pos, pid, name, age in sorted(base, key=lambda r: (r[0], r[1], r[2])):
        if (label, pid, name, age) not in seen:
            seen.add((label, pid, name, age))
            expected.append((len(expected), label, pid, name, age))
    assert got == expected


def _missing_field(name):
    from pyspark.sql import functions as F

    kind = "decimal(18,4)" if name == "value" else "string" if name in ("nationality", "club") else "int"
    return F.lit(None).cast(kind).alias(name)


def test_money_parse_matches_brute_force(spark, folders):
    from squadstats.plans import jobs

    for folder in folders:
        expected = {(r["page_id"], r["row_pos"]): (r["value"], r["wage"]) for r in brute_force_players(folder)}
        got = {
            (r["page_id"], r["row_pos"]): (r["value_millions"], r["wage_thousands"])
            for r in jobs.money_parse(spark, folder).collect()
        }
        assert got == expected, folder


def test_edition_coverage_matches_brute_force(spark, folders):
    from squadstats.plans import jobs

    for folder in folders:
        rows = brute_force_players(folder)
        editions = pq.read_table(f"{folder}/editions.parquet").to_pylist()
        landed = Counter(r["game_version"] for r in pq.read_table(f"{folder}/scraped_players.parquet").to_pylist())
        extracted = Counter(r["game_version"] for r in rows)
        distinct = Counter(k[-2] for k in {tuple(r[f] for f in pages.PLAYER_FIELDS) for r in rows})
        got = {r["label"]: r for r in jobs.edition_coverage(spark, folder).collect()}
        for e in editions:
            g = got[e["label"]]
            assert (g["expected_pages"], g["extracted_rows"], g["distinct_rows"], g["landed_rows"]) == (
                300, extracted[e["label"]], distinct[e["label"]], landed[e["label"]]
            )


def test_cells_with_references_and_odd_attributes(spark):
    from datetime import datetime
    from decimal import Decimal

    # An invented page.
    cells = ["<img id=7>", "<a title='x' data-tooltip=\"A > B &amp; C\">n</a><img title=Avalon>", "&nbsp;22", "7&#49;", "80 ", "<a class='a>b'>Hill</a>",
             "&euro;1.5M", "&#8364;5K", "1", *["&#54;1"] * 6]
    page = "<table><tbody><tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr></tbody></table>"
    listing = spark.createDataFrame([(1, "https://ratings.example.org/players?r=1&offset=0", datetime(2020, 1, 1), 200, page)],
                                    "page_id long, url string, fetched_at timestamp, status int, html string")
    row = pages.player_rows(pages.parsed_rows(listing)).first()
    assert (row["id"], row["name"], row["nationality"], row["club"]) == ("7", "A > B & C", "Avalon", "Hill")
    assert (row["age"], row["overall"], row["potential"], row["phy"]) == (22, 71, 80, 61)
    assert (row["value_millions"], row["wage_thousands"]) == (Decimal("1.5"), 5)


def test_pages_are_parsed_evenly_wherever_they_are_stored(spark):
    stored = [(n, f"u?r=1&offset={n}", 200, PAGE) for n in range(64)]
    listing = spark.createDataFrame(stored, "page_id long, url string, status int, html string").withColumn("fetched_at", F.current_timestamp())
    # Many partitions, but all rows in one of them.
    uneven = listing.coalesce(1).union(listing.limit(0).repartition(16))
    tasks = pages.parsed_rows(uneven).groupBy(F.input_file_name()).agg(F.count_distinct("page_id").alias("n")).collect()
    assert sum(t["n"] for t in tasks) == 64 and max(t["n"] for t in tasks) <= 16


def test_first_table_body_ends_at_its_end_tag(spark):
    # Invented pages: an end tag in other case and with a space, a like-named tag, and none at all.
    texts = {"<TBODY class='a'>x<b>\n</TBODY >y</tbody>": "x<b>\n", "<tbody>a</tbodyx></tbody>b": "a</tbodyx>", "<tbody>a < b": "a < b", "<tbody></tbody>": "", "<tbodyx>": None}
    frame = spark.createDataFrame([(t,) for t in texts], "html string")
    assert {r[0]: r[1] for r in frame.select("html", H.first_tbody("html")).collect()} == texts
