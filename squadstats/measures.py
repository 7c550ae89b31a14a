"""The per-club-year counters, described once.

Every batch total, streamed increment, merged view and report is derived from these
lists, so a new counter is added in one place.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rating:
    """A summed rating: its counter name, the player column and the message field."""

    total: str
    player_column: str
    event_field: str


@dataclass(frozen=True)
class Region:
    """A region head count: counter name, confederation code and message flag."""

    total: str
    confederation: str
    event_flag: str


# Rating sums in serving order: counter, player column, message field.
RATINGS = (
    Rating("overall_ratings", "overall", "overall"),
    Rating("potential_ratings", "potential", "potential"),
    Rating("pace_ratings", "pac", "pace"),
    Rating("shooting_ratings", "sho", "shooting"),
    Rating("passing_ratings", "pas", "passing"),
    Rating("dribbling_ratings", "dri", "dribbling"),
    Rating("defending_ratings", "def", "defending"),
    Rating("physical_ratings", "phy", "physical"),
)

# Region counts in serving order: counter, confederation code, message flag.
REGIONS = (
    Region("num_european_players", "UEFA", "european"),
    Region("num_asian_players", "AFC", "asian"),
    Region("num_samerican_players", "CONMEBOL", "samerican"),
    Region("num_namerican_players", "CONCACAF", "namerican"),
    Region("num_african_players", "CAF", "african"),
    Region("num_oceania_players", "OFC", "oceania"),
)

RATING_TOTALS = tuple(r.total for r in RATINGS)
REGION_TOTALS = tuple(r.total for r in REGIONS)

# Message flags in the order the new-player form lists them.
EVENT_FLAGS = ("european", "african", "namerican", "samerican", "asian", "oceania")
# Message measures in the order the new-player form lists them.
EVENT_MEASURES = (
    "potential", "overall", "pace", "defending", "shooting",
    "passing", "dribbling", "physical", "wages", "country",
)

# Counters that both the batch and the stream add to (everything but values_money).
SHARED_COUNTERS = ("num_players", "wages_money", *RATING_TOTALS, *REGION_TOTALS, "country_ratings")

# Published serving row: key, year, counters, label.
SERVING_COLUMNS = (
    "team_year", "year", "num_players", "wages_money", "values_money",
    *RATING_TOTALS, *REGION_TOTALS, "country_ratings", "game_version",
)

# Merged (batch plus stream) totals keep the club next to the key.
MERGED_COLUMNS = (
    "team_year", "club", "year", "num_players", "wages_money", "values_money",
    *RATING_TOTALS, *REGION_TOTALS, "country_ratings", "game_version",
)

# Report columns: averages for ratings and money, counts for regions.
REPORT_REGIONS = (
    "european_players", "asian_players", "samerican_players",
    "namerican_players", "african_players", "oceania_players",
)
REPORT_COLUMNS = (
    "year", "club", "game_version", "num_players", *RATING_TOTALS, "country_ratings",
    "wages_money", "values_money", *REPORT_REGIONS,
)

# The table a user sees: nineteen columns, club and values_money left out.
DISPLAY_COLUMNS = (
    "year", "game_version", "num_players", *RATING_TOTALS, "country_ratings", "wages_money",
    "european_players", "asian_players", "namerican_players", "samerican_players",
    "african_players", "oceania_players",
)
