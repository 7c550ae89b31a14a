"""Squad statistics on Spark.

Batch layer: landed player rows and national-team ranking releases become additive
per-club-year totals (sums and counts) and a club directory.  Speed layer: new-player
messages become per-club-year increments.  Serving: readers add the two and divide only
when a report is asked for, so batch results and streamed events merge by addition.
"""

__version__ = "0.1.0"
