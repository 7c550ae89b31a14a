"""Expected-rows SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file in the ``sql`` folder reads the input tables registered as views under
their own names and computes the job's rows independently of Spark.  Subqueries that jobs have in
common are files in ``sql/steps``.  A job's first line lists the steps that its query builds on, in
order; ``name=step`` puts a step under another name, so that later steps read it in place of
the usual one.  The tests compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
STEPS = "-- steps: "
#: Jobs that return the rows of another.
SAME_ROWS = {"cells_pivot": "batch_view_build", "stream_replay_rebuild": "merged_team_totals"}


def with_steps(text: str) -> str:
    """A job's query behind the steps that its first line lists."""
    first, _, query = text.partition("\n")
    if not first.startswith(STEPS):
        return text
    named = [step.partition("=") for step in first.removeprefix(STEPS).split(", ")]
    steps = [f"{name} AS (\n{(SQL_FOLDER / 'steps' / f'{step or name}.sql').read_text()})" for name, _, step in named]
    return "WITH " + ",\n".join(steps) + "\n" + query


def expected_sql() -> dict[str, str]:
    """Job name to its expected-rows SQL text."""
    texts = {p.stem: with_steps(p.read_text()) for p in sorted(SQL_FOLDER.glob("*.sql"))}
    return texts | {job: texts[other] for job, other in SAME_ROWS.items()}
