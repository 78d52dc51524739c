"""Reference SQL that defines each job's expected output.

The SQL targets DuckDB and reads views named after the extract's tables. It favours clear correctness
over scalability, which makes it an independent check of the Spark jobs.

A job's ``NAME.sql`` may use the CTEs defined in ``files.sql`` and ``layers.sql``. The layers are
built from all discharges, unless ``NAME.bronze.sql`` supplies other rows or multiple snapshots.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_ALL_DISCHARGES = "SELECT *, 0 AS snapshot FROM discharges\n"


def get_statement(job: Callable) -> str:
    """Return the complete reference SQL statement for a job."""
    select_sql = _get_job_file(job, "sql").read_text()
    bronze_file = _get_job_file(job, "bronze.sql")
    return (
        with_layer_ctes(select_sql, bronze_file.read_text())
        if bronze_file.is_file()
        else with_layer_ctes(select_sql)
    )


def with_layer_ctes(select_sql: str, bronze_sql: str = _ALL_DISCHARGES) -> str:
    """Wrap a query with CTEs for the landed files and the layers built from ``bronze_sql``."""
    files_sql, layers_sql = (
        (files(__package__) / name).read_text() for name in ("files.sql", "layers.sql")
    )
    return f"WITH\n{files_sql}, bronze AS (\n{bronze_sql}),\n{layers_sql}SELECT * FROM (\n{select_sql})"


def has_statement(job: Callable) -> bool:
    """Return whether a job has reference SQL.

    Estimates, models and results that include run timestamps have no exact SQL equivalent.
    """
    return _get_job_file(job, "sql").is_file()


def _get_job_file(job: Callable, suffix: str) -> Traversable:
    return files(job.__module__) / f"{job.__name__}.{suffix}"
