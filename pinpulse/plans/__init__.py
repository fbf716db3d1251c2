"""Query entry points: each takes (spark, data_dir, ...) and returns a DataFrame.

``data_dir`` is the folder holding the raw Parquet tables (one per feed plus
``chunk_files``).  Optional keyword arguments expose the detectors' settings.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources


def in_parallel(*steps):
    """Run independent eager steps (each a callable) concurrently; return their results.

    Each step submits its own Spark jobs from its own driver thread, so
    independent branches (the enrolment forest and the district rules) share
    the executors instead of waiting for one another.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def reference_sql(name: str) -> str:
    """Reference SQL (DuckDB dialect) stating what query ``name`` returns.

    The SQL reads the raw tables under their own names and is used by the
    tests to check the Spark jobs on small inputs.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
