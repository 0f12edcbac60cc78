"""Named jobs over a source folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the landed tables as Parquet (``product_records``,
``product_ratings``, ``rating_feed_lines``, ``check_suites``,
``profile_targets``, ``category_ids``). Jobs that also write warehouse tables
write them under the session's shared warehouse folder.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating what job ``name`` returns, when the job has one.

    The SQL reads the landed tables as views named after them. It restates the
    result independently of the Spark plan, so tests can compare the two.
    """
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text(encoding="utf-8") if path.is_file() else None


def reference_sql_names() -> list[str]:
    """Names of the jobs that ship reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
