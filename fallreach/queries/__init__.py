"""Ready-made jobs. Each takes a session and a folder of input tables, and returns flat rows.

A job that stores layers puts them at fresh paths in the shared folder and returns what it reads
back. To choose the targets or the parameters, call the functions that it is made of.
"""

from importlib.resources import files


def read_duckdb_sql(name: str) -> str:
    """One of the `.sql` files beside the jobs, which state some of their results in DuckDB's SQL."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
