"""DuckDB reference implementations of the queries, not optimised for scale.

Each file is named after its query and reads the input tables through views of the same name. The
tests compare the Spark results against these references.
"""

from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL for query ``name``, prepending the shared definitions in ``_common.sql``."""
    common_sql, query_sql = (
        (files(__name__) / f"{stem}.sql").read_text(encoding="utf-8")
        for stem in ("_common", name)
    )
    return f"{common_sql}SELECT * FROM (\n{query_sql})"


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = [path.name for path in files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql")
        for name in filenames
        if name.endswith(".sql") and not name.startswith("_")
    )
