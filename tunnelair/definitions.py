"""Reference SQL (DuckDB dialect) defining the expected results of the exact queries.

Each package keeps the reference SQL for its queries in its `sql` folder. The statements favour
readability over performance, and the tests compare every query against its reference.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_shared_views(statement: str) -> str:
    """Prepend the shared views so that `statement` depends only on the four input tables."""
    views = (_PACKAGE_DIR / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}\nSELECT * FROM (\n{statement}\n)"


def sql_definitions() -> dict[str, str]:
    """Return the full reference SQL for each query, keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {
        file.stem: with_shared_views(file.read_text(encoding="utf-8")) for file in files
    }
