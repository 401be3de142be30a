"""Reference implementations of the reports in plain DuckDB SQL, not optimized for scale.

The queries in ``sql/`` read the tables as views of the same names, and may use the CTEs defined in
``sql/shared_terms.sql``. They serve as the reports' specification, and the tests validate the
Spark results against them.
"""

from importlib.resources import files

_SQL_FOLDER = files("tickloom.plans") / "sql"


def load_report_sql(report_name: str) -> str | None:
    """Return a self-contained query for ``report_name``, or None for models and estimates."""
    sql_file = _SQL_FOLDER / f"{report_name}.sql"
    return prepend_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def prepend_shared_ctes(query: str) -> str:
    """Prepend the shared CTE definitions to ``query``."""
    return (
        f"{(_SQL_FOLDER / 'shared_terms.sql').read_text()}\nSELECT * FROM (\n{query})"
    )
