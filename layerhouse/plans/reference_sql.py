"""Reference SQL for the published queries, for checking them on a second engine.

Each ``sql/<name>.sql`` file states what one query or layer computes over the
bronze tables (registered as views under their table names), in plain SQL as
DuckDB runs it.  :func:`reference_sql` prefixes a query with the layer
definitions it may refer to, as common table expressions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Layer relations every reference query may refer to, in dependency order.
LAYERS = [
    "silver_customers",
    "silver_products",
    "silver_sales",
    "silver_demographics",
    "silver_locations",
    "silver_categories",
    "dim_customer",
    "dim_products",
    "fact_sales",
]


@cache
def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.lstrip().startswith("--")).strip()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """A self-contained SQL statement for query ``name`` over the bronze tables."""
    ctes = ",\n".join(f"{layer} AS (\n{_body(layer)}\n)" for layer in LAYERS)
    final = f"SELECT * FROM {name}" if name in LAYERS else f"SELECT * FROM (\n{_body(name)}\n) AS result"
    return f"WITH {ctes}\n{final}"
