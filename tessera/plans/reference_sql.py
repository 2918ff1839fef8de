"""Reference SQL of the named queries, for DuckDB over the raw tabs as views.

The SQL is an independent statement of what each query returns: the shared
``shop_layers.sql`` defines the layers as one WITH clause, and each query's own
file continues it with its final SELECT. Tests run it beside the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("tessera.plans") / "sql"


def available() -> list[str]:
    return sorted(p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "shop_layers.sql")


def reference_sql(name: str) -> str:
    prelude = (_SQL / "shop_layers.sql").read_text()
    body = (_SQL / f"{name}.sql").read_text()
    return prelude + body


# Views the reference SQL expects, named as the raw tabs.
VIEWS = ("shop_customers", "shop_products", "shop_orders", "shop_payments", "shop_deliveries", "quarantine_log")
