"""Expected-result SQL, in the DuckDB dialect, stating what the catalog queries
return. Each file is self-contained over the tables registered as views of
the same names (``shoppers``, ``purchases``, ``shopper_feed``,
``purchase_feed``); the tests compare the Spark queries against them."""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent


def expected_sql(name: str) -> str:
    """The text of ``<name>.sql``."""
    return (_DIR / f"{name}.sql").read_text(encoding="utf-8")


def expected_sql_names() -> list[str]:
    """Names of all expected-result SQL files."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
