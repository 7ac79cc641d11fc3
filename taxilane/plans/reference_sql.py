"""DuckDB SQL stating what each query returns, used to test the Spark queries.

Each ``sql/<query>.sql`` file is a SELECT over the common table expressions in
``sql/rides_ctes.sql`` (parsing, zone edges, a brute-force ray cast over every
outline edge, the join and the cleaning rules), written independently of the
Spark operators. The raw tables are expected as views named ``trip_records``,
``fare_records`` and ``borough_zones``.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).with_name("sql")
COMMON = "rides_ctes"


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != COMMON)


def reference_sql(name: str) -> str:
    """The full statement for one query: the common expressions, then its SELECT."""
    ctes = (_DIR / f"{COMMON}.sql").read_text()
    ctes = "\n".join(line for line in ctes.splitlines() if not line.startswith("--"))
    return f"WITH {ctes.strip()}\n{(_DIR / f'{name}.sql').read_text()}"
