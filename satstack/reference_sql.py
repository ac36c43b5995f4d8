"""DuckDB SQL stating what some jobs return, over views named like the tables.

Each ``<job>.sql`` file in ``plans/sql`` is the reference for the job of the
same name; files starting with ``_`` are shared CTE fragments, spliced in by
``{name}`` placeholders.  Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--"))


def reference_sql() -> dict[str, str]:
    fragments = {p.stem[1:]: _fragment(p.stem[1:]) for p in SQL_DIR.glob("_*.sql")}
    out = {}
    for p in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = p.read_text()
        for name, frag in fragments.items():
            text = text.replace("{" + name + "}", frag)
        out[p.stem] = text
    return out
