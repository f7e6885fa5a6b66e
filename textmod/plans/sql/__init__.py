"""DuckDB SQL that states what a job returns, one file per result, used to check the jobs.

Each ``<name>.sql`` file reads the stored tables as views named after them.
Shared fragments live in ``<part>.sqlpart`` files and are pulled in with
``{{part}}``; ``{{stop_words}}`` becomes the English stop-word list of
``english_stop_words.txt`` (Spark's default list, in its own order) as a SQL
list literal.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def stop_words() -> list[str]:
    return [w for w in (_HERE / "english_stop_words.txt").read_text(encoding="utf-8").split("\n") if w]


def _expand(sql: str) -> str:
    def part(m: re.Match) -> str:
        name = m.group(1)
        if name == "stop_words":
            return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words()) + "]"
        return _expand((_HERE / f"{name}.sqlpart").read_text(encoding="utf-8"))

    return re.sub(r"\{\{(\w+)\}\}", part, sql)


def oracle_query(name: str) -> str:
    return _expand((_HERE / f"{name}.sql").read_text(encoding="utf-8"))


def oracle_queries() -> dict[str, str]:
    return {p.stem: oracle_query(p.stem) for p in sorted(_HERE.glob("*.sql"))}
