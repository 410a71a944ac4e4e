"""DuckDB SQL stating what some jobs return, over the raw catalog tables
registered as views under their keys. Each file is named after the job it
describes; tests compare the job's rows with the SQL's."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def result_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
