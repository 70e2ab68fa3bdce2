"""Reference SQL kept beside the jobs as an independent statement of what they return.

Each ``.sql`` file next to a module states one result in plain SQL over the raw tables (or
over a ``clean`` relation of clean sales lines); tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_text(relative: str) -> str:
    return (_ROOT / relative).read_text(encoding="utf-8")


def over_clean_lines(relative: str) -> str:
    """A statement over ``clean`` with the clean-lines query bound to that name."""
    clean = sql_text("sources/clean_till_feed.sql")
    body = sql_text(relative)
    return f"WITH clean AS ({clean}) SELECT * FROM ({body})"
