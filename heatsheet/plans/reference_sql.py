"""DuckDB reference SQL for the season reports, used to test the Spark plans.

``cleaned_tables.sql`` states the cleaned tables as common table expressions over
the raw tables; each ``<report>.sql`` is one report's query. :func:`season_sql` joins
the two into one statement. A report over the published views (see
:func:`reads_views`) also needs those registered under their names.
"""

from __future__ import annotations

import re
from pathlib import Path

from heatsheet.functions.text import unicode_digit_map

SQL_DIR = Path(__file__).parent / "sql"
VIEWS = ("race_results", "competitor_dim", "season_points", "weekly_trends", "coach_scorecard", "nomination_audit")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "cleaned_tables")


def cleaned_tables_sql() -> str:
    nd, ascii_ = unicode_digit_map()
    text = (SQL_DIR / "cleaned_tables.sql").read_text()
    return text.replace("'{nd_digits}'", f"'{nd}'").replace("'{ascii_digits}'", f"'{ascii_}'")


def _body(name: str) -> str:
    """A report's query; ``/*include other*/`` pulls in another report's query."""
    return _expand((SQL_DIR / f"{name}.sql").read_text())


def _expand(text: str) -> str:
    while "/*include " in text:
        start = text.index("/*include ")
        end = text.index("*/", start)
        text = text[:start] + _body(text[start + len("/*include ") : end].strip()) + text[end + 2 :]
    return text


def reads_views(name: str) -> bool:
    """Whether a report's query reads one of the published views."""
    return re.search(rf"\b({'|'.join(VIEWS)})\b", re.sub("--.*", "", _body(name))) is not None


def season_sql(name: str) -> str:
    """One complete DuckDB statement computing report ``name`` from the raw season tables."""
    return season_sql_text((SQL_DIR / f"{name}.sql").read_text())


def season_sql_text(body: str) -> str:
    """A query over the cleaned tables and views (``/*include report*/`` allowed) as one complete statement."""
    return f"WITH {cleaned_tables_sql()}\nSELECT * FROM (\n{_expand(body)}\n) AS report"
