"""Reference SQL for the exact queries, used to validate their results with DuckDB.

Each query's SQL is in ``sql/<function name>.sql`` next to its module. The files are written for
clarity, not speed, and share no logic with the Spark plans. A file includes another as a subquery
with ``{{ name }}``, or ``{{ name: day = DATE '2020-08-28' }}`` to set that file's ``$day``. A line
such as ``-- $day = DATE '9999-12-31'`` declares a default. Unless overridden, the as-of date is
2020-08-28 and catch-up runs start from 2020-03-31.
"""

import inspect
import re
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path
from string import Template

from quartermark.sources.schemas import FEEDS, Feed

_INCLUDE_PATTERN = re.compile(r"\{\{\s*(\w+)\s*(?::(.*?))?\}\}", re.DOTALL)
_DEFAULT_ARG_PATTERN = re.compile(r"^-- \$(\w+) = (.+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^ *--.*\n", re.MULTILINE)


def duckdb_sql(query: Callable) -> str | None:
    """Return the query's reference SQL over views of the raw feeds, or None if it has none."""
    query = query.func if isinstance(query, partial) else query
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not path.exists():
        return None
    body = _render_template(path, {})
    used_feeds = [
        feed for name, feed in FEEDS.items() if re.search(rf"\bvalid_{name}\b", body)
    ]
    if not used_feeds:
        return body
    ctes = ",\n".join(map(_valid_rows, used_feeds))
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _render_template(path: Path, params: Mapping[str, str]) -> str:
    text = path.read_text()
    sql = Template(_COMMENT_PATTERN.sub("", text)).substitute(
        dict(_DEFAULT_ARG_PATTERN.findall(text)), **params
    )

    def render_include(match: re.Match) -> str:
        (include_path,) = Path(__file__).parent.glob(f"*/sql/{match[1]}.sql")
        pairs = (item.split("=", 1) for item in match[2].split(";")) if match[2] else ()
        return f"(\n{_render_template(include_path, {name.strip(): value.strip() for name, value in pairs})})"

    return _INCLUDE_PATTERN.sub(render_include, sql)


def _valid_rows(feed: Feed) -> str:
    """Build the ``valid_<feed>`` CTE, which parses dates and drops rows where any is invalid."""
    date_exprs = ", ".join(
        f"CASE WHEN regexp_full_match({name}, '[0-9]{{8}}') AND {name} >= '00010101' "
        f"THEN try_strptime({name}, '%Y%m%d')::DATE END AS {name}"
        for name in feed.date_columns
    )
    predicate = " AND ".join(f"{name} IS NOT NULL" for name in feed.date_columns)
    return (
        f"valid_{feed.name} AS MATERIALIZED "
        f"(SELECT * FROM (SELECT * REPLACE ({date_exprs}) FROM {feed.name}) WHERE {predicate})"
    )
