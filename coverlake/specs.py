"""Reference queries, in DuckDB SQL, that specify the expected output of the jobs.

Each query is in the ``sql`` folder next to its job and reads the input tables by name. They favor
clarity over scalability, and the tests validate the jobs against them. ``$name`` in a query
is a placeholder for the shared definitions in ``plans/sql/terms/name.sql``.
"""

import re
from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent
_TERMS_DIR = _PACKAGE_DIR / "plans" / "sql" / "terms"

# Single-column SQL macros. "@" is the placeholder for the argument.
_MACROS = {
    "read_integer": r"try_cast(regexp_extract(@, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS INT)",
    "read_number": (
        r"list_filter([try_cast(regexp_extract(@, "
        r"'^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)], "
        r"lambda number: abs(number) < 1e15)[1]"
    ),
    "read_date": (
        r"CASE WHEN regexp_matches(@, '(?s)^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*$') "
        r"AND NOT regexp_matches(@, '^\s*0000') THEN try_cast(array_to_string(string_split("
        r"regexp_extract(@, '[0-9-]+') || '-1-1', '-')[1:3], '-') AS DATE) END"
    ),
    "as_decimal": "CAST(CAST(@ AS VARCHAR) AS DECIMAL(38, 10))",
    "to_cents": "round(CAST(CAST(@ AS VARCHAR) AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_MACROS)})\(([^()]+)\)")


def expand_sql(query: str) -> str:
    """Expand the shared definitions and macros in a query."""
    definitions = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _TERMS_DIR.glob("*.sql")
    }
    rendered_sql = Template(query).substitute(definitions)
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _MACROS[match[1]].replace("@", match[2]), rendered_sql
    )


def all_specs() -> dict[str, str]:
    """Return all expanded reference queries, keyed by job name."""
    paths = sorted(
        [
            *_PACKAGE_DIR.glob("plans/sql/*.sql"),
            *_PACKAGE_DIR.glob("streaming/sql/*.sql"),
        ]
    )
    return {path.stem: expand_sql(path.read_text(encoding="utf-8")) for path in paths}
