"""Identifier cleaning for target databases.

Column and table names derived from search labels must be legal in the
target database: dots become underscores, a leading non-letter gets an
``a`` prefix, only letters, digits and underscores remain, and a reserved
word gets ``_c`` appended.  The reserved list below is a short built-in set
of SQL key words; callers can pass their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL key words treated as reserved in generated names (lower case).
RESERVED_WORDS = (
    "all", "alter", "and", "any", "array", "as", "asc", "avg", "between", "both", "by", "case", "cast",
    "check", "collate", "column", "constraint", "count", "create", "cross", "current_date",
    "current_time", "current_timestamp", "current_user", "date", "default", "delete", "desc",
    "distinct", "do", "drop", "else", "end", "except", "false", "fetch", "for", "foreign", "from",
    "full", "grant", "group", "having", "in", "index", "inner", "insert", "intersect", "interval",
    "into", "is", "join", "key", "leading", "left", "like", "limit", "max", "min", "natural", "not",
    "null", "offset", "on", "only", "or", "order", "outer", "primary", "references", "right", "select",
    "session_user", "some", "sum", "table", "then", "time", "timestamp", "to", "trailing", "true",
    "union", "unique", "update", "user", "using", "values", "when", "where", "window", "with",
)

# Identifier length limits per target dialect.
NAME_LIMITS = {"oracle": 30, "mysql": 30, "postgresql": 30, "sqlserver": 128}


def clean_identifier(name: Column, reserved: tuple[str, ...] = RESERVED_WORDS) -> Column:
    """Legal identifier text: ``.`` to ``_``, ``a`` before a leading non-letter, keep
    Unicode letters, digits and ``_``, and ``_c`` after a reserved word."""
    s = F.regexp_replace(name, r"\.", "_")
    s = F.when(F.substring(s, 1, 1).rlike(r"^\p{L}$"), s).otherwise(F.concat(F.lit("a"), s))
    s = F.regexp_replace(s, r"[^\p{L}\p{Nd}_]", "")
    return F.when(F.lower(s).isin(*reserved), F.concat(s, F.lit("_c"))).otherwise(s)


def postgresql_table_name(name: Column, limit: int = NAME_LIMITS["postgresql"]) -> Column:
    """Derived table name: cleaned, cut to the limit, lower-cased."""
    return F.lower(F.substring(clean_identifier(name), 1, limit))


def csv_table_name(name: Column) -> Column:
    """Folder name for CSV output: runs of ``.``, ``/``, blanks or ``_`` become one ``_``."""
    return F.regexp_replace(name, r"[./\s_]+", "_")


def unique_names(cleaned: list[str], taken: list[str], limit: int) -> list[str]:
    """Cut and lower-case cleaned column names, and make them unique and legal within ``limit``.

    A name clashing with an earlier one (or with ``taken``), or one that the
    cut turns into a reserved word, gets ``_2``, ``_3`` and upward.  Runs on the driver over a search's field list, which
    is schema metadata, not data.
    """
    seen = {t.lower() for t in taken}
    out = []
    for name in cleaned:
        candidate, k = name[:limit].lower(), 2
        while candidate in seen or candidate in RESERVED_WORDS:
            candidate, k = f"{name[:limit - len(str(k)) - 1]}_{k}".lower(), k + 1
        seen.add(candidate)
        out.append(candidate)
    return out
