"""Run Spark SQL against a store's tables by qualified name, such as `gold.stock_features`.

Temporary views stay in the session catalog for only one call, so a query sees the tables as of that
call, and multiple stores can be queried in the same session.
"""

import re
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from oddtape.errors import MissingTableError
from oddtape.sources.store import Store
from oddtape.tables import TABLES_BY_NAME

_QUOTED_OR_COMMENT_PATTERN = (
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|--[^\n]*|/\*.*?\*/"""
)
_LAYER_PATTERN = "|".join(sorted({name.partition(".")[0] for name in TABLES_BY_NAME}))
_TABLE_NAME_RE = re.compile(
    rf"{_QUOTED_OR_COMMENT_PATTERN}|(?<![\w.`])`?(?P<layer>{_LAYER_PATTERN})`?\s*\.\s*`?(?P<name>\w+)`?",
    re.IGNORECASE | re.DOTALL,
)


def query_tables(store: Store, sql: str) -> DataFrame:
    """Run a read-only query, raising `MissingTableError` if a referenced table does not exist.

    Each table becomes a common table expression (CTE) and `sql` is wrapped in parentheses, so any
    DDL or DML statement is a syntax error.
    """
    referenced_tables = (
        set(map(_get_table_name, _TABLE_NAME_RE.finditer(sql))) & TABLES_BY_NAME.keys()
    )
    aliases = _build_table_aliases(
        sorted(referenced_tables), _TABLE_NAME_RE.sub(" ", sql)
    )
    rewritten_sql = _TABLE_NAME_RE.sub(
        lambda match: aliases.get(_get_table_name(match), match[0]), sql
    )
    views = {name: f"table_{uuid4().hex}" for name in referenced_tables}
    ctes = ", ".join(
        f"{aliases[name]} AS (TABLE {view})" for name, view in views.items()
    )
    try:
        for name, view in views.items():
            store.read(TABLES_BY_NAME[name]).createTempView(view)
        with_clause = f"WITH {ctes} " if ctes else ""
        return store.spark.sql(
            f"{with_clause}(\n{rewritten_sql.rstrip().removesuffix(';')}\n)"
        )
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        missing_table = error.getMessageParameters()["relationName"]
        raise MissingTableError(f"no table {missing_table} is stored") from None
    finally:
        for view in views.values():
            store.spark.catalog.dropTempView(view)


def _get_table_name(match: re.Match) -> str:
    return f"{match['layer']}.{match['name']}".lower()


def _build_table_aliases(table_names: list[str], remaining_sql: str) -> dict[str, str]:
    """Alias each table to its short name so it can qualify columns; add a suffix on collision."""
    used_identifiers = set(re.findall(r"\w+\b(?!`?\s*\.)", remaining_sql.lower()))
    aliases = {}
    for name in table_names:
        short_name = name.partition(".")[2]
        aliases[name] = (
            f"{short_name}_{uuid4().hex}"
            if short_name in used_identifiers
            else short_name
        )
        used_identifiers.add(short_name)
    return aliases
