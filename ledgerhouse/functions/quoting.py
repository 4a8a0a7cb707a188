"""Quoting and escaping for SQL identifiers and string literals."""

from collections.abc import Iterable


def quoted_name(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_string_literal(text: str) -> str:
    """Quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def format_column_list(names: Iterable[str]) -> str:
    """Format `names` as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted_name, names))
