"""Identifier and literal quoting for SQL statements that cannot be parameterized."""


def quoted(name: str) -> str:
    """Quote a single identifier, treating dots as literal characters."""
    return "`" + name.replace("`", "``") + "`"


def identifier(name: str) -> str:
    """Quote each part of a column or table name, which may be database-qualified."""
    return ".".join(map(quoted, name.split(".")))


def quote_literal(value: object) -> str:
    """Format a value as an escaped SQL string literal, or NULL for None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
