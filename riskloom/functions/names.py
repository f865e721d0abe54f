"""Helpers for building safe column names and SQL literals from data values."""

import re
from collections.abc import Iterable, Mapping
from urllib.parse import quote_plus, unquote_plus

Expressions = dict[str, str]
"""Mapping of output column name to SQL expression."""

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ ,.:/()-]*")
_ESCAPE_OR_CAPITAL = re.compile(r"(%[0-9A-F]{2})|[A-Z]")


def column_name(feature: str) -> str:
    """Encode a feature name as a column name that is unique under case-insensitive matching.

    Feature names include category levels, which may contain any character or differ only in case,
    but Spark and Parquet resolve columns case-insensitively. The name is URL-encoded and uppercase
    letters are prefixed with a caret: `type_Term loan` becomes `type_^Term+loan`. Lowercase
    identifiers are unchanged.
    """
    encoded = quote_plus(feature).replace(".", "%2E")
    return (
        _ESCAPE_OR_CAPITAL.sub(lambda match: match[1] or f"^{match[0]}", encoded) or "^"
    )


def feature_name(column: str) -> str:
    """Decode the output of `column_name` back to the original feature name."""
    return unquote_plus(column.replace("^", ""))


def quoted(column: str) -> str:
    """Backtick-quote a column name for use in SQL."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Format a value as a SQL literal without loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str) and _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    if isinstance(value, str):
        # Hex-encode so the SQL parser doesn't interpret quotes, backslashes or ${variables}.
        return f"string(X'{value.encode().hex()}')"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def case_when(
    selector: str, choices: Mapping[str | int, str], default: str = "NULL"
) -> str:
    """Build a CASE expression that looks up `selector` in `choices`, falling back to `default`."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {result}" for key, result in choices.items()
    )
    return f"CASE {selector} {branches} ELSE {default} END" if choices else default


def aliased(expressions: Mapping[str, str]) -> list[str]:
    """Convert named expressions to `selectExpr` arguments."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]


def prefixed(prefix: str, expressions: Mapping[str, str]) -> Expressions:
    """Prepend `prefix` to every output column name."""
    return {prefix + name: expression for name, expression in expressions.items()}
