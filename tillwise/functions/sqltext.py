"""Identifier quoting and literal formatting for generated SQL.

Expressions with hundreds of terms are built as SQL strings, which reach the JVM in one call.
Building them from ``Column`` objects takes one call per term, which is often slower than the query itself.
"""

_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column name so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Quote a string literal, escaping ``$`` to prevent Spark's ``${...}`` variable substitution."""
    return "'" + value.translate(_ESCAPES) + "'"


def double(value: float) -> str:
    """Format a finite number as a DOUBLE literal that round-trips exactly."""
    return f"({float(value)!r}D)"
