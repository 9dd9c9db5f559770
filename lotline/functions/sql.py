"""Helpers for formatting Spark SQL identifiers and literals.

Every ``Column`` method is a round trip to the JVM. Operators that repeat one expression over dozens
of columns therefore build it as SQL, which is parsed in a single call, and use these helpers to
embed column names and fitted values safely.
"""

import re
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name so that it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build a string literal, hex-encoding text that SQL could misparse, such as quotes or ``${x}``."""
    if re.fullmatch(r"[\w ,.()-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double(value: float | None) -> str:
    """Build a full-precision double literal, or a typed null if ``value`` is ``None``."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(exprs)})"
