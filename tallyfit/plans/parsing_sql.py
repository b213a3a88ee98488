"""DuckDB SQL expressions for parsing numbers from strings."""


def decimal_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, yielding null if invalid."""
    whitespace = r"[ \t\n\v\f\r]*"
    pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    parsed = f"try_cast(regexp_extract({expr}, '^{whitespace}({pattern}){whitespace}$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({parsed}) THEN {parsed} END"


def integer_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 32-bit integer, yielding null if invalid."""
    return f"try_cast(regexp_extract({expr}, '^[+-]?[0-9]+$') AS INTEGER)"
