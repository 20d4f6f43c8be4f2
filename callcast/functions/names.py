"""SQL quoting for identifiers and string literals that come from data or user input."""


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
