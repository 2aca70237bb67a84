"""Text normalization for comparisons: ignore case and surrounding spaces, and treat blanks as null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def canonicalize(text: Column | str) -> Column:
    """Trim and uppercase an account name or symbol for comparison. Blank text becomes null."""
    # Written so that Spark can evaluate null checks on the result without the case conversion.
    return F.when(F.trim(text) != "", F.upper(F.trim(F.coalesce(text, F.lit("")))))


def canonical_literal(name: str) -> Column:
    """Canonicalize an account name or symbol passed as a Python string."""
    return canonicalize(F.lit(name))


def canonicalize_sql(text: str) -> str:
    """Build the SQL equivalent of ``canonicalize`` for the given expression."""
    return f"upper(nullif(trim({text}), ''))"


def matches_name_sql(column: str, name: str) -> str:
    """Build a SQL predicate that matches a raw text column to ``name`` after canonicalizing both.

    That comparison cannot be pushed down to Parquet, so a first-character filter is added for row group
    pruning. It accepts a space, the name's initial in either case, or any non-ASCII character, since
    one of those might uppercase to the initial.
    """
    initial = name.strip(" ").upper()[:1]
    prefix_filters = [
        f"startswith({column}, {sql_string(prefix)})"
        for prefix in sorted({" ", initial, initial.lower()})
    ]
    pushdown_filter = " OR ".join([*prefix_filters, f"{column} > '~'"])
    return f"(({pushdown_filter}) AND {canonicalize_sql(column)} = {canonicalize_sql(sql_string(name))})"


def is_blank_sql(column: str) -> str:
    """Build a SQL predicate for null, empty or all-space text. Its first clause enables Parquet row group pruning."""
    return (
        f"(({column} IS NULL OR {column} < '!') AND {canonicalize_sql(column)} IS NULL)"
    )


def sql_string(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that do not support parameter markers.

    Dollar signs are also escaped, because Spark substitutes ``${...}`` even inside quotes.
    """
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_identifier(*parts: str) -> str:
    """Build a quoted Spark SQL identifier from its parts, such as a database and a table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
