"""Cast raw cells and price bars to their target types, and reject rows that cannot be loaded.

A *validated* DataFrame has the typed columns plus ``rejected``, which is null for valid rows and
otherwise holds the original row as a struct.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.functions.cells import ISO_DATE, TabLayout
from lotbook.functions.numbers import finite_or_null
from lotbook.functions.text import canonicalize, trim_to_null
from lotbook.operators.keyed import last_per_key, all_not_null
from lotbook.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS, STORED_DECIMAL


def _cast_and_validate(
    raw_df: DataFrame,
    source_columns: dict[str, Column],
    typed_columns: dict[str, Column],
) -> DataFrame:
    """Apply ``typed_columns`` and reject rows where a non-null value in ``source_columns`` becomes null."""
    not_null_flags = F.struct(
        *[value.isNotNull().alias(name) for name, value in source_columns.items()]
    )
    typed_df = raw_df.withColumns(
        {
            **typed_columns,
            "_given": not_null_flags,
            "rejected": F.struct(*raw_df.columns),
        }
    )
    cast_failed = reduce(
        or_, [F.col("_given")[name] & F.col(name).isNull() for name in typed_columns]
    )
    return typed_df.withColumn("rejected", F.when(cast_failed, F.col("rejected"))).drop(
        "_given"
    )


def validate_tab(raw_df: DataFrame, layout: TabLayout) -> DataFrame:
    """Parse a tab's cells, rejecting a row if any non-blank cell fails to parse."""
    trimmed_cells = {name: trim_to_null(name) for name in layout}
    return _cast_and_validate(
        raw_df,
        trimmed_cells,
        {name: layout[name].parse(text) for name, text in trimmed_cells.items()},
    )


def validate_bars(raw_bars: DataFrame) -> DataFrame:
    """Cast prices to decimals. NaN and infinity become null; a bar is rejected if a price overflows."""
    prices = {name: finite_or_null(F.col(name)) for name in PRICE_COLUMNS}
    return _cast_and_validate(
        raw_bars,
        prices,
        {name: price.try_cast(STORED_DECIMAL) for name, price in prices.items()},
    )


def validate_vendor_records(records: DataFrame) -> DataFrame:
    """Parse text records from vendor files using the same price rules as ``validate_bars``.

    A record is also rejected if it lacks a symbol or a date, or has extra or unparseable fields.
    Timestamps are truncated to the date as written, without time zone conversion.
    """
    prices = {name: F.col(name).try_cast("double") for name in PRICE_COLUMNS}
    source_columns = {
        **dict.fromkeys([*BAR_KEY, "has_surplus"], F.lit(True)),
        **{
            name: F.when(
                price.isNull() | finite_or_null(price).isNotNull(), trim_to_null(name)
            )
            for name, price in prices.items()
        },
        "volume": trim_to_null("volume"),
    }
    typed_columns = {
        "symbol": canonicalize("symbol"),
        "bar_date": ISO_DATE.parse(
            F.regexp_replace(trim_to_null("bar_date"), "[ T].*", "")
        ),
        "has_surplus": F.nullif(F.col("has_surplus"), F.lit(True)),
        **{
            name: finite_or_null(price).try_cast(STORED_DECIMAL)
            for name, price in prices.items()
        },
        "volume": F.col("volume").try_cast("decimal(19,0)").try_cast("long"),
    }
    return _cast_and_validate(records, source_columns, typed_columns)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation."""
    return validated_df.filter(F.col("rejected").isNull()).drop("rejected")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their original values."""
    return validated_df.filter(all_not_null("rejected")).select("rejected.*")


def latest_deliveries(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by symbol and day, preferring the latest fetch, then the latest delivery, then the index feed."""
    latest = last_per_key(
        bars, BAR_KEY, ["fetched_at", "delivery_id", "from_index_feed"]
    )
    return latest.select(*BAR_KEY, *BAR_VALUES)


def latest_records(bars: DataFrame) -> DataFrame:
    """Return the latest vendor bar per symbol and day, with its directory's ``fetch_day`` and a ``versions`` count."""
    fetch_day = F.regexp_extract("file", r"(\d{4}-\d\d-\d\d)/[^/]*$", 1).try_cast(
        "date"
    )
    latest = F.max_by(
        F.struct(*BAR_VALUES, "fetch_day"), F.struct("fetch_day", "record_number")
    )
    grouped_bars = bars.withColumn("fetch_day", fetch_day).groupBy(*BAR_KEY)
    return grouped_bars.agg(
        latest.alias("last"), F.count("*").alias("versions")
    ).select(*BAR_KEY, "last.*", "versions")


def get_invalid_cells(raw_df: DataFrame, layout: TabLayout) -> DataFrame:
    """Return one row per invalid cell, with the rejection reason."""
    cell_results = []
    for name, cell_type in layout.items():
        text = trim_to_null(name)
        reason = F.when(
            text.isNotNull() & cell_type.parse(text).isNull(), cell_type.fault(text)
        )
        cell_results.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("cell"),
                reason.alias("reason"),
            )
        )
    return raw_df.select("sheet_row", F.inline(F.array(*cell_results))).filter(
        all_not_null("reason")
    )
