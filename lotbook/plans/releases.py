"""Incremental batch pipeline: merge new rows into three tables and release them atomically."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.cells import CASH_TAB
from lotbook.operators import (
    cleaning,
    edits,
    holdings_reports,
    performance,
    price_history,
    upserts,
)
from lotbook.operators.bars import get_daily_bars
from lotbook.operators.benchmark import get_valuation_bars
from lotbook.operators.cash import daily_balances
from lotbook.operators.keyed import spread
from lotbook.operators.tidy import normalize_cash, normalize_ledger, normalize_prices
from lotbook.plans.incremental import BALANCES_BY_QUARTER, BARS_BY_QUARTER
from lotbook.plans.inputs import InputTables
from lotbook.schemas import BALANCE_KEY, BAR_KEY, BAR_VALUES
from lotbook.session import run_concurrently
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources import files
from lotbook.sources.exports import read_tab
from lotbook.sources.layers import QUARANTINE, LayerStore
from lotbook.sources.scratch import materialize, get_output_folder, temporary_steps
from lotbook.sources.stored import StoredTable, partition_by_hash

# By default, the month before the valuation date is loaded in two runs; this day is the first run's cutoff.
MID_MONTH = 16

# A source's load progress: an arrival timestamp or row number, as a string; ``None`` before its first row.
Watermark = str | None


def _get_rows_since_watermark(
    df: DataFrame, watermark_col: str, loaded: Watermark, cutoff: datetime | None
) -> tuple[DataFrame, Watermark]:
    """Return the rows with ``watermark_col`` in ``[loaded, cutoff)``, and the next watermark.

    Without a cutoff, the next watermark is the highest value seen, since more rows may arrive with the
    same timestamp. Rows at the watermark are then read again, which is safe because merges are idempotent.
    """
    data_type = df.schema[watermark_col].dataType
    start = F.lit(loaded).cast(data_type)
    end = F.lit(cutoff and cutoff.isoformat()).cast(data_type)
    new_df = df.filter(
        (start.isNull() | (F.col(watermark_col) >= start))
        & (end.isNull() | (F.col(watermark_col) < end))
    )
    new_df = materialize(new_df)
    return (
        new_df,
        new_df.agg(F.greatest(F.max(watermark_col), start, end).cast("string")).first()[
            0
        ],
    )


class IncrementalBatch:
    """Incrementally updates the stored ledger, prices and cash tables in numbered runs.

    A run commits by writing its *release*: one row with each table's version and source watermark.
    Readers use the latest release, so they see a consistent snapshot of all three tables even if a later
    run is in progress or has failed. Merges are idempotent, so an interrupted run can simply be retried.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self._books = InputTables(spark, data_dir, settings)
        self._folder = get_output_folder(spark, settings, "incremental_batch")
        layouts = {
            "portfolio": (
                ["trade_id"],
                partition_by_hash(["trade_id"], settings.buckets),
            ),
            "prices": (BAR_KEY, BARS_BY_QUARTER),
            "cash": (BALANCE_KEY, BALANCES_BY_QUARTER),
        }
        self._tables = {
            name: StoredTable(
                spark,
                files.join_path(self._folder, name),
                keys,
                partitioning=partitioning,
            )
            for name, (keys, partitioning) in layouts.items()
        }

    def run(
        self, number: int, cutoff: datetime | None = None, with_cash: bool = True
    ) -> DataFrame:
        """Merge edits and bars received before ``cutoff``, plus new cash tab rows, and summarize all accounts.

        If the run has already been released, skip it and return its stored summaries.
        """
        layers = LayerStore(
            self._spark, files.join_path(self._folder, "runs", f"{number:06d}")
        )
        last_release = self._release()
        if last_release is None or last_release.run_number < number:
            watermarks = (
                last_release.loaded if last_release else dict.fromkeys(self._tables)
            )
            merges = [
                partial(self._merge_edits, watermarks["portfolio"], cutoff),
                partial(self._merge_bars, watermarks["prices"], cutoff, layers),
                partial(self._merge_cash, watermarks["cash"], with_cash, layers),
            ]
            with temporary_steps(self._spark):
                watermarks = dict(
                    zip(
                        self._tables, run_concurrently(self._spark, merges), strict=True
                    )
                )
                versions = {
                    name: table.version() for name, table in self._tables.items()
                }
                summaries = self._summaries(self._read(versions))
                layers.store(
                    "reports",
                    "account_summary",
                    summaries.select(F.lit(number).alias("run_number"), "*"),
                )
            self._write_release(number, versions=versions, loaded=watermarks)
        return layers.read("reports", "account_summary")

    def released_tables(self) -> dict[str, DataFrame]:
        """Return ``portfolio``, ``prices`` and ``cash`` as of the last completed run."""
        if (release := self._release()) is None:
            raise FileNotFoundError(f"no run has been released in {self._folder}")
        return self._read(release.versions.asDict())

    def _read(self, versions: dict[str, str]) -> dict[str, DataFrame]:
        tables = {
            name: table.read(versions[name]) for name, table in self._tables.items()
        }
        return tables | {"portfolio": edits.get_active_trades(tables["portfolio"])}

    def _release(self) -> Row | None:
        releases_dir = files.join_path(self._folder, "releases")
        folders = (
            files.join_path(releases_dir, name)
            for name in reversed(files.list_names(self._spark, releases_dir))
        )
        latest_folder = next(
            (folder for folder in folders if files.is_complete(self._spark, folder)),
            None,
        )
        return latest_folder and self._spark.read.parquet(latest_folder).first()

    def _write_release(
        self, number: int, **table_metadata: dict[str, str | None]
    ) -> None:
        columns = [
            F.struct(
                *[
                    F.lit(value).cast("string").alias(table)
                    for table, value in values.items()
                ]
            ).alias(name)
            for name, values in table_metadata.items()
        ]
        release = self._spark.range(1, numPartitions=1).select(
            F.lit(number).alias("run_number"), *columns
        )
        files.write_new(
            release,
            files.join_path(self._folder, "releases", f"{number:06d}-{uuid4().hex}"),
        )

    def _merge_edits(self, loaded: Watermark, cutoff: datetime | None) -> Watermark:
        ledger = self._tables["portfolio"]
        ledger.create_if_absent(
            edits.get_initial_versions(self._books.table("portfolio"))
        )
        new_edits, next_watermark = _get_rows_since_watermark(
            self._books.table("ledger_edits"), "received_at", loaded, cutoff
        )
        existing_versions = ledger.matching(new_edits.select("trade_id").distinct())
        ledger.merge(
            edits.get_latest_versions(
                existing_versions.unionByName(edits.edits_to_versions(new_edits))
            )
        )
        return next_watermark

    def _upsert(self, name: str, df: DataFrame) -> None:
        table = self._tables[name]
        existing_df = table.candidates(df.select(*table.keys))
        table.merge(upserts.detect_changes(df, existing_df, table.keys).drop("outcome"))

    def _merge_bars(
        self, loaded: Watermark, cutoff: datetime | None, layers: LayerStore
    ) -> Watermark:
        # A symbol's bars have similar values, so they compress much better when colocated.
        self._tables["prices"].create_if_absent(
            get_daily_bars(spread(self._books.prices, ["symbol"]), *BAR_VALUES)
        )
        feeds = self._books.table("price_feed"), self._books.table("index_feed")
        bars = price_history.union_feeds(*feeds, self._settings.benchmark)
        new_bars, next_watermark = _get_rows_since_watermark(
            bars, "fetched_at", loaded, cutoff
        )
        clean_df = layers.store_screened(
            "prices", cleaning.validate_bars(new_bars), cleaning.latest_deliveries
        )
        self._upsert("prices", clean_df)
        return next_watermark

    def _merge_cash(
        self, loaded: Watermark, with_cash: bool, layers: LayerStore
    ) -> Watermark:
        self._tables["cash"].create_if_absent(daily_balances(self._books.cash))
        if not with_cash:
            return loaded
        quarantine = partial(layers.store, QUARANTINE, "cash_records")
        raw_cash = read_tab(
            self._spark, self._data_dir, "raw_cash", self._settings, quarantine
        )
        new_cash, next_watermark = _get_rows_since_watermark(
            raw_cash, "sheet_row", loaded, None
        )
        clean_df = layers.store_screened(
            "cash", cleaning.validate_tab(new_cash, CASH_TAB)
        )
        self._upsert("cash", daily_balances(normalize_cash(clean_df), "sheet_row"))
        return next_watermark

    def _summaries(self, tables: dict[str, DataFrame]) -> DataFrame:
        # The stored tables have one row per key, so the load-order tiebreaker IDs can be constant.
        prices = normalize_prices(tables["prices"].withColumn("prices_id", F.lit(0)))
        cash = tables["cash"].withColumn("cash_id", F.lit(0))
        settings = self._settings
        ledger = normalize_ledger(tables["portfolio"])
        prices = materialize(get_valuation_bars(prices, settings.benchmark))
        holdings = performance.get_reported_holdings(
            ledger, prices, settings.benchmark, settings.valuation_date
        )
        return holdings_reports.account_summary(holdings, cash)


def incremental_batch(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Run once per cutoff, then once for the remaining rows and the cash tab; return each run's account summaries."""
    if cutoffs is None:
        cutoffs = [
            datetime(
                settings.last_closed_day.year, settings.last_closed_day.month, MID_MONTH
            )
        ]
    batch = IncrementalBatch(spark, data_dir, settings)
    summaries = [
        batch.run(number, cutoff, with_cash=cutoff is None)
        for number, cutoff in enumerate([*cutoffs, None], 1)
    ]
    return reduce(DataFrame.unionByName, summaries)
