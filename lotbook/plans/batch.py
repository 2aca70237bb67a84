"""The daily batch pipeline and its individual stages: extract, clean, load, publish."""

import logging
from dataclasses import replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.functions.cells import CASH_TAB, TRADE_TAB
from lotbook.operators import cleaning
from lotbook.operators import price_history as history
from lotbook.operators.running import numbered
from lotbook.plans.views import ALL_ACCOUNTS_VIEW, METRICS_VIEW, publish_view
from lotbook.schemas import BAR_KEY, SCHEMAS, WAREHOUSE_TABLES
from lotbook.session import run_concurrently
from lotbook.settings import DEFAULTS, Settings
from lotbook.sources.catalog import Database
from lotbook.sources.exports import (
    ROW_NUMBER,
    ExtraCellsHandler,
    read_csv_tab,
    read_tab,
)
from lotbook.sources.files import join_path, exists
from lotbook.sources.layers import CLEAN, QUARANTINE, RAW, LayerStore
from lotbook.sources.records import read_records
from lotbook.sources.scratch import get_output_folder, temporary_steps
from lotbook.sources.tables import read_table
from lotbook.sources.warehouse import write_load, get_latest_load

log = logging.getLogger(__name__)

STAGES = ("extract", "clean", "load", "publish")

# Directory of vendor price files, with one subdirectory per fetch date. Used instead of the feeds if present.
VENDOR_FILES = "price_files"
# Maps spreadsheet headers to column names where the two differ.
SHEET_HEADERS = (("date", "cash_date"),)

# Sort columns used to assign each table's sequential IDs.
LOAD_ORDER = {"portfolio": ["sheet_row"], "cash": ["sheet_row"], "prices": BAR_KEY}


class DailyBatch:
    """Builds the three warehouse tables and the performance views from the tabs and feeds in ``data_dir``.

    Each stage reads only the previous stage's output and fully overwrites its own. Rerunning
    the batch, from the start or from the failed stage, neither drops nor duplicates rows.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._settings = settings
        self.layers = LayerStore(spark, get_output_folder(spark, settings, "batch"))
        self.warehouse_dir = settings.warehouse_dir or join_path(
            self.layers.root, "warehouse"
        )

    @cached_property
    def database(self) -> Database:
        """The catalog database that exposes the tables and views to reporting tools."""
        return Database.of_warehouse(
            self._spark, self._settings.database, self.warehouse_dir
        )

    def run(self, first: str = STAGES[0], last: str = STAGES[-1]) -> None:
        """Run the stages from ``first`` through ``last``. Any exception propagates and aborts the run."""
        stages = dict(
            zip(
                STAGES, (self.extract, self.clean, self.load, self.publish), strict=True
            )
        )
        for name in STAGES[STAGES.index(first) : STAGES.index(last) + 1]:
            log.info("stage %s starts in %s", name, self.layers.root)
            with temporary_steps(self._spark):
                stages[name]()

    def extract(self) -> None:
        """Write both tabs and the price bars required by the trades to the raw layer."""

        def extract_trades_and_prices() -> None:
            self.extract_prices(self.extract_tab("portfolio"))

        run_concurrently(
            self._spark, [extract_trades_and_prices, partial(self.extract_tab, "cash")]
        )

    def clean(self) -> None:
        """Validate and cast the three raw datasets into the clean layer, quarantining invalid rows."""

        def clean_raw_dataset(dataset: str) -> None:
            self.clean_dataset(dataset, self.layers.read(RAW, dataset))

        run_concurrently(
            self._spark,
            [partial(clean_raw_dataset, dataset) for dataset in WAREHOUSE_TABLES],
        )

    def load(self) -> None:
        """Fully reload the three warehouse tables from the clean layer, assigning sequential IDs from 1."""

        def read_with_ids(table: str) -> DataFrame:
            return numbered(
                self.layers.read(CLEAN, table),
                LOAD_ORDER[table],
                SCHEMAS[table].names[0],
            )

        self.database.attach_load(
            write_load(self._spark, self.warehouse_dir, read_with_ids)
        )

    def publish(self) -> None:
        """Point the tables at the latest complete load and create the single-account and all-accounts views."""
        self.database.attach_load(get_latest_load(self._spark, self.warehouse_dir))
        for view in (METRICS_VIEW, ALL_ACCOUNTS_VIEW):
            publish_view(self.database, view, self._settings)

    def quarantine_records(self, dataset: str) -> ExtraCellsHandler:
        """Return a handler that quarantines a tab's CSV records that have more cells than the header."""
        return partial(self.layers.store, QUARANTINE, f"{dataset}_records")

    def read_tab(self, dataset: str) -> DataFrame:
        """Read the ``portfolio`` or ``cash`` tab as exported, excluding quarantined records."""
        return read_tab(
            self._spark,
            self._data_dir,
            f"raw_{dataset}",
            self._settings,
            self.quarantine_records(dataset),
        )

    def extract_tab(self, dataset: str) -> DataFrame:
        """Write a tab to the raw layer with its cell values unchanged."""
        return self.layers.store(RAW, dataset, self.read_tab(dataset))

    def extract_vendor_files(self) -> DataFrame:
        """Write all vendor file records to the raw layer with their source metadata."""
        headers = [*history.VENDOR_HEADERS.values(), "symbol"]
        records = read_records(
            self._spark, join_path(self._data_dir, VENDOR_FILES), headers
        )
        return self.layers.store(
            RAW,
            "prices",
            records.withColumn("cells", F.when(records.has_surplus, records.cells)),
        )

    def extract_prices(self, raw_trades: DataFrame) -> DataFrame:
        """Extract prices to the raw layer from the vendor files if present, otherwise from the feeds."""
        has_vendor_files = exists(self._spark, join_path(self._data_dir, VENDOR_FILES))
        return (
            self.extract_vendor_files()
            if has_vendor_files
            else self.extract_feeds(raw_trades)
        )

    def extract_feeds(self, raw_trades: DataFrame) -> DataFrame:
        """Write the bars for traded symbols and the benchmark to the raw layer, using vendor column names."""
        settings = self._settings
        price_feed = read_table(self._spark, self._data_dir, "price_feed")
        index_feed = read_table(self._spark, self._data_dir, "index_feed")
        bars = history.union_feeds(
            history.get_traded_symbol_history(
                price_feed, history.get_first_purchases(raw_trades), settings.feed_end
            ),
            history.get_benchmark_history(
                index_feed, settings.benchmark_start, settings.feed_end
            ),
            settings.benchmark,
        )
        return self.layers.store(RAW, "prices", history.to_vendor_headers(bars))

    def clean_dataset(self, dataset: str, raw_df: DataFrame) -> DataFrame:
        """Write a raw dataset's valid rows to the clean layer and quarantine the rest."""
        if dataset == "prices":
            bars = history.from_vendor_headers(raw_df)
            if "file" in bars.columns:
                validated = cleaning.validate_vendor_records(bars)
                deduplicate = cleaning.latest_records
            else:
                validated = cleaning.validate_bars(bars)
                deduplicate = cleaning.latest_deliveries
            return self.layers.store_screened(dataset, validated, deduplicate)
        layout = {"portfolio": TRADE_TAB, "cash": CASH_TAB}[dataset]
        return self.layers.store_screened(
            dataset, cleaning.validate_tab(raw_df, layout)
        )


def daily_batch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all batch stages and return the performance view over the refreshed tables."""
    batch = DailyBatch(spark, data_dir, settings)
    batch.run()
    return batch.database.read(METRICS_VIEW)


def extract_trade_tab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the exported trades tab to the raw layer unchanged."""
    return DailyBatch(spark, data_dir, settings).extract_tab("portfolio")


def extract_cash_tab(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the exported cash tab to the raw layer unchanged."""
    return DailyBatch(spark, data_dir, settings).extract_tab("cash")


def import_tab_exports(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest both tabs' CSV exports, which have spreadsheet headers and no row numbers, into the raw layer.

    Returns every record. Those marked ``accepted`` include their values; those quarantined for extra cells do not.
    """
    settings = replace(
        settings, number_rows=True, headers=settings.headers or SHEET_HEADERS
    )
    batch = DailyBatch(spark, data_dir, settings)

    def import_tab(dataset: str) -> DataFrame:
        raw_df = read_csv_tab(
            spark,
            data_dir,
            f"raw_{dataset}",
            settings,
            batch.quarantine_records(dataset),
        )
        accepted = batch.layers.store(RAW, dataset, raw_df).withColumnRenamed(
            ROW_NUMBER, "record_number"
        )
        rejected = batch.layers.read(QUARANTINE, f"{dataset}_records")
        report = rejected.select(
            "record_number",
            F.size("cells").alias("cell_count"),
            F.lit(False).alias("accepted"),
        )
        report = report.unionByName(
            accepted.withColumn("accepted", F.lit(True)), allowMissingColumns=True
        )
        return report.select(F.lit(f"raw_{dataset}").alias("tab"), "*")

    trades, cash = run_concurrently(
        spark, [partial(import_tab, dataset) for dataset in ("portfolio", "cash")]
    )
    return trades.unionByName(cash, allowMissingColumns=True)


def import_vendor_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest an archive of vendor CSV files into the clean layer, keeping the latest version of each bar."""
    batch = DailyBatch(spark, data_dir, settings)
    return batch.clean_dataset("prices", batch.extract_vendor_files())


def first_purchase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each symbol's first purchase date in the trades tab, also as a string for price requests."""
    start_dates = history.get_first_purchases(
        read_tab(spark, data_dir, "raw_portfolio", settings)
    )
    return start_dates.withColumn(
        "start_text", F.col("first_purchase_date").cast("string")
    )


def price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the feed bars required by the trades tab, without adding the benchmark or storing them."""
    start_dates = history.get_first_purchases(
        read_tab(spark, data_dir, "raw_portfolio", settings)
    )
    bars = history.get_traded_symbol_history(
        read_table(spark, data_dir, "price_feed"), start_dates, settings.feed_end
    )
    return history.nullify_non_finite_prices(bars)


def extract_price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write every delivered bar version for the traded symbols and the benchmark to the raw layer."""
    batch = DailyBatch(spark, data_dir, settings)
    raw_df = batch.extract_feeds(batch.read_tab("portfolio"))
    return history.from_vendor_headers(raw_df).select(*SCHEMAS["price_feed"].names)


def clean_trades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and cast the trades tab into the clean layer, quarantining rows with invalid cells."""
    batch = DailyBatch(spark, data_dir, settings)
    return batch.clean_dataset("portfolio", batch.read_tab("portfolio"))


def clean_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate and cast the cash tab into the clean layer. Dates must be in ISO format."""
    batch = DailyBatch(spark, data_dir, settings)
    return batch.clean_dataset("cash", batch.read_tab("cash"))


def clean_prices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the extracted prices to one typed bar per symbol and date in the clean layer."""
    batch = DailyBatch(spark, data_dir, settings)
    return batch.clean_dataset(
        "prices", batch.extract_prices(batch.read_tab("portfolio"))
    )


def load_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the batch through the load stage and list every row of the three refreshed tables."""
    batch = DailyBatch(spark, data_dir, settings)
    batch.run(last="load")
    select_exprs = {
        "portfolio": [
            "trade_id AS id",
            "account",
            "symbol",
            "purchase_date AS row_date",
            "shares AS amount",
        ],
        "cash": [
            "cash_id AS id",
            "account",
            "cash_date AS row_date",
            "cash_amount AS amount",
        ],
        "prices": [
            "prices_id AS id",
            "symbol",
            "bar_date AS row_date",
            "adj_close AS amount",
        ],
    }
    table_dfs = [
        batch.database.read(table).selectExpr(f"'{table}' AS table_name", *columns)
        for table, columns in select_exprs.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs)


def publish_live_views(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Migrate existing tables to a warehouse with live views and return view snapshots before and after a batch.

    The warehouse is seeded from the three tables in ``data_dir``. The views use the query date and are published once.
    """
    batch = DailyBatch(spark, data_dir, replace(settings, live_views=True))

    def snapshot_views(stage: str) -> DataFrame:
        one_account, all_accounts = (
            batch.database.read(view).select(
                F.lit(name).alias("view_name"), F.current_date().alias("read_on"), "*"
            )
            for name, view in (
                ("one_account", METRICS_VIEW),
                ("all_accounts", ALL_ACCOUNTS_VIEW),
            )
        )
        return batch.layers.store(
            "readings",
            stage,
            one_account.union(all_accounts).select(F.lit(stage).alias("stage"), "*"),
        )

    write_load(spark, batch.warehouse_dir, partial(read_table, spark, data_dir))
    batch.publish()
    before = snapshot_views("before")
    batch.run(last="load")
    return before.union(snapshot_views("after"))
