"""Job input tables, normalized for use by the operators."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lotbook.functions.text import matches_name_sql
from lotbook.operators.tidy import normalize_cash, normalize_ledger, normalize_prices
from lotbook.operators.trades import complete_trades
from lotbook.schemas import WAREHOUSE_TABLES
from lotbook.settings import Settings
from lotbook.sources.tables import read_table
from lotbook.sources.warehouse import get_latest_load


class InputTables:
    """Lazy readers for the input tables.

    ``portfolio``, ``cash`` and ``prices`` are read from ``tables_dir``: the latest load if a warehouse is
    configured, otherwise ``data_dir``. Feeds and edits always come from ``data_dir``. If ``account`` is set,
    ``portfolio`` and ``cash`` are filtered to it with a predicate that is pushed down to the scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        account: str | None = None,
    ):
        self._spark = spark
        self._account = account
        self._data_dir = data_dir
        self.tables_dir = (
            get_latest_load(spark, settings.warehouse_dir)
            if settings.warehouse_dir
            else data_dir
        )

    def table(self, name: str) -> DataFrame:
        """Read an input table without normalizing it, applying the account filter where relevant."""
        df = read_table(
            self._spark,
            self.tables_dir if name in WAREHOUSE_TABLES else self._data_dir,
            name,
        )
        needs_account_filter = self._account is not None and name in (
            "portfolio",
            "cash",
        )
        return (
            df.filter(matches_name_sql("account", self._account))
            if needs_account_filter
            else df
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """All ledger rows, normalized."""
        return normalize_ledger(self.table("portfolio"))

    @cached_property
    def trades(self) -> DataFrame:
        """The ledger's complete purchases and sales."""
        return complete_trades(self.ledger)

    @cached_property
    def prices(self) -> DataFrame:
        """All loaded price bars, normalized."""
        return normalize_prices(self.table("prices"))

    @cached_property
    def cash(self) -> DataFrame:
        """All recorded cash balances, normalized."""
        return normalize_cash(self.table("cash"))
