"""Apply edits to a ledger and incrementally maintain a table derived from it."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lotbook.operators import edits
from lotbook.operators.tidy import normalize_ledger
from lotbook.schemas import HOLDING_KEY
from lotbook.session import run_concurrently
from lotbook.sources.files import join_path
from lotbook.sources.scratch import materialize, temporary_steps
from lotbook.sources.stored import StoredTable, partition_by_hash

Derive = Callable[[DataFrame], DataFrame]


class EditedLedger:
    """Maintains a ``derived`` holdings table, where each group's rows are computed from its normalized trades.

    The ledger is stored twice: bucketed by trade, to look up the version an edit replaces, and by
    ``group_cols``, to look up a group's trades. A batch of edits reads and writes only the affected buckets.
    """

    def __init__(
        self, spark: SparkSession, folder: str, group_cols: Sequence[str], buckets: int
    ):
        self._group = list(group_cols)
        by_trade = partition_by_hash(["trade_id"], buckets)
        by_group = partition_by_hash(group_cols, buckets)
        self._versions = StoredTable(
            spark, join_path(folder, "versions"), ["trade_id"], partitioning=by_trade
        )
        self._trades = StoredTable(
            spark,
            join_path(folder, "trades"),
            [*group_cols, "trade_id"],
            partitioning=by_group,
        )
        self.derived = StoredTable(
            spark, join_path(folder, "derived"), HOLDING_KEY, partitioning=by_group
        )

    def open_if_absent(self, portfolio: DataFrame, derive: Derive) -> None:
        """Create the tables from the initial ledger if they do not exist yet."""
        initial_data = {
            self._versions: edits.get_initial_versions(portfolio),
            self._trades: normalize_ledger(portfolio),
            self.derived: lambda: derive(normalize_ledger(portfolio)),
        }
        spark = portfolio.sparkSession
        with temporary_steps(spark):
            run_concurrently(
                spark,
                [
                    partial(table.create_if_absent, data)
                    for table, data in initial_data.items()
                ],
            )

    def apply(self, batch: DataFrame, derive: Derive) -> None:
        """Apply a batch of edits and recompute both the old and new groups of the edited trades.

        Versions are written last, so a retry after an earlier failure can still determine
        which groups the trades previously belonged to.
        """
        with temporary_steps(batch.sparkSession):
            batch = materialize(batch)
            existing_versions = materialize(
                self._versions.matching(batch.select("trade_id").distinct())
            )
            latest_versions = materialize(
                edits.get_latest_versions(
                    existing_versions.unionByName(edits.edits_to_versions(batch))
                )
            )
            old_keys = normalize_ledger(
                edits.get_active_trades(existing_versions)
            ).select(*self._trades.keys)
            affected_groups = materialize(
                old_keys.select(*self._group)
                .union(normalize_ledger(batch).select(*self._group))
                .distinct()
            )

            self._trades.merge(
                normalize_ledger(edits.get_active_trades(latest_versions)),
                replacing=old_keys,
            )
            self.derived.merge(
                derive(self._trades.matching(affected_groups)),
                replacing=affected_groups,
            )
            self._versions.merge(latest_versions)
