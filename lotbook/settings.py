"""Configuration shared by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta


def _quarter_end_before(day: date) -> date:
    return date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(days=1)


@dataclass(frozen=True)
class Settings:
    """Reporting parameters and output locations for a run.

    Unless ``live_views`` is set, no job reads the system clock: all periods are derived from
    ``valuation_date``, so runs are reproducible.

    Attributes:
        account: account used by single-account reports (case-insensitive).
        benchmark: symbol of the index that holdings are compared with.
        benchmark_start: first date of benchmark history to ingest.
        feed_end: ingest only bars before this date; ``None`` ingests all.
        valuation_date: as-of date for holding values and ages.
        database: catalog database of the warehouse tables and their views.
        warehouse_dir: where the batch writes ``portfolio``, ``cash`` and ``prices`` for other jobs to read.
            If ``None``, the batch writes under its output folder and other jobs read their data folder.
        output_dir: shared root folder for the jobs' tables. Runs that share a folder resume from its
            stored state; ``None`` gives each run a new folder in ``spark.checkpoint.dir``.
        trigger_interval: how often streams poll for new files, such as ``"1 minute"``; if
            ``None``, they process the available files and stop.
        live_views: whether published views compute lot ages as of the query date.
        headers: ``(header, column)`` pairs that map headers in exported tabs to column names.
        number_rows: whether to number rows by position, for exported tabs that lack ``sheet_row``.
        buckets: number of hash partitions for tables keyed by trade, account or symbol. A batch reads the
            buckets it touches, so choose about one per 100 MB, and never change it for an existing ``output_dir``.
    """

    account: str = "Roth IRA"
    benchmark: str = "^GSPC"
    benchmark_start: date = date(2019, 1, 30)
    feed_end: date | None = None
    valuation_date: date = date(2022, 2, 1)
    database: str = "lotbook"
    warehouse_dir: str | None = None
    output_dir: str | None = None
    trigger_interval: str | None = None
    live_views: bool = False
    headers: Sequence[tuple[str, str]] = ()
    number_rows: bool = False
    buckets: int = 16

    @property
    def view_date(self) -> date | None:
        """The as-of date for lot ages in published views; ``None`` means the query date."""
        return None if self.live_views else self.valuation_date

    @property
    def last_closed_day(self) -> date:
        """The last day whose bars can be complete."""
        return self.valuation_date - timedelta(days=1)

    @property
    def period_end(self) -> date:
        """The end of the last full quarter, used as the inclusive end date of periodic reports."""
        return _quarter_end_before(self.valuation_date)

    def quarter_ends(self, count: int) -> list[date]:
        """Return the last ``count`` quarter ends through ``period_end``, oldest first."""
        end_dates = [self.period_end]
        while len(end_dates) < count:
            end_dates.insert(0, _quarter_end_before(end_dates[0]))
        return end_dates


DEFAULTS = Settings()
