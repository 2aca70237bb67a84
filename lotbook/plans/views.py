"""Publish the performance view for reporting tools."""

from lotbook.operators.performance_view import build_performance_query
from lotbook.settings import Settings
from lotbook.sources.catalog import Database

METRICS_VIEW = "portfolio_metrics"
ALL_ACCOUNTS_VIEW = "portfolio_metrics_all_accounts"


def publish_view(database: Database, view: str, settings: Settings) -> None:
    """Create or replace one of the two views. It queries the catalog tables, so it follows their current locations."""
    tables = database.name_of("portfolio"), database.name_of("prices")
    account = {METRICS_VIEW: settings.account, ALL_ACCOUNTS_VIEW: None}[view]
    database.publish(
        view,
        build_performance_query(
            *tables, account, settings.benchmark, settings.view_date
        ),
    )
