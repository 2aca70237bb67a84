"""Tax-lot accounting and portfolio analytics on Apache Spark."""

from lotbook.session import build_session
from lotbook.settings import Settings

__all__ = ["Settings", "build_session"]
