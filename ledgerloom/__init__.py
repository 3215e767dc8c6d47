"""Token ledgers, holdings, prices, portfolio values and leaderboards on Apache Spark."""

from ledgerloom.session import build_session, prepare
from ledgerloom.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "prepare"]
