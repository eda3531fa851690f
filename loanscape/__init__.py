"""Loan-ledger ingestion, warehousing and portfolio analytics on PySpark."""

from loanscape.filters import ReportFilter
from loanscape.ledger import Ledger, Snapshot
from loanscape.session import get_session
from loanscape.sources.store import TableStore

__all__ = ["Ledger", "ReportFilter", "Snapshot", "TableStore", "get_session"]
