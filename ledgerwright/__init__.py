"""A general-ledger warehouse on Spark: loads, reports, audit checks and streaming jobs."""

from ledgerwright.functions.periods import FiscalCalendar
from ledgerwright.ledger import Ledger, open_ledger
from ledgerwright.session import build_session
from ledgerwright.sources.store import Store

__all__ = ["FiscalCalendar", "Ledger", "Store", "build_session", "open_ledger"]
