"""Load a bank's CSV feeds into a typed, audited Parquet warehouse with Spark."""

from ledgerdock.feeds import FEEDS, Feed
from ledgerdock.loading.loader import LoadError, LoadOptions, load_all, load_feed
from ledgerdock.loading.new_files import load_new_files
from ledgerdock.loading.verdicts import Strictness
from ledgerdock.scratch import scratch_scope
from ledgerdock.session import build_session
from ledgerdock.sources.csv_files import CsvArchive, Dialect, LandingFolder
from ledgerdock.sources.landing_zone import LandingZone
from ledgerdock.storage.warehouse import Warehouse

__all__ = [
    "FEEDS",
    "CsvArchive",
    "Dialect",
    "Feed",
    "LandingFolder",
    "LandingZone",
    "LoadError",
    "LoadOptions",
    "Strictness",
    "Warehouse",
    "build_session",
    "load_all",
    "load_feed",
    "load_new_files",
    "scratch_scope",
]
