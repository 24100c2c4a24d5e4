"""Scans of the landing tables."""

from tickwarden.sources.landing import distinct_lines, raw_price_lines, scan_bar_zone, scan_price_zone
from tickwarden.sources.quotes import classified_with_quote, classify_quote_responses, extract_quotes
from tickwarden.sources.tables import TABLES, read_table

__all__ = [
    "TABLES",
    "classified_with_quote",
    "classify_quote_responses",
    "distinct_lines",
    "extract_quotes",
    "raw_price_lines",
    "read_table",
    "scan_bar_zone",
    "scan_price_zone",
]
