"""pricetide: a Spark engine for daily reserve-market price files.

It scans date windows of landed daily files, cleans and deduplicates their lines,
appends unseen price keys to a stored price table (in batch or as a stream), enriches
the whole history from a plant reference workbook and publishes the result together
with data-quality reports and run metadata.
"""

from .settings import RunSettings

__all__ = ["RunSettings"]
