"""Serve series requests from the stored bar tables."""

from pyspark.sql import DataFrame

from candlemill.operators.serving import fetch_settings, serve_requests
from candlemill.schemas import SERIES_KEY
from candlemill.sources.stored_table import StoredTable


def serve_stored_bars(
    requests: DataFrame, main_table: StoredTable, legacy_table: StoredTable
) -> DataFrame:
    """Return the latest bars for each request, reading only the relevant partitions. No table is modified.

    A table that has not been written yet reads as its initial rows, or as empty, in which case the other is used.
    """
    series_keys = fetch_settings(requests).select(*SERIES_KEY)
    return serve_requests(
        requests,
        main_table.read_series(series_keys),
        legacy_table.read_series(series_keys),
    )
