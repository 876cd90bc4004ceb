"""Quarantine invalid input with a rejection reason. Writes are idempotent across job reruns."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.json_values import to_json_object
from candlemill.operators.columns import all_not_null, conform_to_schema
from candlemill.sources.stored_table import StoredTable


def write_to_quarantine(
    quarantine: StoredTable,
    *entry_dfs: DataFrame,
    refused_by: Sequence[StoredTable] = ()
) -> None:
    """Append new entries (``origin``, ``item``, ``reason`` and an optional ``detail``) in a single write.

    Also includes the initial rows rejected by the ``refused_by`` tables, unless they are already quarantined.
    """
    entry_dfs = list(entry_dfs)
    for table in refused_by:
        rejected_df = table.refused_rows()
        if rejected_df is not None and not quarantine.has_folder(
            kind=table.layout.name
        ):
            id_col = "id" if "id" in rejected_df.columns else None
            entry_dfs.append(
                build_null_key_entries(
                    rejected_df, table.layout.key, table.layout.name, id_col
                )
            )
    if entry_dfs:
        conformed_dfs = (
            conform_to_schema(df, quarantine.layout.schema) for df in entry_dfs
        )
        quarantine.append_new(reduce(DataFrame.unionByName, conformed_dfs))


def build_null_key_entries(
    df: DataFrame, key: Sequence[str], origin: str, id_col: str | None
) -> DataFrame:
    """Build quarantine entries for rows with a null key column, identified by ``id_col`` or else a content hash."""
    null_key_names = F.concat_ws(
        "_and_", *(F.when(F.isnull(name), name) for name in key)
    )
    record_json = to_json_object(*df.columns)
    return df.filter(~all_not_null(key)).select(
        F.lit(origin).alias("origin"),
        (F.col(id_col).cast("string") if id_col else F.md5(record_json)).alias("item"),
        F.concat(F.lit("null_"), null_key_names).alias("reason"),
        record_json.alias("detail"),
    )
