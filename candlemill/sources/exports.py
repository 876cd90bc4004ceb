"""Lossless CSV and JSON exports of flat tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.folders import get_current_version_path, publish_version

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# An explicit line separator stops the CSV reader from normalizing line endings inside quoted values.
_FORMAT_OPTIONS = {
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
}
EXPORT_FORMATS = tuple(_FORMAT_OPTIONS)


def write_export(df: DataFrame, location: str, file_format: str) -> str:
    """Publish ``df`` as the current version of the export and return its output directory."""
    writer = df.write.format(file_format).options(**_options(file_format))
    return publish_version(df.sparkSession, f"{location}/{file_format}", writer.save)


def read_export(
    spark: SparkSession, location: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read the current export, failing on any record that does not match ``schema``."""
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(mode="FAILFAST", **_options(file_format))
    )
    if file_format == "csv":
        # Nulls are written as empty fields and empty strings as "". The reader only distinguishes them
        # if nullValue is set to a sentinel that does not occur in the data.
        reader = reader.options(multiLine=True, nullValue=uuid.uuid4().hex)
    return reader.load(
        get_current_version_path(
            spark, f"{location}/{file_format}", f"{file_format} export"
        )
    )


def _options(file_format: str) -> dict[str, str]:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown export format {file_format!r}; choose from {', '.join(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]
