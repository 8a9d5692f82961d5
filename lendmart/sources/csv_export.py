"""Write load-ready CSV: one header line, ISO dates and empty fields for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, array_prepend, col, posexplode, split

from lendmart.functions import delimited
from lendmart.functions.dates import iso_date
from lendmart.sources.warehouse import Warehouse

# Make Spark's CSV writer output preformatted lines unchanged.
_VERBATIM_CSV_OPTIONS = {
    "sep": "\x01",
    "comment": "\x02",
    "quote": "",
    "escape": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On local or mounted file systems, Hadoop adds a hidden checksum file per output file, and creating a small file costs
# more than writing its data. These options disable checksums for one write. HDFS and object stores are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def export_table(
    warehouse: Warehouse, name: str, df: DataFrame, compression: str = "none"
) -> str:
    """Overwrite the export ``name`` with ``df``, one file per partition, and return the output folder."""
    folder = warehouse.export_path(name)
    df.write.csv(
        folder,
        mode="overwrite",
        header=True,
        escape='"',
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return folder


def export_sheets(
    warehouse: Warehouse, name: str, sheet_metadata: DataFrame, cleaned_rows: DataFrame
) -> None:
    """Overwrite the export ``name`` with one file per cleaned sheet, partitioned as ``sheet_id=<id>/``.

    Each file has ``rate_date`` followed by that sheet's series, sorted by ascending date. Lines are formatted here
    rather than by the CSV writer because the columns differ between files.
    """
    folder = warehouse.export_path(name)
    headers = sheet_metadata.selectExpr(
        "sheet_id", "array_prepend(series, 'rate_date') AS fields"
    )
    values = array_prepend(col("quotes").cast("array<string>"), iso_date("rate_date"))
    # Dates and numbers never need quoting, so only the headers are checked for special characters.
    data_lines = cleaned_rows.select(
        "sheet_id", "rate_date", "row_idx", array_join(values, ",", "").alias("line")
    )
    # A series name may contain a newline, which the writer accepts only as a line terminator.
    header_line = posexplode(split(delimited.join_fields("fields"), "\n")).alias(
        "part", "line"
    )
    lines = data_lines.unionByName(
        headers.select("sheet_id", header_line), allowMissingColumns=True
    )
    num_partitions = max(
        warehouse.spark.sparkContext.defaultParallelism,
        cleaned_rows.rdd.getNumPartitions(),
    )
    sorted_lines = lines.repartition(num_partitions, "sheet_id").sortWithinPartitions(
        "sheet_id", "rate_date", "row_idx", "part"
    )
    writer = sorted_lines.select("sheet_id", "line").write.partitionBy("sheet_id")
    writer.options(**_VERBATIM_CSV_OPTIONS, **_NO_CHECKSUM_OPTIONS).csv(
        folder, mode="overwrite"
    )
