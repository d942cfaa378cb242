"""Load raw device files into one validated table so that reports avoid reparsing the text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldtally.operators.device_report import DEVICE_COLUMNS, validate_device_lines
from fieldtally.sinks.keyed_table import KeyedTable
from fieldtally.sources.text_files import list_files, read_numbered_lines

_SCHEMA = """
    file_id BIGINT, line_no BIGINT, accepted BOOLEAN, handle STRING, device_id STRING,
    device_type STRING, device_os STRING, country STRING, raw_line STRING
"""


class DeviceTable:
    """Parsed device lines, stored in ``STORE/device_lines``.

    Accepted and rejected lines go to separate partitions in one atomic write. An interrupted
    load commits nothing, and reloading a file replaces its rows in both partitions.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.table = KeyedTable(
            spark,
            f"{store}/device_lines",
            _SCHEMA,
            "file_id",
            row_id="line_no",
            partition_by="accepted",
            compact_after=None,
        )

    def load(self, lines: DataFrame) -> None:
        """Load the files in ``lines``, which must contain every line of each file."""
        self.table.replace(
            validate_device_lines(lines), keys=lines.select("file_id").distinct()
        )

    def load_location(self, location: str) -> DataFrame:
        """Load all files at ``location`` and return their ``file_id`` and ``path``."""
        files = list_files(self.table.spark, location)
        lines = read_numbered_lines(self.table.spark, location)
        self.table.replace(validate_device_lines(lines), keys=files)
        return files

    def devices(self) -> DataFrame:
        """Return the accepted lines."""
        return (
            self.table.read()
            .where("accepted")
            .select("file_id", "line_no", *DEVICE_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return the lines with the wrong field count, including their raw text."""
        return (
            self.table.read()
            .where(~col("accepted"))
            .select("file_id", "line_no", "raw_line")
        )
