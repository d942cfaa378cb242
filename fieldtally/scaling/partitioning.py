"""Repartitioning for inputs with too few splits to use all cores."""

from pyspark.sql import Column, DataFrame, SparkSession

_MIN_REPARTITION_BYTES = 2**20


def ensure_parallelism(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Repartition before expensive per-row work if the input has too few splits for the cores.

    Each Parquet row group is read by one task, regardless of how many fields or tokens its rows
    expand to. Large tables have enough row groups and are returned without a shuffle.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    files = [] if df.isStreaming else df.inputFiles()
    if not 0 < len(files) < parallelism or not files[0].endswith(".parquet"):
        return df
    row_group_sizes = _row_group_bytes(spark, files[0], parallelism) * len(files)
    if (
        2 * len(row_group_sizes) > parallelism
        or sum(row_group_sizes) < _MIN_REPARTITION_BYTES
    ):
        return df
    return df.repartition(parallelism, *partition_cols)


def _row_group_bytes(spark: SparkSession, path: str, limit: int) -> list[int]:
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(path)),
        spark._jsc.hadoopConfiguration(),
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        row_groups = reader.getRowGroups()
        return [
            row_groups[i].getTotalByteSize() for i in range(min(len(row_groups), limit))
        ]
    finally:
        reader.close()
