"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored bytes that one task reads before CPU-heavy steps: some ten thousand short texts.
TASK_BYTES = 2 << 20
# Most rows of such a part: texts that repeat are stored in few bytes, but take as much work and memory as others.
TASK_ROWS = 25_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of a named table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def spread(rows: DataFrame) -> DataFrame:
    """Rows dealt over all cores in parts of about ``TASK_BYTES`` and ``TASK_ROWS`` at most, for CPU-heavy steps.

    A scan makes one task of each row group, however many texts it packs. Parts stay as small when
    the table grows, so no task has more work or memory to bear than in a small one.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return rows.repartition(max(cores, -(-size // TASK_BYTES), -(-rows.count() // TASK_ROWS)))


def exploded(rows: DataFrame, keep: tuple[str, ...], array: str, place: str, element: str) -> DataFrame:
    """One row per element of a parsed array, with its place from 0; null and empty arrays give none.

    A plain explode makes Spark filter on the array's size first, below any :func:`spread`: the whole
    document would be parsed there too, in the few tasks of the scan.
    """
    return rows.select(*keep, F.posexplode_outer(array).alias(place, element)).where(F.col(place).isNotNull())


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of a named table: new files landing in it are new input.

    A table stored as a folder is watched as such; a table stored as one file
    is watched through its parent folder with a file-name filter.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
