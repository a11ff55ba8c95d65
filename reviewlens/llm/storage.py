"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import work_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables that one operator call writes under the shared checkpoint folder and reads back.

    Writing cuts the lineage: what follows reads files that every executor can
    reach, so a lost executor costs a task, not the steps before it, and
    generated row ids no longer change. Tables that the result still reads stay
    until the folder in ``spark.checkpoint.dir`` is cleared.

    ``drop_shuffles`` deletes a table's shuffle files as soon as it is written,
    for operators whose shuffles would otherwise pile up on the executors' disks.
    """

    def __init__(self, spark: SparkSession, drop_shuffles: bool = False):
        self.spark = spark
        self.drop_shuffles = drop_shuffles
        self._tables: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = work_dir(self.spark, name)
        before = self.spark.conf.get(_DROP_SHUFFLES, "false")
        self.spark.conf.set(_DROP_SHUFFLES, "true" if self.drop_shuffles else before)
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_DROP_SHUFFLES, before)
        table = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((table, path))
        return table

    def keep_only(self, *needed: DataFrame) -> None:
        """Delete the tables written here, but for those needed."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        kept = [(table, path) for table, path in self._tables if any(table is x for x in needed)]
        for table, path in self._tables:
            if not any(table is x for x, _ in kept):
                where = jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(conf).delete(where, True)
        self._tables = kept
