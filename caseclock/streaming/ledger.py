"""Batch-keyed outputs for foreachBatch sinks.

Each micro-batch writes its rows under ``<root>/<table>/batch=<id>`` with
overwrite. A batch replayed after a failure rewrites the same folder, so the
union of batch folders holds every input row exactly once; together with the
stream checkpoint (which pins the files of each batch id) this gives
exactly-once results on plain Parquet.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseclock.tables import TASK_LOG


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id:09d}"


def write_batch(df: DataFrame, root: str, table: str, batch_id: int, by: str | None = None) -> str:
    """Writes one batch's rows, in a folder per value of the column ``by`` if given."""
    path = batch_path(root, table, batch_id)
    df.write.mode("overwrite").parquet(path, partitionBy=by)
    return path


def read_all(spark: SparkSession, root: str, table: str, schema=None) -> DataFrame | None:
    """Every batch folder of a table, or None before the first batch."""
    path = f"{root.rstrip('/')}/{table}"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


#: Buckets of a keyed state, and how many consecutive cases share one: extracts come in case order, so a file touches few.
BUCKETS, BUCKET_CASES = 1024, 1000


def case_bucket(case: Column) -> Column:
    return F.coalesce(F.pmod(F.floor(case / BUCKET_CASES), F.lit(BUCKETS)), F.lit(0)).cast("int")


class KeyedState:
    """What a stream remembers between batches, in folders by batch and bucket.

    A batch reads the folders of its own buckets alone. Every `every` batches all rows are merged into one
    new set of buckets, so at most that many folders of batches are open at a time. A replayed batch writes
    the same folders again and never reads its own or later ones, so a restart gives the same state.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], every: int = 20):
        self.spark, self.root, self.table, self.merge, self.every = spark, root, table, merge, every
        self.schema = StructType([f for f in schema if f.name != "bucket"]).add("bucket", "integer")

    def _folders(self, table: str, batches: range) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", f"{self.root.rstrip('/')}/{table}")
        return reader.parquet(*(batch_path(self.root, table, b) for b in batches)).select(self.schema.names)

    def before(self, batch_id: int) -> DataFrame:
        """All rows of earlier batches; filter them by bucket to read no other folders."""
        merged = batch_id // self.every * self.every
        old = self._folders(f"{self.table}_merged", range(merged - 1, merged) if merged else range(0))
        return old.unionByName(self._folders(self.table, range(merged, batch_id)))

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Stores a batch's rows, which have a column `bucket`, and returns them as stored."""
        plain = lambda df: df.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
        write_batch(plain(rows), self.root, self.table, batch_id, by="bucket")
        own = self._folders(self.table, range(batch_id, batch_id + 1))
        if (batch_id + 1) % self.every == 0:
            write_batch(plain(self.merge(self.before(batch_id).unionByName(own))), self.root, f"{self.table}_merged", batch_id, by="bucket")
        return own


def touched_buckets(rows: DataFrame) -> Column:
    """Whether a row's bucket is one of those in `rows`; at most BUCKETS numbers reach the driver."""
    return F.col("bucket").isin([r[0] for r in rows.select("bucket").distinct().collect()])


def extract_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Task-log extract files arriving in ``landing`` as a stream.

    A batch takes every file that has arrived, so earlier results are read once per run and not
    once per file, and an extract of several files is never seen in part.
    """
    return spark.readStream.schema(TASK_LOG).parquet(landing)


def run_batches(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def with_row_key(df: DataFrame, but: tuple[str, ...] = ()) -> DataFrame:
    """Add a 256-bit digest of every column except the source ones and those in ``but`` (NULL distinct from '')."""
    content = [c for c in df.columns if c not in ("source_file", "source_row", *but)]
    return df.withColumn("__line", F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}), 256))
