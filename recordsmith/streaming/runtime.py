"""Stream sources and exactly-once sinks shared by the streaming jobs.

Keyed aggregates run as stateful streaming aggregations in update mode. Each
micro-batch's changed rows are written by `foreachBatch` into a new folder
`updates/batch_id=<n>/attempt=<id>`. A batch replayed after a failure is
computed from the same input and state, so a second attempt holds the same
rows under the same batch id; since the current result is, per key, the row
of the latest batch that touched it, copies of a batch change nothing and
nothing ever has to be deleted. Every `compact_every` batches the sink folds
the result so far into `snapshots/through=<n>/attempt=<id>`; readers start
from the newest snapshot and add only later update folders, so reading stays
proportional to the result, not to the number of batches run.

Sessions made by recordsmith.session keep state in RocksDB, so large key sets (a
corpus vocabulary) spill to local disk instead of the executor heap; the
checkpoint keeps a copy for recovery.

Filters append to a file sink, whose own commit log makes the output
exactly-once across restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from recordsmith.sources.files import committed, names


def as_stream_path(path: str) -> str:
    """A source path the file stream accepts for a folder or a single file.

    The file stream needs a folder as its base; a one-character glob on the
    last path character matches the same folder or file but lets the source
    list it through the glob.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, schema: StructType | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under `path` as a stream.

    With no `schema`, it is taken from the files already present; passing
    the landing schema lets a stream start on an empty folder.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_stream_path(path))


COMPACT_EVERY = 20


def committed_attempts(spark: SparkSession, folder: str, after: int = -1) -> dict[int, str]:
    """One finished attempt of each batch later than `after`; only their folders are looked into."""
    found = {}
    for name in names(spark, folder):
        number = int(name.partition("=")[2]) if "=" in name else -1
        if number > after and (attempts := committed(spark, f"{folder}/{name}")):
            found[number] = attempts[0]  # all attempts of a batch hold the same rows
    return found


def read_keyed_result(spark: SparkSession, output: str, keys: list[str], values: list[str],
                      through: int | None = None) -> DataFrame:
    """Current aggregate per key: each key's values from the latest batch that updated it.

    With `through`, only batches up to that id count (used when compacting).
    What a failed or running batch has half written is not read.
    """
    output = output.rstrip("/")
    snapshots = committed_attempts(spark, f"{output}/snapshots")
    latest = max(snapshots, default=-1)
    updates = committed_attempts(spark, f"{output}/updates", after=latest)
    folders = [path for number, path in updates.items() if through is None or number <= through]
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(snapshots[latest]).withColumn("batch_id", F.lit(latest).cast("long")))
    if folders:
        rows = spark.read.option("basePath", f"{output}/updates").parquet(*folders)
        parts.append(rows.withColumn("batch_id", F.col("batch_id").cast("long")))
    if not parts:
        raise FileNotFoundError(f"no result written under {output}")
    rows = [part.select(*keys, *values, "batch_id") for part in parts]
    rows = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
    return rows.groupBy(*keys).agg(*[F.max_by(v, "batch_id").alias(v) for v in values])


class KeyedUpdates:
    """foreachBatch sink: `<output>/updates/batch_id=<n>`, compacted every `compact_every` batches."""

    def __init__(self, output: str, keys: list[str], values: list[str], compact_every: int = COMPACT_EVERY):
        self.output = output.rstrip("/")
        self.keys, self.values = keys, values
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A letter first keeps partition discovery from reading the id as a number.
        attempt = f"a{uuid.uuid4().hex}"
        batch.write.parquet(f"{self.output}/updates/batch_id={batch_id}/attempt={attempt}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            spark = batch.sparkSession
            folded = read_keyed_result(spark, self.output, self.keys, self.values, through=batch_id)
            folded.write.parquet(f"{self.output}/snapshots/through={batch_id}/attempt={attempt}")


def start_keyed_aggregation(aggregated: DataFrame, output: str, checkpoint: str, keys: list[str],
                            values: list[str], available_now: bool = True,
                            processing_time: str | None = None, compact_every: int = COMPACT_EVERY,
                            name: str | None = None) -> StreamingQuery:
    """Start a streaming aggregation whose current result is kept under `output`."""
    writer = (aggregated.writeStream.outputMode("update")
              .foreachBatch(KeyedUpdates(output, keys, values, compact_every))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def start_append(rows: DataFrame, output: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start a stateless stream appending rows to Parquet files under `output`, exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", output).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()
