"""A keyed count table that absorbs batches of new counts exactly once.

Every version of the table is a folder `batches/<version>-<id>` holding
  ids/     what the batch was made of: file ids or a name
  counts/  its counts per key, finished last, which commits the batch
A run that dies before leaves a folder that no reader looks at. Batches are only
added, never rewritten; reading sums them. Every FOLD_EVERY versions the counts so
far are written once more as `folded/<version>-<id>`, and readers start from there.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordsmith.sources.files import exists, names

FOLD_EVERY = 16


class CountTable:
    def __init__(self, spark: SparkSession, path: str, key: str = "word", value: str = "count"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.value = value

    def _versions(self, kind: str) -> dict[int, str]:
        """Committed folders of a kind by version."""
        found = {}
        for name in names(self.spark, f"{self.path}/{kind}"):
            folder = f"{self.path}/{kind}/{name}"
            if exists(self.spark, f"{folder}/counts/_SUCCESS"):
                found[int(name.split("-")[0])] = folder
        return found

    def version(self) -> int:
        return max(self._versions("batches"), default=0)

    def applied(self) -> DataFrame:
        """(id) of everything that has been counted."""
        folders = [f"{folder}/ids" for folder in self._versions("batches").values()]
        return self.spark.read.schema("id string").parquet(*folders) if folders else self.spark.createDataFrame([], "id string")

    def read(self) -> DataFrame:
        """The table as of the latest committed batch: one row per key."""
        folded, batches = self._versions("folded"), self._versions("batches")
        last = max(folded, default=0)
        folders = [folder for version, folder in batches.items() if version > last]
        if folded:
            folders.append(folded[last])
        schema = f"`{self.key}` string, `{self.value}` long"
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*(f"{folder}/counts" for folder in folders))
        return rows.groupBy(self.key).agg(F.sum(self.value).cast("bigint").alias(self.value))

    def add(self, ids: DataFrame, counts: DataFrame) -> None:
        """Add `counts` (key, value) as one batch made of `ids` (id); the caller has left out what `applied` lists."""
        version = self.version() + 1
        folder = f"{self.path}/batches/{version:09d}-{uuid.uuid4().hex}"
        ids.select(F.col("id").cast("string")).write.parquet(f"{folder}/ids")
        counts.select(self.key, F.col(self.value).cast("bigint").alias(self.value)).write.parquet(f"{folder}/counts")
        if version % FOLD_EVERY == 0:
            self.read().write.parquet(f"{self.path}/folded/{version:09d}-{uuid.uuid4().hex}/counts")

    def upsert(self, batch_id: str, counts: DataFrame) -> bool:
        """Add a named batch once; False if it was applied before."""
        if not self.applied().where(F.col("id") == batch_id).isEmpty():
            return False
        self.add(self.spark.createDataFrame([(batch_id,)], "id string"), counts)
        return True
