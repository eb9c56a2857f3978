"""Tables of current state on shared storage, merged by key.

The rows of a table are spread over buckets, and a version of the table is a small file that says in which folder each
bucket lies.  A merge reads only the buckets that its messages fall into, writes them to a new folder, and then adds
the next version file in one step.  Readers use the newest version, so they see a merge whole or not at all, and one
that was stopped half-way leaves nothing but unused files.  Merging messages again changes nothing, so a batch that is
repeated after a failure does no harm.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ironwatch.operators.upsert import KeyedMerge
from ironwatch.sources import files

BUCKETS = 64


class KeyedTable:
    """A table under ``path`` merged as ``merge`` says.

    ``bucket`` is a number that rows with the same key share: by default a hash of the keys.  Tables whose keys hold a
    time can be bucketed by it, which leaves old buckets alone; the number of buckets then grows with the time covered.
    Each bucket is written by one task, so there should be enough of them for the size of the table.  One writer at a
    time may merge; if two do, the later one fails."""

    def __init__(self, spark: SparkSession, path: str, merge: KeyedMerge, bucket: Column | None = None):
        self.spark, self.path, self.merge = spark, path.rstrip("/"), merge
        self.bucket = bucket if bucket is not None else F.pmod(F.xxhash64(*merge.keys), F.lit(BUCKETS))

    def versions(self) -> list[int]:
        found = files.names(self.spark, f"{self.path}/versions")
        return [int(name.removesuffix(".json")) for name in found if not name.startswith(".")]

    def _version(self, version: int | None) -> dict:
        if version is None:
            version = max(self.versions(), default=0)
        if not version:
            return {"version": 0, "schema": None, "folders": {}}
        return json.loads(files.read_text(self.spark, f"{self.path}/versions/{version:012d}.json"))

    def _rows(self, state: dict, buckets: list[int] | None = None) -> DataFrame:
        folders = [f"{self.path}/{folder}" for bucket, folder in state["folders"].items()
                   if buckets is None or int(bucket) in buckets]
        from_schema = self.spark.read.schema(state["schema"])
        return from_schema.parquet(*folders) if folders else self.spark.createDataFrame([], state["schema"])

    def upsert(self, log: DataFrame) -> int:
        """Merge messages into the table and return its new version; without messages, the present one."""
        state = self._version(None)
        rows = self.merge.rows(log).withColumn("_bucket", self.bucket.cast("bigint")).persist()
        try:
            touched = [r[0] for r in rows.select("_bucket").distinct().collect()]  # numbers of buckets, not rows
            if not touched:
                return state["version"]
            new = rows
            if state["version"]:
                old = self._rows(state, touched)
                new = rows.unionByName(old.withColumn("_bucket", self.bucket.cast("bigint")))
            merged = self.merge.combine(new).withColumn("_bucket", self.bucket.cast("bigint"))
            folder = f"data/{uuid.uuid4().hex}"
            merged.repartition("_bucket").write.partitionBy("_bucket").parquet(f"{self.path}/{folder}")
            return self._switch(state, merged.drop("_bucket"), {str(b): f"{folder}/_bucket={b}" for b in touched})
        finally:
            rows.unpersist()

    def _switch(self, state: dict, rows: DataFrame, folders: dict[str, str]) -> int:
        version = state["version"] + 1
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        files.write_once(self.spark, f"{self.path}/versions/{version:012d}.json", json.dumps(
            {"version": version, "schema": schema, "folders": state["folders"] | folders}))
        return version

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of its newest version, or an earlier one."""
        state = self._version(version)
        if not state["version"]:
            raise FileNotFoundError(f"{self.path} holds no table yet")
        return self.merge.table(self._rows(state))
