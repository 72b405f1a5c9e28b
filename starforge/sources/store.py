"""Stored tables that change in one step and by as much as changed.

A table is a list of Parquet folders.  Each version of it is a small JSON record naming its folders,
its columns and a ``meta`` record of the caller's, such as the highest key ever issued.  New rows are
written to a folder of their own first; the new version counts once its record has its final name.  So
readers see the old table or the new one, and a job that stops halfway leaves the table as it was.

* ``write`` replaces a table, also by a query over itself.
* ``append`` writes the new rows alone.  Columns that the table lacks are added to it; rows stored
  before show NULL there.
* A table written with ``keys`` is cut into buckets by their hash.  ``merge`` reads and rewrites only
  the buckets that hold the keys of the changed rows.
* ``compact`` joins the folders of many small appends.

Folders of earlier versions are kept.  One writer per table is assumed, and no atomicity across tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64
BUCKET = "__bucket"
BUCKET_BYTES = 16 << 20


class TableStore:
    """Versioned Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ---------------------------------------------------------------- records

    def _names(self, folder: str) -> list[str]:
        path = self._Path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _versions_dir(self, name: str) -> str:
        return "{}/{}/versions".format(self.root, name)

    def versions(self, name: str) -> list[int]:
        """The versions of ``name``, oldest first."""
        return [int(n[:-5]) for n in self._names(self._versions_dir(name)) if n[:-5].isdigit() and n.endswith(".json")]

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def record(self, name: str) -> dict:
        """The record of the latest version; empty for a table that doesn't exist."""
        versions = self.versions(name)
        if not versions:
            return {}
        stream = self._fs.open(self._Path("{}/{:09d}.json".format(self._versions_dir(name), versions[-1])))
        try:
            return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
        finally:
            stream.close()

    def meta(self, name: str) -> dict:
        """The caller's record stored with the latest version."""
        return self.record(name).get("meta", {})

    def _publish(self, name: str, record: dict) -> DataFrame:
        """Make ``record`` the next version and return the table as stored."""
        versions = self.versions(name)
        folder, number = self._versions_dir(name), (versions[-1] if versions else 0) + 1
        draft = self._Path("{}/draft-{}".format(folder, uuid.uuid4().hex))
        out = self._fs.create(draft, False)
        try:
            out.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            out.close()
        target = self._Path("{}/{:09d}.json".format(folder, number))
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError("another writer published version {} of {}".format(number, name))
        stored = self.read(name)
        stored.createOrReplaceTempView(name)
        return stored

    # ------------------------------------------------------------------- rows

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame | None:
        """The latest version, or only some buckets of it; None when the table doesn't exist."""
        record = self.record(name)
        if not record:
            return None
        schema = StructType.fromJson(record["schema"])
        paths = [self.root + "/" + f["path"] for f in record["folders"] if buckets is None or f["bucket"] in buckets]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _bucket(self, keys: list[str], buckets: int) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def bucket(self, name: str) -> Column:
        """The bucket of ``name`` that a row belongs to, from its key columns."""
        record = self.record(name)
        return self._bucket(record["keys"], record["buckets"])

    def buckets_for(self, name: str) -> int:
        """How many buckets suit the stored size of ``name``: each costs a file and a listing in every merge."""
        paths = [self._Path(self.root + "/" + f["path"]) for f in self.record(name)["folders"]]
        size = sum(self._fs.getContentSummary(p).getLength() for p in paths)
        return min(BUCKETS, 1 + size // BUCKET_BYTES)

    def buckets_of(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets of ``name`` that rows with the keys of ``rows`` are in."""
        return [r[0] for r in rows.select(self.bucket(name)).distinct().collect()]

    def deal(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` with their bucket in the column ``BUCKET``, each bucket's rows in one partition.

        What ``combine`` groups by ``BUCKET`` and the keys then moves once, for the grouping and the write alike.
        """
        return rows.withColumn(BUCKET, self.bucket(name)).repartition(BUCKET)

    def _land(self, name: str, rows: DataFrame, keys: list[str], buckets: int) -> list[dict]:
        """Write rows to a folder that no version names yet; rows that hold ``BUCKET`` are dealt already."""
        path = "{}/data/{}".format(name, uuid.uuid4().hex)
        if not keys:
            rows.write.parquet(self.root + "/" + path)
            return [{"path": path, "bucket": None}]
        dealt = rows
        if BUCKET not in rows.columns:
            # Rebalancing brings a bucket's rows together and still splits a large bucket.
            dealt = rows.withColumn(BUCKET, self._bucket(keys, buckets)).hint("rebalance", BUCKET)
        dealt.write.partitionBy(BUCKET).parquet(self.root + "/" + path)
        made = [n for n in self._names(self.root + "/" + path) if n.startswith(BUCKET + "=")]
        return [{"path": path + "/" + n, "bucket": int(n.split("=")[1])} for n in made]

    def write(
        self, name: str, rows: DataFrame, meta: dict | None = None, keys: list[str] | None = None, buckets: int = BUCKETS
    ) -> DataFrame:
        """Replace the table by ``rows``, cut into buckets by ``keys`` if given."""
        record = {"schema": rows.schema.jsonValue(), "keys": keys or [], "buckets": buckets, "meta": meta or {}}
        return self._publish(name, {**record, "folders": self._land(name, rows, keys or [], buckets)})

    def append(self, name: str, rows: DataFrame, meta: dict | None = None) -> DataFrame:
        """Add ``rows``, and the columns that the table lacks; ``meta`` updates the stored record."""
        record = self.record(name)
        if not record:
            return self.write(name, rows, meta)
        known = {f["name"]: f["type"] for f in record["schema"]["fields"]}
        fields = rows.schema.jsonValue()["fields"]
        clash = [f["name"] for f in fields if known.get(f["name"], f["type"]) != f["type"]]
        if clash:
            raise ValueError("{} holds other types in: {}".format(name, ", ".join(clash)))
        record["schema"]["fields"] += [f for f in fields if f["name"] not in known]
        record["folders"] += self._land(name, rows, record["keys"], record["buckets"])
        return self._publish(name, {**record, "meta": {**record["meta"], **(meta or {})}})

    def merge(
        self, name: str, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], meta: dict | None = None,
        touched: list[int] | None = None,
    ) -> DataFrame:
        """Replace the buckets that hold the keys of ``changes`` by ``combine(their rows, changes)``.

        The result of ``combine`` must keep to those buckets, as rows of the same keys do.  ``touched`` names
        them where the caller has looked them up already.
        """
        record = self.record(name)
        touched = self.buckets_of(name, changes) if touched is None else touched
        if touched:
            rows = combine(self.read(name, touched), changes)
            kept = [f for f in record["folders"] if f["bucket"] not in touched]
            record["folders"] = kept + self._land(name, rows, record["keys"], record["buckets"])
        return self._publish(name, {**record, "meta": {**record["meta"], **(meta or {})}})

    def compact(self, name: str) -> DataFrame:
        """Write the table anew with one folder, or one for each bucket; its rows stay the same."""
        record = self.record(name)
        return self.write(name, self.read(name), record["meta"], record["keys"], record["buckets"])
