"""Committed output of a micro-batch stream, which is also the stream's state.

Each micro-batch writes its tables under ``<root>/<table>/batch_id=<n>`` and
finally a commit ``<root>/_commits/batch_id=<n>``, which lists the runs of
batches that make up the tables. A replayed batch (after a failure, Spark
replays the last uncommitted batch with the same input) starts from the commit
before it and overwrites exactly its own folders, so retries never duplicate
rows. What no commit lists is never read.

Tables hold deltas: a later batch's entry for a key replaces an earlier
one (``latest``), and an entry with ``live = false`` removes the key.

So that a long-lived stream does not slow down, ``MERGE_EVERY`` runs of one
level are merged into one of the next level before the commit: after n batches
about log n runs are left, and an entry is rewritten log n times. Merged runs
are divided into slices of neighbouring ids. Boards number their posts upwards
and runs are numbered by time, so a batch finds the keys it looks up in a few
slices, however old the stream is. Folders that were merged stay where they
are; those the newest commit doesn't list can be removed by hand.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandpulse.session import child_names, path_exists

COMMITS = "_commits"
COMMIT_SCHEMA = "first int, last int, level int"
MERGE_EVERY = 8
SLICES = 64
# Neighbouring ids in one slice: run ids begin with the minute of the run, and share a slice for a day.
SLICE_WIDTH = {"post_id": 1_000_000, "run_id": 100_000_000}


class Layout(NamedTuple):
    """`slice_by` divides a merged run; of the entries with equal `keys` it keeps the last, without keys all."""

    slice_by: str
    keys: tuple[str, ...] = ()


LAYOUTS = {
    "pages": Layout("run_id", ("run_id", "page_no")),
    "mentions": Layout("run_id"),
    "emitted": Layout("run_id", ("run_id", "page_no", "row_pos")),
    "firsts": Layout("post_id", ("post_id",)),
    "rows": Layout("run_id"),
    "brand_posts": Layout("post_id"),
    "brand_totals": Layout("brand", ("brand",)),
    "run_digests": Layout("run_id", ("run_id",)),
}


class Run(NamedTuple):
    """Consecutive batches stored together; level 0 is a single batch."""

    first: int
    last: int
    level: int


def slice_of(name: str) -> Column:
    """The slice of an id: numbers by their range, anything else by a hash."""
    number = F.coalesce(F.col(name).try_cast("bigint"), F.xxhash64(name))
    return F.pmod(F.floor(number / SLICE_WIDTH.get(name, 1)), F.lit(SLICES)).cast("int")


class StreamStore:
    def __init__(self, spark: SparkSession, root: str, merge_every: int = MERGE_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge_every = merge_every
        self._written: dict[str, StructType] = {}

    def path(self, table: str, batch_id: int) -> str:
        return f"{self.root}/{table}/batch_id={batch_id}"

    def write(self, table: str, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(table, batch_id))
        self._written[table] = df.schema

    def runs(self, before: int | None = None) -> list[Run]:
        """The runs listed by the last commit (before batch ``before``), oldest first."""
        batches = sorted(int(name.split("=")[1]) for name in child_names(self.spark, f"{self.root}/{COMMITS}") if "=" in name)
        # A commit that was cut off has no rows; only the last one can be.
        for batch in reversed([b for b in batches if before is None or b < before]):
            found = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.path(COMMITS, batch)).collect()
            if found:
                return sorted(Run(*row) for row in found)
        return []

    def commit(self, batch_id: int) -> None:
        """Merge what has become due, then make the batch part of the state."""
        before = [*self.runs(batch_id), Run(batch_id, batch_id, 0)]
        runs = list(before)
        while len(runs) >= self.merge_every and runs[-self.merge_every].level == runs[-1].level:
            runs[-self.merge_every :] = [Run(runs[-self.merge_every].first, batch_id, runs[-1].level + 1)]
        if runs[-1].level:
            for table, schema in self._written.items():
                self._merge(table, schema, before[len(runs) - 1 :], runs[-1])
        listed = self.spark.createDataFrame(runs, COMMIT_SCHEMA)
        listed.coalesce(1).write.mode("overwrite").parquet(self.path(COMMITS, batch_id))

    def _merged_path(self, table: str, run: Run) -> str:
        return f"{self.root}/{table}-merged/batches={run.first}-{run.last}"

    def _merge(self, table: str, schema: StructType, runs: list[Run], target: Run) -> None:
        layout = LAYOUTS[table]
        entries = self._scan(table, schema, runs)
        if layout.keys:
            entries = newest(entries, list(layout.keys))
        # Ranges split a slice that holds most of the rows over several tasks.
        order = ["slice", *(layout.keys or (layout.slice_by,))]
        placed = entries.withColumn("slice", slice_of(layout.slice_by)).repartitionByRange(*order).sortWithinPartitions(*order)
        placed.write.mode("overwrite").partitionBy("slice").parquet(self._merged_path(table, target))

    def _scan(self, table: str, schema: StructType, runs: list[Run], keys: DataFrame | None = None) -> DataFrame:
        """Entries of the runs, with batch_id; of merged runs only the slices that can hold one of the keys."""
        columns = [*schema.fieldNames(), "batch_id"]
        whole = StructType(list(schema.fields)).add("batch_id", "integer")
        found = []
        single = [p for p in (self.path(table, r.first) for r in runs if not r.level) if path_exists(self.spark, p)]
        if single:
            found.append(self.spark.read.schema(whole).option("basePath", f"{self.root}/{table}").parquet(*single).select(*columns))
        merged = [p for p in (self._merged_path(table, r) for r in runs if r.level) if path_exists(self.spark, p)]
        if merged:
            sliced = StructType(list(whole.fields)).add("batches", "string").add("slice", "integer")
            old = self.spark.read.schema(sliced).option("basePath", f"{self.root}/{table}-merged").parquet(*merged)
            by = LAYOUTS[table].slice_by
            if keys is not None and by in keys.columns:
                # At most SLICES small numbers.
                old = old.where(F.col("slice").isin([r[0] for r in keys.select(slice_of(by)).distinct().collect()]))
            found.append(old.select(*columns))
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], whole)

    def read(self, table: str, schema: str, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """Entries of ``table`` from committed batches (before batch ``before``), with batch_id.

        With ``keys``, only entries that agree with one of its rows in all its columns.
        """
        found = self._scan(table, StructType.fromDDL(schema), self.runs(before), keys)
        return found if keys is None else found.join(keys, keys.columns, "left_semi")


def newest(entries: DataFrame, keys: list[str]) -> DataFrame:
    """The entry of the greatest batch for each key, with its batch_id."""
    others = [c for c in entries.columns if c not in keys and c != "batch_id"]
    if not others:
        return entries.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    folded = entries.groupBy(*keys).agg(F.max_by(F.struct(*others), "batch_id").alias("_e"), F.max("batch_id").alias("batch_id"))
    return folded.select(*keys, *[F.col(f"_e.{c}").alias(c) for c in others], "batch_id")


def latest(entries: DataFrame, keys: list[str]) -> DataFrame:
    """The entry of the greatest batch for each key, live entries only."""
    out = newest(entries, keys).drop("batch_id")
    if "live" in out.columns:
        out = out.where(F.col("live")).drop("live")
    return out
