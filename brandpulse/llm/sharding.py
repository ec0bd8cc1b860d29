"""Random shards of equal size by an external shuffle in two passes.

The first pass scatters the records over buckets that fit in memory, by a
seeded hash. The second shuffles each bucket (Fisher-Yates, by Spark's
`shuffle` function) and lays the buckets end to end; shards are equal ranges
of that order, so a bucket is written to one shard or two neighbouring ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandpulse.operators.joins import small_side
from brandpulse.session import work_root

# Text of one bucket, which a task holds in memory.
BUCKET_BYTES = 16 << 20
# Equal rows from which copies are numbered, to scatter them like others.
MANY_COPIES = 1000


def _copies(counted: DataFrame) -> DataFrame:
    """Each row `copies` times, with a place of its own for every copy."""
    numbered = counted.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return numbered.withColumn("place", F.xxhash64("place", "copy")).drop("copy", "copies")


def shuffle_into_shards(
    records: DataFrame, shards: int = 16, seed: int = 1, size_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The records in random order with `shard` and `slot` added.

    Shards have the same number of rows, give or take one, and `slot` counts
    from 0 without gaps in each. The order depends only on the seed and the
    rows, so a repeated task or run gives the same one. Columns already named
    `shard` or `slot` are replaced. `size_col` is the column that makes up most
    of a record. Equal rows are scattered like others.
    """
    work_root(records.sparkSession)
    records = records.drop("shard", "slot")
    place = F.xxhash64(F.lit(seed), *records.columns).alias("place")
    size = F.coalesce(F.octet_length(size_col), F.lit(0)) + 64
    places = records.select(place, size.alias("size")).checkpoint()
    rows, total = places.agg(F.count(F.lit(1)), F.sum("size")).first()
    buckets = max(1, -(-(total or 0) // bucket_bytes))

    placed = records.select(place, F.struct(*records.columns).alias("record"))
    again = places.groupBy("place").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > MANY_COPIES).checkpoint()
    if not again.isEmpty():
        known = small_side(again.select("place"), 1_000_000)
        copied = placed.join(known, "place", "left_semi").groupBy("place", "record").agg(F.count(F.lit(1)).alias("copies"))
        placed = placed.join(known, "place", "left_anti").unionByName(_copies(copied))
        places = places.select("place").join(known, "place", "left_anti").unionByName(_copies(again))

    bucket = F.pmod(F.shiftright("place", 8), F.lit(buckets)).alias("bucket")
    counts = places.groupBy(bucket).count()
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("start")).checkpoint()
    # Spark draws by partition and row: the number of partitions and the order of the buckets in them are fixed.
    dealt = placed.select(bucket, "place", "record").repartition(buckets, "bucket")
    held = dealt.groupBy("bucket").agg(F.array_sort(F.collect_list(F.struct("place", "record"))).alias("held"))
    mixed = held.sortWithinPartitions("bucket").select("bucket", F.shuffle("held", seed).alias("held"))
    mixed = mixed.join(small_side(starts, 1_000_000), "bucket")
    ordered = mixed.select("start", F.posexplode("held").alias("at", "held")).select("held.record", (F.col("start") + F.col("at")).alias("order"))
    # Shard k holds the places from floor(k * rows / shards) on.
    shard = F.expr(f"cast((({shards}L * (order + 1)) - 1) div {max(rows, 1)}L as int)")
    found = ordered.select("record", "order", shard.alias("shard"))
    return found.select("record.*", "shard", F.expr(f"order - (shard * {rows}L) div {shards}L").alias("slot"))


def write_shards(records: DataFrame, path: str, **options) -> None:
    """Write the shuffled records as Parquet, one folder for each shard."""
    shuffle_into_shards(records, **options).write.partitionBy("shard").parquet(path)


def shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
