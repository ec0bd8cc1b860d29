"""Memory that Python steps take and leave."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from brandpulse.session import BATCH_BYTES, releasing, ship_package


def test_batches_of_long_rows_are_small(spark):
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    ship_package(spark)
    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 400_000).alias("text"))
    sizes = [r.size for r in texts.mapInArrow(measure, "size long").collect()]
    assert sum(sizes) >= 60 * 400_000
    assert max(sizes) <= BATCH_BYTES + 500_000


def test_a_step_leaves_no_work_memory():
    last = []

    def step(batches):
        work = [bytes(60_000) for _ in range(3_000)]
        # Kept behind the work memory, so that it can't be given back from its end.
        last.append(bytes(60_000))
        yield from batches
        del work

    held = lambda: int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    before = held()
    assert list(releasing(step)(iter([1, 2]))) == [1, 2]
    assert held() - before < 60_000_000
