import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa

from wardflow.llm.batches import make_sliced_udf


def test_worker_releases_freed_memory_to_os_after_batch(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    retained_blocks = []

    def allocate_and_measure_rss_mb(steps: pa.Array) -> pa.Array:
        # Allocate 128 MB in small blocks. Retaining a few fragments the heap so it cannot just be trimmed from the top.
        blocks = [
            np.ones(32 << 10, np.uint8)
            for _ in range(4096 if steps[0].as_py() == "0" else 0)
        ]
        retained_blocks.extend(blocks[::-256])
        return pa.array(
            [int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20]
        )

    steps_df = spark.range(2, numPartitions=1).selectExpr("string(id) as step")
    (rss_during,), (rss_after,) = steps_df.select(
        make_sliced_udf(allocate_and_measure_rss_mb, "long", "step")
    ).collect()
    assert rss_during - rss_after > 100
