"""Range-partition documents by id into partitions of roughly equal byte size."""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockhouse.llm.batches import Batches, run_starts
from stockhouse.llm.documents import text_or_empty
from stockhouse.sources.scratch import materialize_with_metrics

RANGE_BYTES = 16 * 2**20

# At this limit, ranges grow in size instead of number. This caps the sample at about 3 million ids.
MAX_RANGES = 50_000
_SAMPLES_PER_RANGE = 64


def partition_by_id_range(docs: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return all rows as ``(id_range, doc_id, text)``, one range per partition, sorted by id and then text.

    Range boundaries are quantiles of a hash-based sample of ids, weighted by text size. Unlike the
    boundaries from ``repartitionByRange``, they balance bytes and are deterministic, so per-range
    output is reproducible. Rows with a null id sort first.
    """
    df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    sizes = df.select("doc_id", (F.octet_length("text") + 1).alias("size"))
    sizes, metrics = materialize_with_metrics(sizes, total=F.sum("size"))
    total_bytes = metrics["total"] or 1
    n_ranges = min(math.ceil(total_bytes / range_bytes), MAX_RANGES)

    stride = max(total_bytes // (n_ranges * _SAMPLES_PER_RANGE), 1)
    sample_df = sizes.dropna().filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(stride)) < F.col("size")
    )
    sample_ids = np.sort(
        sample_df.select("doc_id").distinct().toArrow()["doc_id"].to_numpy()
    )
    boundaries = (
        np.unique(
            sample_ids[np.arange(1, n_ranges) * len(sample_ids) // n_ranges].astype(
                float
            )
        )
        if len(sample_ids)
        else []
    )

    if len(boundaries):
        bucketizer = Bucketizer(
            splits=[-math.inf, *boundaries.tolist(), math.inf],
            inputCol="doc_id",
            outputCol="id_range",
        )
        df = bucketizer.transform(df).withColumn(
            "id_range", F.coalesce(F.col("id_range").cast("int"), F.lit(0))
        )
    else:
        df = df.withColumn("id_range", F.lit(0))
    return df.repartitionById(len(boundaries) + 1, "id_range").sortWithinPartitions(
        "doc_id", "text"
    )


def iter_ranges(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Group a task's batches by range, yielding ``(id_range, batches)`` pairs."""

    def split_at_range_boundaries() -> Batches:
        for batch in batches:
            starts = run_starts(batch["id_range"].to_numpy()).tolist()
            yield from (
                batch[start:end]
                for start, end in zip(starts, [*starts[1:], len(batch)])
            )

    return groupby(
        split_at_range_boundaries(), key=lambda batch: batch["id_range"][0].as_py()
    )
