"""Running aggregates over long ordered sequences without one task per sequence.

A window partitioned by a low-cardinality key (a topic partition, a file)
would put a whole sequence into one task. Here each sequence is cut into
chunks of consecutive order values; every chunk gets its aggregate, a small
window over chunk aggregates gives what came before each chunk, and a window
inside each chunk finishes the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(
    df: DataFrame, seq: str, order: str, value: str, out: str, chunk_size: int = 1_000_000
) -> DataFrame:
    """Add column ``out``: greatest ``value`` among rows of the same ``seq`` with a smaller ``order``."""
    chunked = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk_size)))
    per_chunk = chunked.groupBy(seq, "_chunk").agg(F.max(value).alias("_cmax"))
    earlier_chunks = Window.partitionBy(seq).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_chunk.select(
        seq, "_chunk", F.max("_cmax").over(earlier_chunks).alias("_carry")
    )
    in_chunk = Window.partitionBy(seq, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = chunked.withColumn("_local", F.max(value).over(in_chunk))
    joined = local.join(carry, [seq, "_chunk"])
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop(
        "_chunk", "_local", "_carry"
    )
