"""Running maximum in a total order, distributed.

Late-data rules and the replay clock both need, for every row, the largest
value among the rows before it in arrival (or file) order.  A plain
``Window.orderBy`` runs in one task, so the work is split:

1. Range-partition the rows on ``(segment, order...)``.  Equal keys never
   straddle partitions and partitions are balanced by sampling, even when one
   segment or one time bucket holds much of the data.
2. Sort each partition and scan it once (vectorized, over Arrow record
   batches) for the running maximum inside the partition.
3. Summarise each partition by its first and last segment and the maximum of
   its last segment - one row per partition - and turn that into the carry
   each partition's first segment inherits from earlier partitions.
4. Broadcast the carry table (its size is the partition count) and combine.

Rows with the same key are "at the same time": ``max_before`` counts only
strictly earlier keys.  Values must be non-null integers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallystream.config import written_once

_BLK = "_blk"
_SEG = "_seg"
_LB = "_local_before"
_LS = "_local_seen"


def _scan_partition(order_cols: list[str], value_col: str):
    """Arrow batch iterator -> the same batches plus the two running-maximum columns.

    Only the segment, order and value columns are read into numpy; every other
    column passes through as Arrow buffers.  The last key run of each batch is
    held back and prepended to the next, so rows with equal keys are always
    finished together.
    """
    import pyarrow as pa

    # Everything the task runs is defined in here, so it travels with the closure.
    seg_name, before_name, seen_name = _SEG, _LB, _LS
    keys = [seg_name] + order_cols

    def _column(batch, name):
        return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)

    def finish(batch, last_seg, seg_max):
        n = batch.num_rows
        v = _column(batch, value_col).astype(np.int64)
        seg = _column(batch, seg_name)
        cols = [_column(batch, c) for c in keys]
        same_key = np.ones(n - 1, dtype=bool)
        for col in cols:
            same_key &= col[1:] == col[:-1]
        new_seg = np.r_[last_seg is None or seg[0] != last_seg, seg[1:] != seg[:-1]]
        new_run = np.r_[True, ~same_key]
        seg_id = np.cumsum(new_seg)
        run_id = np.cumsum(new_run)
        cm = pd.Series(v).groupby(seg_id).cummax().to_numpy()
        if not new_seg[0] and seg_max is not None:
            head = seg_id == seg_id[0]
            cm[head] = np.maximum(cm[head], seg_max)
        run_end = np.r_[run_id[1:] != run_id[:-1], True]
        run_start = np.r_[True, run_id[1:] != run_id[:-1]]
        incl = cm[run_end]
        before = np.zeros(len(incl), dtype=np.int64)
        missing = np.zeros(len(incl), dtype=bool)
        before[1:] = incl[:-1]
        if new_seg[0] or seg_max is None:
            missing[0] = True
        else:
            before[0] = seg_max
        missing |= new_seg[run_start]
        idx = run_id - 1
        out = pa.RecordBatch.from_arrays(
            list(batch.columns)
            + [pa.array(before[idx], type=pa.int64(), mask=missing[idx]), pa.array(incl[idx], type=pa.int64())],
            names=list(batch.schema.names) + [before_name, seen_name],
        )
        return out, seg[-1], int(incl[-1])

    def scan(batches):
        last_seg = seg_max = None
        held = None  # the last key run of the previous batch, which may continue
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            cols = [_column(batch, c) for c in keys]
            tail = np.ones(batch.num_rows, dtype=bool)
            for col in cols:
                tail &= col == col[-1]
            # Rows equal to the last key form a suffix, because the batch is sorted.
            cut = int(np.argmax(tail))
            held = batch.slice(cut)
            if cut:
                out, last_seg, seg_max = finish(batch.slice(0, cut), last_seg, seg_max)
                yield out
        if held is not None and held.num_rows:
            out, _, _ = finish(held, last_seg, seg_max)
            yield out

    return scan


def block_count(df: DataFrame, input_share: int = 8) -> int:
    """How many range partitions the scan needs, growing with the input.

    Estimated from the bytes of the input relations: the rows that cross the
    range shuffle carry only keys and a few fields, taken here as at most one
    ``input_share``-th of the input, split into advisory-sized blocks.  It never
    drops below the shuffle partition setting; the carry table is one small row
    per block.
    """
    spark = df.sparkSession
    floor = int(spark.conf.get("spark.sql.shuffle.partitions"))
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64MB")
    jvm = spark.sparkContext._jvm
    target = int(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advisory))
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.length()))
    return max(floor, -(-size // (max(target, 1) * input_share)))


def running_max(
    df: DataFrame,
    value_col: str,
    order_cols: list[str],
    segment_col: str | None = None,
    before_col: str = "max_before",
    seen_col: str = "max_seen",
    num_blocks: int | None = None,
    total_col: str | None = None,
) -> DataFrame:
    """Add ``before_col`` (max of strictly earlier keys, null if none) and ``seen_col``.

    Order is ``order_cols`` within ``segment_col`` (one global segment when None).
    With one global segment, ``total_col`` adds the maximum over all rows, read
    from the block summary, so no second pass is needed for it.
    """
    if total_col and segment_col:
        raise ValueError("total_col needs one global segment")
    n = num_blocks or block_count(df)
    seg_expr = F.col(segment_col) if segment_col else F.lit(0)
    base = df.withColumn(_SEG, seg_expr)
    keys = [_SEG] + order_cols
    ranged = base.repartitionByRange(n, *keys).withColumn(_BLK, F.spark_partition_id())

    schema = StructType(
        ranged.schema.fields
        + [StructField(_LB, LongType(), True), StructField(_LS, LongType(), False)]
    )
    scanned = written_once(ranged.sortWithinPartitions(*keys).mapInArrow(_scan_partition(order_cols, value_col), schema), "running")
    # Per-partition summary: first segment, last segment and the last segment's
    # maximum.  Rows and summary read the same written rows, so both see the same
    # blocks whatever the plan, and the input is scanned once.
    per_seg = scanned.groupBy(_BLK, _SEG).agg(F.max(_LS).alias("_segmax"))
    blocks = per_seg.groupBy(_BLK).agg(
        F.min(_SEG).alias("_first"),
        F.max(F.struct(F.col(_SEG).alias("s"), F.col("_segmax").alias("m"))).alias("_last"),
    )
    run_w = Window.partitionBy("_last.s").orderBy(_BLK).rowsBetween(Window.unboundedPreceding, 0)
    order_w = Window.orderBy(_BLK)
    carry = (
        blocks.withColumn("_run_max", F.max("_last.m").over(run_w))
        .withColumn("_prev_seg", F.lag("_last.s").over(order_w))
        .withColumn("_prev_max", F.lag("_run_max").over(order_w))
        .withColumn("_total", F.max("_last.m").over(Window.partitionBy()))
        .select(
            _BLK,
            F.col("_first").alias("_carry_seg"),
            F.when(F.col("_prev_seg") == F.col("_first"), F.col("_prev_max")).alias("_carry"),
            "_total",
        )
    )

    joined = scanned.join(F.broadcast(carry), on=_BLK, how="left")
    applies = F.col(_SEG) == F.col("_carry_seg")
    carry_col = F.when(applies, F.col("_carry"))
    return joined.select(
        *df.columns,
        F.greatest(F.col(_LB), carry_col).alias(before_col),
        F.greatest(F.col(_LS), carry_col).alias(seen_col),
        *([F.col("_total").alias(total_col)] if total_col else []),
    )
