"""The previous row of each row within its key, without gathering a key in one task.

A window ``lag`` partitioned by the key sends every row of a key to one task,
so one hot key holding a large share of the rows would bound the whole job.
``with_previous`` range-partitions on (key, order) instead, so a long key is
split across many tasks:

1. ``repartitionByRange`` on (key, order) and a sort within each partition;
2. one Arrow pass per partition takes each row's previous row inside the
   partition, drops exact copies (rows equal on key and order, which range
   partitioning keeps together) and also emits the partition's last row;
3. that result is written once to ``work_dir``;
4. the first row of each partition gets its previous row from the last row of
   the nearest earlier non-empty partition, through a table of at most two
   rows per partition, joined back by broadcast (its size is bounded by the
   partition count, not by the data).
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .scan import _same_as_prev
from .tracking import _arrow_fields, _as_list, _shuffle_partitions

PID = "_sq_pid"
EDGE = "_sq_edge"  # 0 an ordinary row, 1 the first row of its partition, 2 a partition's last row
ROW, FIRST, TAIL = 0, 1, 2


def _shift(arr):
    """arr shifted down by one (first element null)."""
    n = len(arr)
    if n == 0:
        return arr
    return pa.concat_arrays([pa.nulls(1, type=arr.type), arr.slice(0, n - 1)])


def with_previous(
    df: DataFrame,
    key: Sequence[str] | str,
    order: Sequence[str] | str,
    cols: Sequence[str],
    work_dir: str,
    prefix: str = "prev_",
    dedupe: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the previous row of the same key.

    Previous means the next lower ``order``; the first row of a key gets
    nulls. With ``dedupe`` rows equal on key and order count once.
    """
    key, order, cols = _as_list(key), _as_list(order), _as_list(cols)
    spark = df.sparkSession
    n = num_partitions or _shuffle_partitions(df)
    ranged = df.repartitionByRange(n, *key, *order).sortWithinPartitions(*key, *order)
    fields = list(df.schema.fields)
    by_name = {f.name: f for f in fields}
    prev_fields = [T.StructField(prefix + c, by_name[c].dataType) for c in cols]
    out_schema = T.StructType(
        fields + prev_fields + [T.StructField(PID, T.IntegerType()), T.StructField(EDGE, T.IntegerType())]
    )
    arrow_out = pa.schema(_arrow_fields(out_schema))
    names = [f.name for f in fields]

    def scan(batches):
        pid = TaskContext.get().partitionId()
        carry = None
        last_row = None
        for batch in batches:
            m = batch.num_rows
            if m == 0:
                continue
            same_key = np.ones(m, dtype=bool)
            same_all = np.ones(m, dtype=bool)
            key_eq = np.ones(m - 1, dtype=bool)
            for c in key:
                key_eq &= _same_as_prev(batch.column(c))
            ord_eq = key_eq.copy()
            for c in order:
                ord_eq &= _same_as_prev(batch.column(c))
            same_key[1:] = key_eq
            same_all[1:] = ord_eq
            if carry is None:
                same_key[0] = False
                same_all[0] = False
            else:
                same_key[0] = all(batch.column(c)[0].as_py() == carry[c] for c in key)
                same_all[0] = same_key[0] and all(batch.column(c)[0].as_py() == carry[c] for c in order)
            keep = ~same_all if dedupe else np.ones(m, dtype=bool)
            prevs = []
            for c in cols:
                col = batch.column(c)
                shifted = _shift(col)
                if carry is not None:
                    first = pa.array([carry[c]], type=col.type)
                    shifted = pa.concat_arrays([first, shifted.slice(1)])
                prevs.append(pc.if_else(pa.array(same_key), shifted, pa.nulls(m, type=col.type)))
            edge = np.zeros(m, dtype=np.int32)
            if carry is None:
                edge[0] = FIRST
            out = pa.RecordBatch.from_arrays(
                [batch.column(nm) for nm in names] + prevs
                + [pa.array(np.full(m, pid, dtype=np.int32)), pa.array(edge)],
                schema=arrow_out,
            )
            yield out.filter(pa.array(keep))
            carry = {c: batch.column(c)[m - 1].as_py() for c in set(key) | set(order) | set(cols)}
            last_row = batch.slice(m - 1, 1)
        if last_row is not None:
            tail = [last_row.column(nm) for nm in names]
            tail += [pa.nulls(1, type=arrow_out.field(len(names) + i).type) for i in range(len(cols))]
            tail += [pa.array([pid], type=pa.int32()), pa.array([TAIL], type=pa.int32())]
            yield pa.RecordBatch.from_arrays(tail, schema=arrow_out)

    ranged.mapInArrow(scan, out_schema).write.parquet(work_dir)
    stored = spark.read.parquet(work_dir)

    # Nearest earlier partition's last row, for every partition's first row.
    edges = stored.where(F.col(EDGE) != ROW).select(PID, EDGE, *dict.fromkeys(key + order + cols))
    tail_struct = F.when(F.col(EDGE) == TAIL, F.struct(*[F.col(c).alias(c) for c in dict.fromkeys(key + cols)]))
    w = Window.orderBy(PID, EDGE).rowsBetween(Window.unboundedPreceding, -1)
    with_tail = edges.withColumn("_tail", F.last(tail_struct, ignorenulls=True).over(w))
    same = F.lit(True)
    for c in key:
        same = same & F.col(f"_tail.{c}").eqNullSafe(F.col(c))
    fixes = with_tail.where(F.col(EDGE) == FIRST).select(
        PID, *[F.col(c).alias(f"_fx_{c}") for c in key + order],
        *[F.when(same, F.col(f"_tail.{c}")).alias(f"_fx_prev_{c}") for c in cols],
    )
    cond = F.col(PID) == F.col(f"_fx_{PID}")
    for c in key + order:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_fx_{c}"))
    fixes = fixes.withColumnRenamed(PID, f"_fx_{PID}")
    rows = stored.where(F.col(EDGE) != TAIL)
    joined = rows.join(F.broadcast(fixes), cond, "left")
    out = joined.select(
        *names,
        *[F.coalesce(F.col(prefix + c), F.col(f"_fx_prev_{c}")).alias(prefix + c) for c in cols],
    )
    return out
