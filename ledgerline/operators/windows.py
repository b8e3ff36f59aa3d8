"""Window operators: per-group top-n, lag/lead helpers and distributed global ranks.

Per-key windows are always applied to pre-aggregated or per-key-limited rows so a
hot key does not pull a third of the table into one task.  A window with no
``PARTITION BY`` runs in a single task in Spark, so :func:`global_rank` numbers a
whole table with a range shuffle and two per-partition passes instead.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import checkpoint_root


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    position: str = "pos") -> DataFrame:
    """Keep the first ``n`` rows of each key group in ``order``; ties are cut by order.

    ``row_number`` as the last window lets Spark plan a ``WindowGroupLimit`` on
    both sides of the shuffle, so each map task sends at most ``n`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).filter(F.col(position) <= n)


# --------------------------------------------------------------------------
# Global ranking
# --------------------------------------------------------------------------

_PID = "__pid"
_ROW = "__row"
_OFFSET_COLS = ["__row_offset", "__dense_offset", "__joins", "__first_run_rank"]


def _run_starts(batch: pa.RecordBatch, key_names: Sequence[str],
                carry: list[pa.Array] | None) -> np.ndarray:
    """True where a row's rank key differs from the row before it.

    ``carry`` holds the previous batch's last row of each key (length-1 arrays),
    or None at the start of a partition, where the first row always starts a run.
    NULL ties NULL and NaN ties NaN, as in Spark's ordering.
    """
    n = batch.num_rows
    change = np.zeros(n, dtype=bool)
    for j, name in enumerate(key_names):
        cur = batch.column(name)
        head = carry[j] if carry is not None else cur.slice(0, 1)
        before = pa.concat_arrays([head, cur.slice(0, n - 1)])
        same = pc.or_(pc.fill_null(pc.equal(cur, before), False),
                      pc.and_(pc.is_null(cur), pc.is_null(before)))
        if pa.types.is_floating(cur.type):
            both_nan = pc.and_(pc.fill_null(pc.is_nan(cur), False),
                               pc.fill_null(pc.is_nan(before), False))
            same = pc.or_(same, both_nan)
        change |= ~same.to_numpy(zero_copy_only=False)
    if carry is None and n:
        change[0] = True
    return change


def _carry(batch: pa.RecordBatch, key_names: Sequence[str]) -> list[pa.Array]:
    return [batch.column(name).slice(batch.num_rows - 1, 1) for name in key_names]


def _token_value(v):
    # -0.0 and 0.0 tie in Spark's ordering, so they must share a token.
    return 0.0 if isinstance(v, float) and v == 0 else v


def _key_token(batch: pa.RecordBatch, i: int, key_names: Sequence[str]) -> str:
    """Text form of one row's rank key; equal tokens mean tied keys (NaN ties NaN)."""
    return repr(tuple(_token_value(batch.column(name)[i].as_py()) for name in key_names))


def _summarize_partitions(key_names: Sequence[str]):
    """Per range partition: rows, key runs, start of the last run, first and last key."""

    def summarize(batches):
        pid = None
        rows = runs = last_run_start = 0
        first_key = last_key = None
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if pid is None:
                pid = batch.column(_PID)[0].as_py()
                first_key = _key_token(batch, 0, key_names)
            starts = _run_starts(batch, key_names, carry)
            idx = np.flatnonzero(starts)
            if len(idx):
                last_run_start = rows + int(idx[-1])
            runs += int(starts.sum())
            rows += batch.num_rows
            last_key = _key_token(batch, batch.num_rows - 1, key_names)
            carry = _carry(batch, key_names)
        if pid is not None:
            yield pa.RecordBatch.from_pydict({
                _PID: pa.array([pid], pa.int32()), "rows": pa.array([rows], pa.int64()),
                "runs": pa.array([runs], pa.int64()),
                "last_run_start": pa.array([last_run_start], pa.int64()),
                "first_key": pa.array([first_key], pa.string()),
                "last_key": pa.array([last_key], pa.string())})

    return summarize


def _partition_offsets(batches):
    """Row, dense and first-run offsets of every partition, from the summaries.

    Runs in one task over one row per range partition, so its input is bounded by
    the partition count, not by the data.
    """
    rows = [r for batch in batches for r in batch.to_pylist()]
    if not rows:
        return
    rows.sort(key=lambda r: r[_PID])
    row_offset = dense_offset = 0
    prev_last_key, prev_last_rank = None, None
    out = {c: [] for c in [_PID] + _OFFSET_COLS}
    for r in rows:
        joins = prev_last_key is not None and r["first_key"] == prev_last_key
        first_run_rank = prev_last_rank if joins else row_offset + 1
        last_run_rank = first_run_rank if r["runs"] == 1 else row_offset + r["last_run_start"] + 1
        for c, v in zip(out, (r[_PID], row_offset, dense_offset, int(joins), first_run_rank)):
            out[c].append(v)
        row_offset += r["rows"]
        dense_offset += r["runs"] - int(joins)
        prev_last_key, prev_last_rank = r["last_key"], last_run_rank
    yield pa.RecordBatch.from_pydict({
        _PID: pa.array(out[_PID], pa.int32()),
        **{c: pa.array(out[c], pa.int64()) for c in _OFFSET_COLS}})


def _assign_numbers(key_names: Sequence[str], keep: Sequence[str], names: Sequence[str]):
    def assign(batches):
        local = runs = run_start = 0
        carry = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = _run_starts(batch, key_names, carry)
            idx = local + np.arange(n, dtype=np.int64)
            run_local = runs + np.cumsum(starts) - 1
            start_idx = np.maximum.accumulate(
                np.concatenate([[run_start], np.where(starts, idx, -1)]))[1:]
            offs = {c: batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                    for c in _OFFSET_COLS}
            row_num = offs["__row_offset"] + idx + 1
            rank = np.where(run_local == 0, offs["__first_run_rank"],
                            offs["__row_offset"] + start_idx + 1)
            dense = offs["__dense_offset"] + run_local + 1 - offs["__joins"]
            local += n
            runs = int(run_local[-1]) + 1
            run_start = int(start_idx[-1])
            carry = _carry(batch, key_names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in keep] + [pa.array(row_num), pa.array(rank),
                                                   pa.array(dense)],
                names=list(keep) + list(names))

    return assign


def _range_layout(df: DataFrame, order: Sequence[Column],
                  num_partitions: int | None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, pinned, with its partition id.

    A row id as the last sort key lets the sampled range split divide even a
    large group of identical rows (they keep an arbitrary but fixed order).
    Later passes must see the same rows in the same partitions; a reliable
    checkpoint (in the shared checkpoint folder) pins the split and the sort,
    and cuts the lineage if an executor is lost afterwards.  Eager: it runs the
    shuffle and the checkpoint write.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = list(order) + [F.col(_ROW).asc()]
    return (df.withColumn(_ROW, F.monotonically_increasing_id())
            .repartitionByRange(n, *sort)
            .sortWithinPartitions(*sort)
            .checkpoint(eager=True)
            .withColumn(_PID, F.spark_partition_id()))


def global_rank(df: DataFrame, rank_keys: Sequence[Column], rank_key_names: Sequence[str],
                tie_keys: Sequence[Column] = (), num_partitions: int | None = None,
                names: Sequence[str] = ("row_num", "rank", "dense_rank")) -> DataFrame:
    """Number every row of ``df`` in ``rank_keys`` then ``tie_keys`` order.

    Adds ``row_num`` (1..N), ``rank`` (1 + rows with an earlier rank key) and
    ``dense_rank`` (1 + distinct earlier rank keys).  ``rank_keys`` are sort
    expressions over the columns ``rank_key_names``; NULL keys tie with each other.

    A window without ``PARTITION BY`` would sort the whole table in one task.
    Instead: one range shuffle on the full order (sampled boundaries split even a
    single hot key across partitions), written once to the checkpoint folder; a
    per-partition summary in Arrow; a one-task prefix over the summaries (one row
    per partition); and a broadcast of those offsets back onto the partitions.
    The call is eager: it runs the shuffle and the checkpoint write.
    """
    ordered = _range_layout(df, list(rank_keys) + list(tie_keys), num_partitions)

    summary_schema = T.StructType([
        T.StructField(_PID, T.IntegerType()), T.StructField("rows", T.LongType()),
        T.StructField("runs", T.LongType()), T.StructField("last_run_start", T.LongType()),
        T.StructField("first_key", T.StringType()), T.StructField("last_key", T.StringType()),
    ])
    offsets_schema = T.StructType(
        [T.StructField(_PID, T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in _OFFSET_COLS])
    summary = ordered.select(*rank_key_names, _PID).mapInArrow(
        _summarize_partitions(rank_key_names), summary_schema)
    offsets = summary.repartition(1).mapInArrow(_partition_offsets, offsets_schema)

    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(name, T.LongType(), False) for name in names])
    # One offsets row per range partition: the broadcast is bounded by n.
    with_offsets = ordered.join(F.broadcast(offsets), _PID).select(*df.columns, *_OFFSET_COLS)
    return with_offsets.mapInArrow(_assign_numbers(rank_key_names, df.columns, names),
                                   out_schema)


# --------------------------------------------------------------------------
# Running sums per key, split across tasks
# --------------------------------------------------------------------------

_CARRY_COLS = ["__carry_sum", "__carry_count"]


def _value_arrays(batch: pa.RecordBatch, value: str) -> tuple[np.ndarray, np.ndarray]:
    column = batch.column(value)
    present = ~column.is_null().to_numpy(zero_copy_only=False)
    values = pc.fill_null(column.cast(pa.float64()), 0.0).to_numpy(zero_copy_only=False)
    return values, present.astype(np.int64)


def _summarize_groups(keys: Sequence[str], value: str):
    """Per range partition: first and last group key, group count, last group's sum."""

    def summarize(batches):
        pid = None
        groups = 0
        last_sum, last_count = 0.0, 0
        first_key = last_key = None
        carry = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if pid is None:
                pid = batch.column(_PID)[0].as_py()
                first_key = _key_token(batch, 0, keys)
            starts = _run_starts(batch, keys, carry)
            values, present = _value_arrays(batch, value)
            idx = np.flatnonzero(starts)
            if len(idx):
                groups += len(idx)
                tail = slice(int(idx[-1]), n)
                last_sum, last_count = float(values[tail].sum()), int(present[tail].sum())
            else:
                last_sum += float(values.sum())
                last_count += int(present.sum())
            last_key = _key_token(batch, n - 1, keys)
            carry = _carry(batch, keys)
        if pid is not None:
            yield pa.RecordBatch.from_pydict({
                _PID: pa.array([pid], pa.int32()), "groups": pa.array([groups], pa.int64()),
                "last_sum": pa.array([last_sum], pa.float64()),
                "last_count": pa.array([last_count], pa.int64()),
                "first_key": pa.array([first_key], pa.string()),
                "last_key": pa.array([last_key], pa.string())})

    return summarize


def _group_carries(batches):
    """For each partition, the running sum its first group continues from.

    A group that spans partitions carries the sum of its rows in every
    earlier partition.  One row per range partition, so the input is bounded
    by the partition count.
    """
    rows = sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: r[_PID])
    if not rows:
        return
    prev_key, prev_sum, prev_count = None, 0.0, 0
    out = {_PID: [], "__carry_sum": [], "__carry_count": []}
    for r in rows:
        joins = prev_key is not None and r["first_key"] == prev_key
        carry_sum, carry_count = (prev_sum, prev_count) if joins else (0.0, 0)
        out[_PID].append(r[_PID])
        out["__carry_sum"].append(carry_sum)
        out["__carry_count"].append(carry_count)
        if joins and r["groups"] == 1:
            prev_sum, prev_count = carry_sum + r["last_sum"], carry_count + r["last_count"]
        else:
            prev_sum, prev_count = r["last_sum"], r["last_count"]
        prev_key = r["last_key"]
    yield pa.RecordBatch.from_pydict({
        _PID: pa.array(out[_PID], pa.int32()),
        "__carry_sum": pa.array(out["__carry_sum"], pa.float64()),
        "__carry_count": pa.array(out["__carry_count"], pa.int64())})


def _assign_running(keys: Sequence[str], value: str, keep: Sequence[str], name: str):
    def assign(batches):
        groups = 0
        acc_sum, acc_count = 0.0, 0
        carry = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            starts = _run_starts(batch, keys, carry)
            values, present = _value_arrays(batch, value)
            group = groups + np.cumsum(starts) - 1
            # Each group is summed apart, so a NaN or a huge amount stays in its own.
            run_sum, run_count = np.empty(n), np.empty(n, np.int64)
            bounds = np.unique(np.concatenate([[0], np.flatnonzero(starts), [n]])).tolist()
            for a, b in zip(bounds, bounds[1:]):
                np.cumsum(values[a:b], out=run_sum[a:b])
                np.cumsum(present[a:b], out=run_count[a:b])
            if not starts[0]:
                run_sum[:bounds[1]] += acc_sum
                run_count[:bounds[1]] += acc_count
            began = np.cumsum(starts) > 0
            first_group = began & (group == 0)
            carry_sum = batch.column("__carry_sum").to_numpy(zero_copy_only=False)
            carry_count = batch.column("__carry_count").to_numpy(zero_copy_only=False)
            run_sum = np.where(first_group, run_sum + carry_sum, run_sum)
            run_count = np.where(first_group, run_count + carry_count, run_count)
            groups = int(group[-1]) + 1
            acc_sum, acc_count = float(run_sum[-1]), int(run_count[-1])
            carry = _carry(batch, keys)
            result = pa.array(run_sum, pa.float64(), mask=run_count == 0)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [result],
                                             names=list(keep) + [name])

    return assign


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                name: str = "running_total", num_partitions: int | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``keys`` group in ``order``, split across tasks.

    The same result as ``sum(value) OVER (PARTITION BY keys ORDER BY order ROWS
    UNBOUNDED PRECEDING)``: NULL values are skipped and the sum is NULL until a
    group has a non-null value.  A window would put each group in one task;
    here rows are range-partitioned on (keys, order, row id), so a group -
    even a third of the table, even of identical rows - spreads over many
    partitions.  Each partition's last group sum is chained to the next in
    one small task (one row per partition), and added back in a second pass.
    Rows tied on the whole order take an arbitrary but fixed order.
    """
    ordered = _range_layout(df, [F.col(k).asc_nulls_first() for k in keys] + list(order),
                            num_partitions)
    summary_schema = T.StructType([
        T.StructField(_PID, T.IntegerType()), T.StructField("groups", T.LongType()),
        T.StructField("last_sum", T.DoubleType()), T.StructField("last_count", T.LongType()),
        T.StructField("first_key", T.StringType()), T.StructField("last_key", T.StringType()),
    ])
    carries_schema = T.StructType([
        T.StructField(_PID, T.IntegerType()), T.StructField("__carry_sum", T.DoubleType()),
        T.StructField("__carry_count", T.LongType())])
    summary = ordered.select(*keys, value, _PID).mapInArrow(
        _summarize_groups(keys, value), summary_schema)
    carries = summary.repartition(1).mapInArrow(_group_carries, carries_schema)
    out_schema = T.StructType(list(df.schema.fields) + [T.StructField(name, T.DoubleType())])
    # One carries row per range partition: the broadcast is bounded by n.
    with_carries = ordered.join(F.broadcast(carries), _PID).select(*df.columns, *_CARRY_COLS)
    return with_carries.mapInArrow(_assign_running(keys, value, df.columns, name), out_schema)
