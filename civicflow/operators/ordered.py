"""Ordered scans per key that stay balanced when one key is hot.

Streaks, runs and "previous / next reading" all follow each key's arrival
order (``arrived_at`` then ``seq``). A window partitioned by the key alone puts
every row of a key in one task, so a junction or route holding a large share of
a feed would serialise on one core. Instead the arrival order of a key with more
than ``target_rows`` rows is cut into contiguous chunks of about that many (from
row counts per key and minute) that are dealt out over tasks, the scan runs per
(key, chunk), and a second, tiny scan over one summary row per chunk carries state
across chunk edges. Both window passes are bounded by ``target_rows`` and by the
number of chunks of a key, never by its volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("arrived_at", "seq")
TARGET_ROWS = 200_000

_U = Window.unboundedPreceding
_NO_MINUTE = -(1 << 40)


def _apart(keys: Sequence[str]) -> list[Column]:
    """The keys under names of their own, for the other side of a join."""
    return [F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)]


def _key_cols(keys: Sequence[str]) -> list[str]:
    return [f"_k{i}" for i in range(len(keys))]


def _same_key(keys: Sequence[str]) -> list[Column]:
    """Joins rows with what :func:`_apart` named; a null id is one key of its own."""
    return [F.col(k).eqNullSafe(F.col(f"_k{i}")) for i, k in enumerate(keys)]


def _cut(df: DataFrame, keys: Sequence[str], ts: str, target_rows: int) -> DataFrame:
    """Adds ``_chunk``. Rows are counted per key and minute, and a chunk ends once
    these counts add up to ``target_rows``. So chunks are contiguous in arrival
    order and equally large however unevenly rows arrive, up to one minute's rows.
    Rows without a time come first."""
    kc = _key_cols(keys)
    df = df.withColumn("_minute", F.coalesce(F.floor(F.unix_micros(F.col(ts)) / 60_000_000), F.lit(_NO_MINUTE)))
    before = Window.partitionBy(*kc).orderBy("_m").rowsBetween(_U, -1)
    chunks = (
        df.groupBy(*_apart(keys), F.col("_minute").alias("_m"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*kc, "_m", F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) / target_rows).alias("_chunk"))
    )
    return df.join(chunks, [*_same_key(keys), F.col("_minute") == F.col("_m")]).drop("_minute", "_m", *kc)


def _long_and_other(df: DataFrame, keys: Sequence[str], ts: str, target_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows of keys with over ``target_rows`` rows, cut into chunks, and all other
    rows, whose key is one chunk. There is at most one long key per ``target_rows``
    rows, so the list of them stays small."""
    rows = df.groupBy(*_apart(keys)).agg(F.count(F.lit(1)).alias("_n"))
    long_keys = F.broadcast(rows.where(F.col("_n") > target_rows).drop("_n"))
    cut = _cut(df.join(long_keys, _same_key(keys), "leftsemi"), keys, ts, target_rows)
    whole = df.join(long_keys, _same_key(keys), "leftanti").withColumn("_chunk", F.lit(0).cast("long"))
    return cut, whole


def _dealt(cut: DataFrame, whole: DataFrame, keys: Sequence[str]) -> DataFrame:
    return whole.unionByName(cut).repartition(*keys, "_chunk")


def with_chunks(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "arrived_at",
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """Adds ``_chunk``, and deals rows out by key and chunk. Only long keys are
    cut, so the rows of all others move once."""
    return _dealt(*_long_and_other(df, keys, ts, target_rows), keys)


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in order]


def consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    flag: Column,
    order: Sequence[str] = ORDER,
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """Adds ``run_len`` and ``run_first_seq`` per row.

    ``run_len`` is the number of consecutive flagged rows of the key ending at
    this row (0 when the row is not flagged); ``run_first_seq`` is the ``seq``
    of the first row of that run (null when not flagged). A null flag counts as
    not flagged.
    """
    cut, whole = _long_and_other(df.withColumn("_flag", F.coalesce(flag, F.lit(False))), keys, order[0], target_rows)
    kc = _key_cols(keys)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*_order_cols(order))
    wr = w.rowsBetween(_U, Window.currentRow)
    f = F.col("_flag")

    def runs_within(chunks: DataFrame) -> DataFrame:
        local = (
            chunks.withColumn("_rn", F.row_number().over(w))
            .withColumn("_reset", F.max(F.when(~f, F.col("_rn"))).over(wr))
            .withColumn(
                "_local",
                F.when(f, F.col("_rn") - F.coalesce(F.col("_reset"), F.lit(0))).otherwise(F.lit(0)),
            )
            .withColumn("_lead", f & F.col("_reset").isNull())
        )
        return local.withColumn(
            "_first_local",
            F.when(f, F.last(F.when(F.col("_local") == 1, F.col("seq")), ignorenulls=True).over(wr)),
        )

    # One summary row per chunk of a key with several: size, whether every row is
    # flagged, the run open at its end and the seq of its first row.
    last_row = F.max(F.struct(F.col("_rn"), F.col("_local").alias("t"), F.col("_first_local").alias("tf")))
    summary = runs_within(cut).groupBy(*_apart(keys), F.col("_chunk").alias("_c")).agg(
        F.count(F.lit(1)).alias("_cn"),
        F.min(f.cast("int")).alias("_all"),
        last_row.alias("_last"),
        F.min(F.struct(*_order_cols(order))).getField("seq").alias("_head"),
    )
    sw = Window.partitionBy(*kc).orderBy("_c")
    before = sw.rowsBetween(_U, -1)
    brk = F.when(
        F.col("_all") == 0,
        F.struct(
            (F.col("_cum_before") + F.col("_cn")).alias("through"),
            F.col("_last.t").alias("tail"),
            F.col("_last.tf").alias("tail_first"),
            F.col("_next_head").alias("next_head"),
        ),
    )
    carry = (
        summary.withColumn("_cum_before", F.coalesce(F.sum("_cn").over(before), F.lit(0)))
        .withColumn("_next_head", F.lead("_head").over(sw))
        .withColumn("_key_head", F.first("_head").over(sw.rowsBetween(_U, Window.currentRow)))
    )
    carry = carry.withColumn("_brk", brk).withColumn(
        "_p", F.last("_brk", ignorenulls=True).over(before)
    )
    has_p = F.col("_p").isNotNull()
    carry_in = F.when(
        has_p, F.col("_p.tail") + F.col("_cum_before") - F.col("_p.through")
    ).otherwise(F.col("_cum_before"))
    carry = carry.withColumn("_carry_in", carry_in)
    carry_first = F.when(
        F.col("_carry_in") > 0,
        F.when(
            has_p,
            F.when(F.col("_p.tail") > 0, F.col("_p.tail_first")).otherwise(F.col("_p.next_head")),
        ).otherwise(F.col("_key_head")),
    )
    carry = carry.select(*kc, "_c", "_carry_in", carry_first.alias("_carry_first"))

    joined = runs_within(_dealt(cut, whole, keys)).join(F.broadcast(carry), [*_same_key(keys), F.col("_chunk") == F.col("_c")], "left")
    from_before = F.col("_lead") & (F.col("_carry_in") > 0)
    return joined.select(
        *df.columns,
        (F.col("_local") + F.when(from_before, F.col("_carry_in")).otherwise(0))
        .cast("int")
        .alias("run_len"),
        F.when(from_before, F.col("_carry_first")).otherwise(F.col("_first_local")).alias("run_first_seq"),
    )


def neighbour_in_order(
    df: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    direction: str = "prev",
    order: Sequence[str] = ORDER,
    target_rows: int = TARGET_ROWS,
) -> DataFrame:
    """Adds ``{direction}_{col}`` for each of ``cols``: the value on the
    immediately preceding (``prev``) or following (``next``) row of the same
    key in arrival order, null at the key's first or last row."""
    if direction not in ("prev", "next"):
        raise ValueError("direction must be 'prev' or 'next'")
    cut, whole = _long_and_other(df, keys, order[0], target_rows)
    kc = _key_cols(keys)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*_order_cols(order))
    shift = F.lag if direction == "prev" else F.lead
    local = _dealt(cut, whole, keys).withColumn("_rn", F.row_number().over(w)).withColumn(
        "_rn_desc", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_chunk")) - F.col("_rn") + 1
    )
    for c in cols:
        local = local.withColumn(f"_in_{c}", shift(F.col(c)).over(w))
    ordered = F.struct(*_order_cols(order), *[F.col(c).alias(f"v_{c}") for c in cols])
    summary = cut.groupBy(*_apart(keys), F.col("_chunk").alias("_c")).agg(
        F.min(ordered).alias("_first"), F.max(ordered).alias("_last")
    )
    sw = Window.partitionBy(*kc).orderBy("_c")
    if direction == "prev":
        edge = summary.select(*kc, "_c", F.lag("_last").over(sw).alias("_edge"))
        at_edge = F.col("_rn") == 1
    else:
        edge = summary.select(*kc, "_c", F.lead("_first").over(sw).alias("_edge"))
        at_edge = F.col("_rn_desc") == 1
    joined = local.join(F.broadcast(edge), [*_same_key(keys), F.col("_chunk") == F.col("_c")], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(at_edge, F.col(f"_edge.v_{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{direction}_{c}")
            for c in cols
        ],
    )
