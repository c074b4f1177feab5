"""Order-dependent computations over learner histories, without hot partitions.

A plain ``Window.partitionBy('user_id')`` puts each learner's whole history in
one task. That is fine for nearly every learner, but one learner can hold a
large share of the log. So the log is placed by learner and *block*: a learner
of few rows is one block, and only a learner of many is cut into blocks by
time (``floor(sec / width)``), which are spread over many tasks.

The log is shuffled once, when it is placed; every step then is a window inside
(learner, block). What a step must know of a cut learner's other blocks comes
from a small table, computed from such learners' rows alone:

* Running sums, maxima and minima take the same aggregate over the group's
  earlier blocks as an offset.
* ``lag``/``lead`` look, at a block's edges, into the last and first rows (at
  most ``k``) of the neighbouring blocks.
* Aggregates over a whole group are combined for groups that cross an edge.
* A global rank (learners in a seeded order, ids by ascending key) counts rows
  per order-preserving bucket, takes a running sum over that small table and
  adds a row number inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLK = "_blk"
ORDER = ("ts", "row_id")
# The block of a learner who is not cut.
WHOLE = -(2**62)
# Six hours, to group moments by.
BLOCK_SECONDS = 6 * 3600
UNB, END = Window.unboundedPreceding, Window.unboundedFollowing

_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


# Frames kept in memory between two lineage cuts (see :func:`shared`).
STEPS_PER_CUT = 3


def shared(df: DataFrame) -> DataFrame:
    """Materialize a frame that two branches of a plan read.

    The frame is persisted (memory, spilling to disk), so both branches read
    one computation and keep its partitioning. Every :data:`STEPS_PER_CUT`-th
    frame is instead checkpointed into the session's shared checkpoint folder
    (``spark.checkpoint.dir``), which cuts the lineage. A frame that comes
    straight from this function is returned as is.
    """
    if getattr(df, "_learnlog_shared", False):
        return df
    spark = df.sparkSession
    held = getattr(spark, "_learnlog_held", None)
    if held is None:
        held = spark._learnlog_held = []
    if len(held) + 1 < STEPS_PER_CUT:
        out = df.persist(StorageLevel.MEMORY_AND_DISK)
        held.append(out)
    else:
        from learnlog.session import shared_dir
        shared_dir(spark)
        df.persist(StorageLevel.MEMORY_AND_DISK)
        out = df.checkpoint(eager=True)
        df.unpersist()
        # The checkpoint no longer depends on the frames kept since the last cut.
        for frame in held:
            frame.unpersist()
        held.clear()
    out._learnlog_shared = True
    return out


def kept(table: DataFrame) -> DataFrame:
    """Compute a small table now; later plans read its rows instead of repeating its steps."""
    from learnlog.session import shared_dir
    shared_dir(table.sparkSession)
    # Columns of their own let the table be joined to the rows that it comes from.
    return table.checkpoint().select(*[F.col(c).alias(c) for c in table.columns])


def _stored(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them from there, only the columns that a plan needs."""
    from learnlog.session import run_dir
    from learnlog.sources import sinks
    return sinks.read_features(rows.sparkSession, sinks.write_features(rows, run_dir(rows.sparkSession, "long_histories")))


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table (a global aggregate) to every row as constants.

    The single row is read on the driver, which is bounded by construction;
    an empty table gives NULLs.
    """
    row = one_row.first()
    return df.select("*", *[F.lit(None if row is None else row[c]).cast(one_row.schema[c].dataType).alias(c)
                            for c in one_row.columns])


def epoch_seconds(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp, whatever the session's time zone."""
    ts = F.col(col) if isinstance(col, str) else col
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


# A learner of more rows is cut into blocks of about CUT_ROWS rows each.
BLOCK_ROWS = 200_000
CUT_ROWS = 50_000


def learner_widths(df: DataFrame, time_col: str, user: Sequence[str] = ("user_id",), rows_per_block: int = BLOCK_ROWS) -> DataFrame:
    """Block width of each learner with more than ``rows_per_block`` rows.

    A learner's rows, spread evenly over the learner's time span, give about
    :data:`CUT_ROWS` rows per block (never below one time unit). The table has at
    most one row for every ``rows_per_block`` rows of the log.
    """
    stats = df.groupBy(*user).agg(F.count(F.lit(1)).alias("_n"), F.min(time_col).alias("_lo"), F.max(time_col).alias("_hi"))
    width = F.floor((F.col("_hi") - F.col("_lo") + 1) * F.lit(min(rows_per_block, CUT_ROWS)) / F.col("_n"))
    return stats.where(F.col("_n") > rows_per_block).select(*user, F.greatest(F.lit(1), width).cast("long").alias("_w"))


def blocked(df: DataFrame, time_col: str = "sec", width: int | None = None,
            user: Sequence[str] = ("user_id",), dedup_key: str | None = "row_id",
            rows_per_block: int | None = BLOCK_ROWS, order: Sequence[str] = ORDER) -> DataFrame:
    """Assign blocks, hash-partition on (user, block) and drop copies.

    A learner of at most ``rows_per_block`` rows (any learner when it is None)
    is one block; others are cut by time, see :func:`learner_widths`. With
    ``width`` every learner is cut into blocks of that width. Blocks follow the
    learner's time order. Copies of a row share every column, so they share
    a block, and the de-duplication runs inside the same shuffle as every later
    window, in their ``order``. Select the columns that are needed before: all others are shuffled too.
    """
    df, user = df.dropna(subset=[*user, time_col]), list(user)
    widths = kept(learner_widths(df, time_col, user, rows_per_block)) if rows_per_block and not width else None
    if width:
        df = df.withColumn(BLK, F.floor(F.col(time_col) / F.lit(width)).cast("long")).repartition(*user, BLK)
    elif widths is not None and not widths.isEmpty():
        # Stored, so that steps which look at cut learners alone do not read the whole log again.
        cut = df.join(F.broadcast(widths), user).withColumn(BLK, F.floor(F.col(time_col) / F.col("_w")).cast("long"))
        cut = _stored(cut.select(*df.columns, BLK))
        others = df.join(F.broadcast(widths), user, "left_anti").withColumn(BLK, F.lit(WHOLE).cast("long"))
        df = others.unionByName(cut).repartition(*user, BLK)
    else:
        df = df.select("*", F.lit(WHOLE).cast("long").alias(BLK, metadata={"whole": True})).repartition(*user)
    if dedup_key:
        # Copies are identical rows, so they stand side by side in an order that ends in all other
        # columns. Later windows over the learner's rows need the same order and do not sort again.
        rest = [c for c in df.columns if c not in (*user, BLK, *order)]
        row = F.struct(*order, *rest)
        before = F.lag(row).over(Window.partitionBy(*user, BLK).orderBy(*order, *rest))
        df = df.withColumn("_before", before).where(~row.eqNullSafe(F.col("_before"))).drop("_before")
    return df


def cut_rows(df: DataFrame) -> DataFrame | None:
    """The rows of learners that are cut into blocks; None if no learner is."""
    return None if df.schema[BLK].metadata.get("whole") else df.where(F.col(BLK) != WHOLE)


def answers_in_order(df: DataFrame, width: int | None = None, rows_per_block: int | None = BLOCK_ROWS) -> DataFrame:
    """An answer log with ``sec`` added, blocked and with each ``row_id`` once."""
    return blocked(df.withColumn("sec", epoch_seconds("ts")), "sec", width, rows_per_block=rows_per_block)


def running(df: DataFrame, part: Sequence[str], specs: Sequence[tuple[str, str, Column, bool]],
            order: Sequence[str] = ORDER) -> DataFrame:
    """Add running aggregates over the rows of each ``part`` group in ``order``.

    ``specs`` holds ``(name, how, expr, include_current)`` with ``how`` in
    ``sum``, ``max`` and ``min``. A sum over no rows is 0; a max or min over no
    rows is NULL. ``df`` must carry the block column (see :func:`blocked`).
    """
    keys = [*part, BLK]
    w = Window.partitionBy(*keys).orderBy(*order)
    near = {n: _AGG[how](e).over(w.rowsBetween(UNB, 0 if cur else -1)) for n, how, e, cur in specs}
    cut = cut_rows(df)
    if cut is None:
        return df.select("*", *[(F.coalesce(near[n], F.lit(0)) if how == "sum" else near[n]).alias(n) for n, how, _, _ in specs])
    blocks = cut.groupBy(*keys).agg(*[_AGG[how](e).alias(f"_of_{n}") for n, how, e, _ in specs])
    wb = Window.partitionBy(*part).orderBy(BLK)
    offsets = blocks.select(*keys, F.row_number().over(wb).alias("_nth"), *[
        _AGG[how](f"_of_{n}").over(wb.rowsBetween(UNB, -1)).alias(f"_of_{n}") for n, how, _, _ in specs])
    # Only groups that go on from an earlier block have an offset.
    out = df.join(F.broadcast(kept(offsets.where("_nth > 1").drop("_nth"))), keys, "left")
    joined = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest, "min": F.least}
    return out.select(*df.columns, *[joined[how](F.col(f"_of_{n}"), near[n]).alias(n) for n, how, _, _ in specs])


def neighbors(df: DataFrame, part: Sequence[str], cols: Sequence[str],
              lags: Sequence[int] = (), leads: Sequence[int] = (),
              order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``{col}_lag{k}`` and ``{col}_lead{k}`` within each ``part`` group.

    Values come from the same block when it has them, else from the last
    ``max(lags)`` or first ``max(leads)`` rows of the neighbouring blocks.
    NULL where the group has no such row.
    """
    keys, base = [*part, BLK], df.columns
    w = Window.partitionBy(*keys).orderBy(*order)
    cut = cut_rows(df)
    new: list[Column] = []
    for ks, name, near in ((lags, "lag", F.lag), (leads, "lead", F.lead)):
        inside = {(c, k): near(c, k).over(w) for k in ks for c in cols}
        if ks and cut is not None:
            # A row's place counts from the edge that it looks over: from the block's start for lags, from its end for leads.
            back = name == "lag"
            most, at = max(ks), f"_at_{name}"
            place = F.row_number().over(w)
            rest = F.count(F.lit(1)).over(w.rowsBetween(UNB, END)) - place + 1
            edge = cut.withColumn("_e", rest if back else place).where(F.col("_e") <= most)
            row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], *[F.col(c).alias(f"v{j}") for j, c in enumerate(cols)])
            ends = edge.groupBy(*keys).agg(F.collect_list(row).alias("_rows"))
            wb = Window.partitionBy(*part).orderBy(BLK).rowsBetween(*((-most, -1) if back else (1, most)))
            beyond = F.sort_array(F.flatten(F.collect_list("_rows").over(wb)), asc=back)
            beyond = kept(ends.select(*keys, beyond.alias(f"_{name}")).where(F.size(f"_{name}") > 0))
            df = df.join(F.broadcast(beyond), keys, "left").withColumn(at, (place if back else rest).cast("int"))
            for (c, k), value in inside.items():
                # Rows beyond the edge stand from the far one to the near one.
                i = F.size(f"_{name}") - (F.lit(k) - F.col(at))
                far = F.when(i > 0, F.try_element_at(f"_{name}", i).getField(f"v{cols.index(c)}"))
                inside[c, k] = F.when(F.col(at) > k, value).otherwise(far)
        new += [value.alias(f"{c}_{name}{k}") for (c, k), value in inside.items()]
    return df.select(*base, *new)


def trailing(df: DataFrame, part: Sequence[str], cols: Sequence[str], n: int, out: str, order: Sequence[str] = ORDER) -> DataFrame:
    """Add ``out``: the last ``n`` (two or more) rows of the group up to this one, oldest first.

    Each is a struct of ``cols``; early rows have fewer. What a block's first
    rows lack comes from the last ``n - 1`` rows of the blocks before it, so
    windows run on over the edges of blocks and no group is gathered.
    """
    keys, order, row = [*part, BLK], list(order), F.struct(*cols)
    here = F.collect_list(row).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(1 - n, 0))
    cut = cut_rows(df)
    if cut is None:
        return df.withColumn(out, here)
    ends = cut.withColumn("_q", F.row_number().over(Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order]))).where(F.col("_q") < n)
    ends = ends.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*order, row.alias("_r")))).alias("_t"))
    # The n - 1 blocks before hold at least n - 1 rows.
    before = F.flatten(F.collect_list("_t").over(Window.partitionBy(*part).orderBy(BLK).rowsBetween(1 - n, -1)))
    before = ends.select(*keys, before.alias("_t")).select(*keys, F.transform(_last("_t", n - 1), lambda r: r["_r"]).alias("_before"))
    d = df.join(F.broadcast(kept(before)), keys, "left").withColumn(out, here)
    both = F.concat(F.coalesce("_before", F.array().cast(d.schema[out].dataType)), out)
    return d.withColumn("_before", F.when(F.size(out) < n, both)).withColumn(
        out, F.when(F.size(out) < n, _last("_before", n)).otherwise(F.col(out))).drop("_before")


def _last(array: str, n: int) -> Column:
    """The last ``n`` elements of an array, or all if it has fewer."""
    return F.slice(array, F.greatest(F.lit(1), F.size(array) - n + 1), F.lit(n))


def per_learner(df: DataFrame, table: DataFrame, user: str = "user_id") -> DataFrame:
    """Attach a table with one row per learner to a blocked log.

    The table's row of a cut learner is repeated for each of the learner's
    blocks, so the log's rows stay where they are, in many tasks.
    """
    cut = cut_rows(df)
    if cut is None:
        return df.join(table, user, "left")
    blocks = kept(cut.select(user, BLK).distinct())
    whole_ones = table.join(F.broadcast(blocks.select(user).distinct()), user, "left_anti").withColumn(BLK, F.lit(WHOLE))
    return df.join(whole_ones.unionByName(table.join(F.broadcast(blocks), user)), [user, BLK], "left")


def seeded_hash(key: str | Column, seed: int) -> Column:
    """``md5(seed:key)``: a reproducible random order of keys."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(str(seed)), F.lit(":"), k.cast("string")))


def hash_bucket(h: str | Column, digits: int = 3) -> Column:
    """Leading hex digits of a hash as an int: an order-preserving bucket of it."""
    c = F.col(h) if isinstance(h, str) else h
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("int")


def global_rank(df: DataFrame, order: Sequence[str | Column], bucket: Column,
                out: str = "rank", partition: Sequence[str] = ()) -> DataFrame:
    """0-based position of each row in ``order`` within ``partition``.

    ``bucket`` must not decrease along ``order``. Rows are counted per
    bucket, a running sum over the small bucket table gives each bucket's
    offset, and a row number inside the bucket completes the rank, so no
    single task sorts the whole table.
    """
    partition = list(partition)
    b = "_rb"
    df = df.withColumn(b, bucket)
    counts = df.groupBy(*partition, b).agg(F.count(F.lit(1)).alias("_c"))
    wo = (Window.partitionBy(*partition) if partition else Window).orderBy(b).rowsBetween(UNB, -1)
    offsets = counts.select(*partition, b, F.coalesce(F.sum("_c").over(wo), F.lit(0)).alias("_o"))
    ranked = df.join(offsets, [*partition, b], "left")
    w = Window.partitionBy(*partition, b).orderBy(*order)
    return ranked.withColumn(out, (F.col("_o") + F.row_number().over(w) - 1).cast("long")).drop(b, "_o")


def value_buckets(df: DataFrame, col: str, n: int = 256, rel_error: float = 0.001) -> Column:
    """An order-preserving bucket of a numeric column from approximate quantiles.

    Only ``n`` boundary values reach the driver; the bucket is the number of
    boundaries below the value.
    """
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(col, probs, rel_error)))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(x)) for x in bounds])
    # Number of boundaries below the value: a monotone bucket id.
    return F.size(F.filter(arr, lambda x: x < F.col(col).cast("double")))


def first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER,
               last: bool = True) -> DataFrame:
    """Each group's first or last row in ``order``, as a partial aggregation.

    ``max_by``/``min_by`` combine map-side, so a heavy group never gathers
    in one task.
    """
    cols = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    rec = F.struct(*[F.col(c) for c in cols])
    ordkey = F.struct(*[F.col(c) for c in order])
    return df.groupBy(*keys).agg(pick(rec, ordkey).alias("_r")).select(*keys, "_r.*")


def whole(df: DataFrame, part: Sequence[str], specs: Sequence[tuple[str, str, Column]], order: Sequence[str] = ()) -> DataFrame:
    """Attach aggregates over each whole ``part`` group to its rows.

    ``specs`` holds ``(name, how, expr)`` with ``how`` in ``sum``, ``max``,
    ``min`` and ``count`` (non-NULL values). A group inside one block takes a
    window; groups that cross the edge of a block are combined from partial
    results per block, so a group of any size is never gathered in one task.
    With ``order`` the rows are sorted for a later step over the same groups.
    """
    keys = [*part, BLK]
    w = Window.partitionBy(*keys)
    w = w.orderBy(*order).rowsBetween(UNB, END) if order else w
    first = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    then = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}
    here = {n: first[how](e).over(w) for n, how, e in specs}
    cut = cut_rows(df)
    if cut is None:
        return df.select("*", *[value.alias(n) for n, value in here.items()])
    blocks = cut.groupBy(*keys).agg(*[first[how](e).alias(f"_w_{n}") for n, how, e in specs])
    totals = blocks.groupBy(*part).agg(F.count(F.lit(1)).alias("_blocks"), *[then[how](f"_w_{n}").alias(f"_w_{n}") for n, how, _ in specs])
    out = df.join(F.broadcast(kept(totals.where("_blocks > 1").drop("_blocks"))), list(part), "left")
    return out.select(*df.columns, *[F.coalesce(f"_w_{n}", value).alias(n) for n, value in here.items()])


def lag_by_index(df: DataFrame, part: Sequence[str], idx: str, col: str,
                 lags: Sequence[int], prefix: str, rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``{prefix}{k}`` = ``col`` of the row ``k`` places earlier in the group.

    ``idx`` numbers each group's rows from 1 without gaps. Rows are placed by
    (group, stretch of ``rows`` numbers), and each stretch also receives the last
    rows of the one before it, so a plain window finds far rows and no group is
    gathered in one task. Used for lags that the block edges of
    :func:`neighbors` would carry too many rows for.
    """
    rows = max(rows, max(lags))
    own, last = F.floor((F.col(idx) - 1) / rows), F.pmod(F.col(idx) - 1, F.lit(rows)) >= rows - max(lags)
    placed = df.withColumn("_st", F.explode(F.when(last, F.array(own, own + 1)).otherwise(F.array(own))))
    w = Window.partitionBy(*part, "_st").orderBy(idx)
    found = placed.select("*", *[F.lag(col, int(k)).over(w).alias(f"{prefix}{int(k)}") for k in lags])
    return found.where(F.col("_st") == own).drop("_st")


def global_running_sum(df: DataFrame, order: Sequence[str | Column], bucket: Column, value: str,
                       out: str, partition: Sequence[str] = ()) -> DataFrame:
    """Running sum of ``value`` in ``order`` (current row included), like :func:`global_rank`.

    Per-bucket totals are summed over the small bucket table and added to a
    window sum inside each bucket.
    """
    partition = list(partition)
    b = "_rb"
    df = df.withColumn(b, bucket)
    totals = df.groupBy(*partition, b).agg(F.sum(value).alias("_t"))
    wo = (Window.partitionBy(*partition) if partition else Window).orderBy(b).rowsBetween(UNB, -1)
    offsets = totals.select(*partition, b, F.coalesce(F.sum("_t").over(wo), F.lit(0)).alias("_o"))
    w = Window.partitionBy(*partition, b).orderBy(*order).rowsBetween(UNB, 0)
    return (df.join(offsets, [*partition, b], "left")
              .withColumn(out, F.col("_o") + F.sum(value).over(w)).drop(b, "_o"))
