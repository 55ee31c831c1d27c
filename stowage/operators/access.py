"""What stored files are read for, and which storage class that makes cheapest.

A year's cost of keeping bytes in a class is storage, retrieval of what is read and a fee
for each read.  Costs are compared as whole numbers of ``1 / (2^30 * 10^8)`` dollars, so
that ties are ties.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowage.functions import times as T
from stowage.functions import units as U
from stowage.operators.costs import DEC, DEFAULT_PRICES, GIB, PRICE_UNIT, WS, PriceTable, units
from stowage.operators.inventory import distinct_objects

# Answers that sent a file or a part of it.
SENT = (200, 206)
_DOLLAR = float(GIB * PRICE_UNIT ** 2)
_OPERATIONS = 10_000  # prices of operations are for so many


def reads_of_year(object_reads: DataFrame, until: str) -> DataFrame:
    """Reads that were answered in the calendar year before ``until``.

    ``until`` is an instant as text, e.g. ``2025-01-15T00:00:00Z``.
    """
    end = T.utc_instant(until)
    start = T.utc_instant(f"{int(until[:4]) - 1}{until[4:]}")
    return object_reads.where(F.col("status").isin(*SENT) & (F.col("read_time") >= start) & (F.col("read_time") < end))


def yearly_reads(object_reads: DataFrame, key: str, until: str) -> DataFrame:
    """``n_reads`` and ``bytes_read`` per ``key`` in the year before ``until``, see ``reads_of_year``.

    A read that was delivered twice counts once.
    """
    return reads_of_year(object_reads, until).select("read_id", key, "bytes_sent").distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("n_reads"), F.coalesce(F.sum("bytes_sent"), F.lit(0)).alias("bytes_read"))


def _exact(price: float, number: Column | int, per: int) -> Column:
    """``price`` for each ``per`` of ``number``, in exact units."""
    return F.lit(units(price) * (GIB * PRICE_UNIT // per)).cast(DEC) * F.lit(number).cast(DEC)


def _yearly(prices: PriceTable, home: str, kind: str, size: Column, n_reads: Column, bytes_read: Column) -> tuple[Column, Column]:
    """Exact yearly cost of storing and of reading in one class."""
    reading = _exact(prices.retrieval[kind], bytes_read, GIB) + _exact(prices.class_b[kind], n_reads, _OPERATIONS)
    return _exact(prices.storage[home][kind], size, GIB) * 12, reading


def _by_home(prices: PriceTable, make) -> Column:
    return F.coalesce(*[F.when(F.col("home") == home, make(home)) for home in prices.locations])


def storage_class_plan(objects: DataFrame, object_reads: DataFrame, homes: DataFrame, until: str,
                       prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """For every file of known size, the class in which next year costs least if reads repeat.

    Moving a file costs one write in the new class and its retrieval from the present one.
    Of equally cheap classes the present one wins, then the first in the price table.
    ``homes`` is ``costs.bucket_homes``; buckets without usage or priced home are left out.
    """
    files = distinct_objects(objects.select("bucket_name", "path", "size_bytes", "storage_class")).where(
        F.col("size_bytes").isNotNull() & F.col("storage_class").isin([kind.upper() for kind in prices.storage_types]))
    priced = homes.where("usage_bytes is not null and home is not null").select("bucket_name", "home")
    read = files.join(priced, "bucket_name").join(yearly_reads(object_reads, "path", until), "path", "left").fillna(
        0, ["n_reads", "bytes_read"])
    size, present = F.col("size_bytes"), F.lower("storage_class")

    def cost(home: str, order: int, kind: str) -> Column:
        storing, reading = _yearly(prices, home, kind, size, F.col("n_reads"), F.col("bytes_read"))
        leaving = F.coalesce(*[F.when(present == k, _exact(prices.retrieval[k], size, GIB)) for k in prices.storage_types])
        moving = _exact(prices.class_a[kind], 1, _OPERATIONS) + leaving
        return F.struct((storing + reading + F.when(present == kind, 0).otherwise(moving)).alias("cost"),
                        (present != kind).alias("moves"), F.lit(order).alias("order"), F.lit(kind.upper()).alias("kind"))

    costs = _by_home(prices, lambda home: F.array(*[cost(home, *k) for k in enumerate(prices.storage_types)]))
    best = F.array_min("costs")
    stay = F.filter("costs", lambda c: ~c["moves"])[0]
    return read.withColumn("costs", costs).select(
        "bucket_name", "path", "storage_class", "n_reads", best["kind"].alias("new_class"),
        ((stay["cost"] - best["cost"]).cast("double") / _DOLLAR).alias("yearly_saving"))


def retrieval_forecast(object_reads: DataFrame, homes: DataFrame, until: str,
                       prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Next year's cost of each workspace's bucket in every class at its home, if reads repeat."""
    reads = yearly_reads(object_reads, "bucket_name", until)
    read = homes.where("usage_bytes is not null and home is not null").join(reads, "bucket_name", "left").fillna(
        0, ["n_reads", "bytes_read"])

    def cost(home: str, order: int, kind: str) -> Column:
        storing, reading = _yearly(prices, home, kind, F.col("usage_bytes"), F.col("n_reads"), F.col("bytes_read"))
        return F.struct((storing + reading).alias("total"), F.lit(order).alias("order"), F.lit(kind).alias("storage_type"),
                        reading.alias("reading"), storing.alias("storing"))

    costs = _by_home(prices, lambda home: F.array(*[cost(home, *k) for k in enumerate(prices.storage_types)]))
    rows = read.withColumn("costs", costs).withColumn("best", F.array_min("costs")["order"]).select(
        *WS, "n_reads", U.gibibytes("bytes_read").alias("read_gib"), "best", F.inline("costs"))

    def dollars(name: str) -> Column:
        return F.col(name).cast("double") / _DOLLAR

    return rows.select(*WS, "storage_type", "n_reads", "read_gib", dollars("reading").alias("read_cost"),
                       dollars("storing").alias("storage_cost"), dollars("total").alias("total_cost"),
                       (F.col("order") == F.col("best")).alias("cheapest"))


def idle_files(objects: DataFrame, totals: DataFrame, snapshot: str) -> DataFrame:
    """Every listed file with its reads (``totals`` per path) and the whole days since it was last in use."""
    files = distinct_objects(objects.select("path", "size_bytes", "time_created"))
    used = F.greatest("last_read_time", "time_created")  # passes over nulls
    idle = F.floor((F.unix_micros(T.utc_instant(snapshot)) - F.unix_micros(used)) / (T.SECONDS_PER_DAY * 1_000_000))
    return files.join(totals, "path", "left").select(
        "path", "size_bytes", F.coalesce("n_reads", F.lit(0)).alias("n_reads"),
        F.coalesce("bytes_read", F.lit(0)).alias("bytes_read"), "last_read_time",
        F.greatest(idle, F.lit(0)).cast("int").alias("idle_days"))
