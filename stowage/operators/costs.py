"""Storage class economics: what would each bucket cost in every option?

An *option* is a (location, storage class) pair; the default price table has
8 of them.  Every priced workspace is one row, and the options are a literal
array expanded inside that row, so no price table is ever joined or shuffled:
per-option tables come from ``explode``, and the cheapest option and the
break-even day are array expressions evaluated within the row.

Money is compared exactly.  Every cost is an integer number of
``1 / (30 * 2^30 * 10^8)`` dollars (``DECIMAL(38,0)``), built from prices in
units of 0.0001 USD, bytes ``B`` and files ``N``:

    slope    = storage_price * B * 10^4                       (per day)
    fees     = (network_out + network_back + retrieval) * B * 30 * 10^4
               + (class_a[type] + class_a[standard]) * N * 30 * 2^30
    cost(d)  = slope * max(d, minimum_days + 1) + fees

so ties such as day 100 for us-central1 standard are found exactly.  Reported
figures are doubles computed from the same formulas.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowage.functions import units as U
from stowage.operators.inventory import bucket_object_counts

WS = ["namespace", "workspace_name"]
DEC = "decimal(38,0)"
PRICE_UNIT = 10 ** 4          # prices are integral in 0.0001 USD
GIB = 2 ** 30
DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class PriceTable:
    """Prices in USD.  Replace any part to price other contracts."""

    locations: tuple[str, ...] = ("us", "us-central1")
    storage_types: tuple[str, ...] = ("standard", "nearline", "coldline", "archive")
    # USD per GiB-month, per location and storage class.
    storage: dict = field(default_factory=lambda: {
        "us": {"standard": 0.026, "nearline": 0.010, "coldline": 0.007, "archive": 0.004},
        "us-central1": {"standard": 0.020, "nearline": 0.010, "coldline": 0.004,
                        "archive": 0.0012},
    })
    # Minimum storage duration in days per storage class.
    minimum_days: dict = field(default_factory=lambda: {
        "standard": 0, "nearline": 30, "coldline": 90, "archive": 365})
    # Retrieval, USD per GiB read back, per storage class.
    retrieval: dict = field(default_factory=lambda: {
        "standard": 0.0, "nearline": 0.01, "coldline": 0.02, "archive": 0.05})
    # Class A (write) operations, USD per 10,000 operations, per storage class.
    class_a: dict = field(default_factory=lambda: {
        "standard": 0.05, "nearline": 0.10, "coldline": 0.10, "archive": 0.50})
    # Class B (read) operations, USD per 10,000 reads.
    class_b: dict = field(default_factory=lambda: {
        "standard": 0.004, "nearline": 0.01, "coldline": 0.05, "archive": 0.50})
    # Network, USD per GiB moved between two different locations (0 within one).
    network_between: float = 0.01
    # Bucket location (as the lookup reports it) -> priced location.
    home_of: dict = field(default_factory=lambda: {"US": "us", "US-CENTRAL1": "us-central1"})
    baseline: tuple[str, str] = ("us", "standard")
    # Early deletion is charged up to day ``minimum_days + floor_offset``; the
    # default of 1 charges one day beyond the class's minimum duration.
    floor_offset: int = 1

    def options(self) -> list[tuple[int, str, str]]:
        """(order, location, storage class): locations first, classes in order."""
        out = []
        for loc in self.locations:
            for st in self.storage_types:
                out.append((len(out), loc, st))
        return out

    def network(self, source: str, destination: str) -> float:
        return 0.0 if source == destination else self.network_between

    def validate(self) -> None:
        """Prices must be whole 0.0001 USD; break-even needs a cheapest baseline."""
        values = [self.network_between, *self.retrieval.values(), *self.class_a.values()]
        values += [p for by_type in self.storage.values() for p in by_type.values()]
        for v in values:
            if Fraction(str(v)) * PRICE_UNIT != int(Fraction(str(v)) * PRICE_UNIT):
                raise ValueError(f"price {v} is not a whole number of 0.0001 USD")
        base_loc, base_type = self.baseline
        if self.minimum_days[base_type] != 0:
            raise ValueError("the baseline class must have no minimum duration")
        base = self.storage[base_loc][base_type]
        for _, loc, st in self.options():
            if (loc, st) != self.baseline and not self.storage[loc][st] < base:
                raise ValueError("every option must store more cheaply than the baseline")


DEFAULT_PRICES = PriceTable()


def units(price: float) -> int:
    return int(Fraction(str(price)) * PRICE_UNIT)


def price_tables(spark: SparkSession, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """The options with their prices, as a small DataFrame for inspection."""
    rows = [(i, loc, st, prices.storage[loc][st], prices.minimum_days[st],
             prices.retrieval[st], prices.class_a[st], prices.class_b[st])
            for i, loc, st in prices.options()]
    return spark.createDataFrame(
        rows, "option_order int, location string, storage_type string, "
              "price_gib_month double, minimum_days int, retrieval_gib double, "
              "class_a_10k double, class_b_10k double")


def home_location(location, prices: PriceTable = DEFAULT_PRICES) -> Column:
    """Priced location of a bucket location; NULL when it cannot be priced."""
    loc = F.col(location) if isinstance(location, str) else location
    expr = None
    for raw, home in prices.home_of.items():
        expr = (F.when(loc == raw, F.lit(home)) if expr is None
                else expr.when(loc == raw, F.lit(home)))
    return expr


def bucket_homes(workspaces: DataFrame, bucket_usage: DataFrame, bucket_locations: DataFrame,
                 prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """One row per workspace: bucket, usage, location and home; what is unknown stays NULL."""
    usage = bucket_usage.select(*WS, "usage_bytes").dropDuplicates(WS)
    found = (workspaces.select(*WS, "bucket_name").join(usage, WS, "left")
             .join(bucket_locations.select("bucket_name", "location"), "bucket_name", "left"))
    return found.withColumn("home", home_location("location", prices))


def cost_inputs(workspaces: DataFrame, bucket_usage: DataFrame, bucket_locations: DataFrame,
                objects: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """One row per workspace: usage, object counts, location and home.

    Usage rows repeated for a workspace are copies; missing usage or location
    stay NULL.  Only the object counts touch object-sized data, as one
    aggregate per bucket.
    """
    homes = bucket_homes(workspaces, bucket_usage, bucket_locations, prices)
    out = homes.join(bucket_object_counts(objects), "bucket_name", "left")
    return out.select(*WS, "bucket_name", "usage_bytes",
                      F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
                      F.coalesce("n_files_without_logs", F.lit(0)).cast("bigint")
                      .alias("n_files_without_logs"),
                      "location", "home")


def workspace_information(inputs: DataFrame) -> DataFrame:
    """Bucket size, file counts, location and current cost per workspace.

    The reported cost prices decimal gigabytes at 0.026, the actual cost
    binary gibibytes at the same rate, whatever the location.
    """
    gb, gib = U.gigabytes("usage_bytes"), U.gibibytes("usage_bytes")
    return inputs.select(*WS, F.col("bucket_name").alias("bucket"), gb.alias("gb"),
                         gib.alias("gib"), (gb * F.lit(0.026)).alias("reported_monthly_cost"),
                         (gib * F.lit(0.026)).alias("actual_monthly_cost"), "n_files",
                         "n_files_without_logs", "location", "home")


def priced_workspaces(inputs: DataFrame) -> DataFrame:
    """Workspaces that can be priced: usage known and home location priced."""
    return inputs.where(F.col("usage_bytes").isNotNull() & F.col("home").isNotNull())


def _option_array(prices: PriceTable) -> Column:
    """The options as a literal array of structs, including exact units."""
    structs = []
    for i, loc, st in prices.options():
        structs.append(F.struct(
            F.lit(i).alias("option_order"), F.lit(loc).alias("option_location"),
            F.lit(st).alias("storage_type"),
            F.lit(prices.storage[loc][st]).alias("price"),
            F.lit(units(prices.storage[loc][st])).cast("bigint").alias("price_units"),
            F.lit(prices.minimum_days[st]).alias("minimum_days"),
            F.lit(prices.minimum_days[st] + prices.floor_offset).alias("floor_day"),
            F.lit(prices.retrieval[st]).alias("retrieval"),
            F.lit(units(prices.retrieval[st])).cast("bigint").alias("retrieval_units"),
            F.lit(prices.class_a[st]).alias("class_a"),
            F.lit(units(prices.class_a[st])).cast("bigint").alias("class_a_units")))
    return F.array(*structs)


def _network(a: Column, b: Column, prices: PriceTable, exact: bool) -> Column:
    between = units(prices.network_between) if exact else prices.network_between
    same = 0 if exact else 0.0
    return F.when(a == b, F.lit(same)).otherwise(F.lit(between))


def _fee_parts(o: Column, gib: Column, n: Column, home: Column, prices: PriceTable) -> dict:
    """The five one-time fee parts of option ``o`` (a struct), in dollars."""
    std = prices.class_a[prices.baseline[1]]
    loc = o["option_location"]
    return {
        "archive_network": _network(home, loc, prices, False) * gib,
        "archive_operations": o["class_a"] * n / F.lit(10000.0),
        "retrieval_network": _network(loc, home, prices, False) * gib,
        "retrieval_operations": F.lit(std) * n / F.lit(10000.0),
        "retrieval_fee": o["retrieval"] * gib,
    }


def _fees_total(o: Column, gib: Column, n: Column, home: Column, prices: PriceTable) -> Column:
    p = _fee_parts(o, gib, n, home, prices)
    archive = p["archive_network"] + p["archive_operations"]
    retrieval = p["retrieval_network"] + p["retrieval_operations"] + p["retrieval_fee"]
    return archive + retrieval


def _exact_slope(o: Column, b: Column) -> Column:
    return o["price_units"].cast(DEC) * b * F.lit(PRICE_UNIT).cast(DEC)


def _exact_fees(o: Column, b: Column, n: Column, home: Column, prices: PriceTable) -> Column:
    loc = o["option_location"]
    net = (_network(home, loc, prices, True) + _network(loc, home, prices, True)).cast(DEC)
    std = units(prices.class_a[prices.baseline[1]])
    return ((net + o["retrieval_units"].cast(DEC)) * b
            * F.lit(DAYS_PER_MONTH * PRICE_UNIT).cast(DEC)
            + (o["class_a_units"] + F.lit(std)).cast(DEC) * n
            * F.lit(DAYS_PER_MONTH * GIB).cast(DEC))


def _exact_cost(o: Column, b: Column, n: Column, home: Column, day: Column,
                prices: PriceTable) -> Column:
    """cost(d) in exact units: slope x max(d, floor) + fees."""
    return (_exact_slope(o, b) * F.greatest(day, o["floor_day"]).cast(DEC)
            + _exact_fees(o, b, n, home, prices))


def _row_terms():
    gib = U.gibibytes("usage_bytes")
    n = F.col("n_files").cast("double")
    b = F.col("usage_bytes").cast(DEC)
    nd = F.col("n_files").cast(DEC)
    return gib, n, b, nd, F.col("home")


def option_rows(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """One row per priced workspace and option, with its prices and fees.

    Adds ``gib``, the option's prices, the five fee parts and their totals as
    doubles, and the exact ``slope_units``/``fees_units``.
    """
    prices.validate()
    gib, n, b, nd, home = _row_terms()
    o = F.col("o")
    parts = _fee_parts(o, gib, n, home, prices)
    rows = priced.select("*", F.explode(_option_array(prices)).alias("o"))
    rows = rows.select(*priced.columns, "o.*", gib.alias("gib"),
                       *[v.alias(k) for k, v in parts.items()],
                       _exact_slope(o, b).alias("slope_units"),
                       _exact_fees(o, b, nd, home, prices).alias("fees_units"))
    return (rows.withColumn("archive_total", F.col("archive_network") + F.col("archive_operations"))
            .withColumn("retrieval_total", F.col("retrieval_network")
                        + F.col("retrieval_operations") + F.col("retrieval_fee"))
            .withColumn("fees_total", F.col("archive_total") + F.col("retrieval_total")))


def _out(o: DataFrame, *cols) -> DataFrame:
    return o.select(*WS, F.col("option_location").alias("location"), "storage_type", *cols)


def storage_costs(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Monthly (price x GiB) and daily (monthly / 30) storage cost per option."""
    o = option_rows(priced, prices)
    monthly = F.col("price") * F.col("gib")
    return _out(o, monthly.alias("monthly_cost"), (monthly / F.lit(30.0)).alias("daily_cost"))


def network_costs(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Cost of moving each bucket between every ordered pair of locations."""
    pairs = F.array(*[F.struct(F.lit(a).alias("source"), F.lit(b).alias("destination"),
                               F.lit(prices.network(a, b)).alias("rate"))
                      for a in prices.locations for b in prices.locations])
    rows = priced.select(*WS, U.gibibytes("usage_bytes").alias("gib"),
                         F.explode(pairs).alias("p"))
    return rows.select(*WS, "p.source", "p.destination",
                       (F.col("p.rate") * F.col("gib")).alias("cost"))


def operation_costs(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Class A cost of writing every file into each storage class, with and without logs."""
    types = F.array(*[F.struct(F.lit(st).alias("storage_type"),
                               F.lit(prices.class_a[st]).alias("rate"))
                      for st in prices.storage_types])
    rows = priced.select(*WS, "n_files", "n_files_without_logs", F.explode(types).alias("t"))
    return rows.select(
        *WS, "t.storage_type",
        (F.col("t.rate") * F.col("n_files").cast("double") / F.lit(10000.0)).alias("cost"),
        (F.col("t.rate") * F.col("n_files_without_logs").cast("double") / F.lit(10000.0))
        .alias("cost_without_logs"))


def retrieval_costs(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Cost of reading each bucket back out of each storage class."""
    types = F.array(*[F.struct(F.lit(st).alias("storage_type"),
                               F.lit(prices.retrieval[st]).alias("rate"))
                      for st in prices.storage_types])
    rows = priced.select(*WS, U.gibibytes("usage_bytes").alias("gib"),
                         F.explode(types).alias("t"))
    return rows.select(*WS, "t.storage_type", (F.col("t.rate") * F.col("gib")).alias("cost"))


def transfer_fees(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """One-time fees of archiving into each option and retrieving again."""
    o = option_rows(priced, prices)
    return _out(o, "archive_network", "archive_operations", "retrieval_network",
                "retrieval_operations", "retrieval_fee", "archive_total", "retrieval_total",
                "fees_total")


def cost_curve(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES, scale: str = "day",
               minimum_duration: bool = False, fees: bool = False,
               horizon: int | None = None) -> DataFrame:
    """Cumulative cost per option over days 1-550 or months 1-19.

    * ``scale="month"``: month x price x GiB;
    * ``scale="day"``: day x price x GiB / 30, optionally charging at least the
      class's minimum duration (``minimum_duration``: price x GiB / 30 x
      max(day, minimum days + ``floor_offset``)) and adding the one-time fees
      (``fees``).
    """
    o = option_rows(priced, prices)
    if scale == "month":
        n = horizon or 19
        o = o.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(n))))
        return _out(o, F.col("month").cast("int"),
                    (F.col("month") * F.col("price") * F.col("gib")).alias("cost"))
    n = horizon or 550
    o = o.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(n))))
    if minimum_duration:
        cost = F.col("price") * F.col("gib") / F.lit(30.0) * F.greatest(F.col("day"),
                                                                        F.col("floor_day"))
    else:
        cost = F.col("day") * F.col("price") * F.col("gib") / F.lit(30.0)
    if fees:
        cost = cost + F.col("fees_total")
    return _out(o, F.col("day").cast("int"), cost.alias("cost"))


def total_cost_value(price: Column, gib: Column, floor_day: Column, fees_total: Column,
                     day: Column) -> Column:
    return price * gib / F.lit(30.0) * F.greatest(day, floor_day) + fees_total


RECOMMENDATION_DAYS = (7, 15, 30, 45, 60, 90, 120, 150, 180, 270, 360, 540)


def recommend_storage(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES,
                      days=RECOMMENDATION_DAYS) -> DataFrame:
    """Cheapest option for keeping each bucket ``days`` days, exactly compared.

    Ties go to the earlier option.  The arg-min runs over the literal option
    array inside each row, so there is no join and no shuffle.  ``stay_cost``
    is the baseline's storage alone (no fees); ``difference`` = total_cost -
    stay_cost, which may be positive when moving never pays.
    """
    prices.validate()
    base_price = prices.storage[prices.baseline[0]][prices.baseline[1]]
    gib, n, b, nd, home = _row_terms()
    opts = _option_array(prices)
    rows = priced.select(*WS, "usage_bytes", "n_files", "home",
                         F.explode(F.array(*[F.lit(d) for d in days])).alias("days"))
    day = F.col("days")
    best = F.array_min(F.transform(opts, lambda o: F.struct(
        _exact_cost(o, b, nd, home, day, prices).alias("exact"),
        o["option_order"].alias("option_order"))))
    rows = rows.withColumn("chosen", F.element_at(opts, best["option_order"] + 1))
    c = F.col("chosen")
    total = total_cost_value(c["price"], gib, c["floor_day"],
                             _fees_total(c, gib, n, home, prices), day)
    stay = F.lit(base_price) * gib / F.lit(30.0) * day
    return rows.select(*WS, day.cast("int").alias("days"),
                       c["option_location"].alias("location"), c["storage_type"].alias("storage_type"),
                       total.alias("total_cost"), stay.alias("stay_cost"),
                       (total - stay).alias("difference"))


def archive_savings(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES,
                    days: int = 365) -> DataFrame:
    """What keeping each bucket ``days`` days in its cheapest option saves.

    The cheapest option (exactly compared, fees and minimum durations
    included) against staying in the baseline without fees, with the day
    from which that option breaks even; both come from row-local arithmetic
    and one equi-join on workspace and option.
    """
    rec = recommend_storage(priced, prices, days=(days,))
    be = break_even_days(priced, prices)
    out = rec.join(be, [*WS, "location", "storage_type"], "left")
    return out.select(*WS, "location", "storage_type", "total_cost", "stay_cost",
                      (F.col("stay_cost") - F.col("total_cost")).alias("saving"),
                      "break_even_day")


def _ceil_div_days(num: str, den: str, horizon: int) -> Column:
    """Least day d >= 1 with d * den >= num (den > 0), or NULL past ``horizon``."""
    n, d = F.col(num), F.col(den)
    return (F.when(n <= F.lit(0).cast(DEC), F.lit(1).cast("bigint"))
            .when(n > d * F.lit(horizon).cast(DEC), F.lit(None).cast("bigint"))
            .otherwise(F.expr(f"({num} + {den} - 1) div {den}")))


def break_even_days(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES,
                    horizon: int = 550) -> DataFrame:
    """First day each option costs no more than the baseline, else NULL.

    Closed form, exact: g(d) = cost(d) - baseline(d) never increases (every
    option stores more cheaply than the baseline, whose floor is day 1), so
    the answer is max(1, ceil((slope*floor + fees - fees0) / slope0),
    ceil((fees - fees0) / (slope0 - slope))), or NULL beyond ``horizon``.
    An empty bucket (no slope) breaks even on day 1 iff its fees are no higher.
    The baseline comes from the same row, so nothing is joined.
    """
    prices.validate()
    gib, n, b, nd, home = _row_terms()
    options = prices.options()
    base_index = [i for i, loc, st in options if (loc, st) == prices.baseline][0]
    opts = _option_array(prices)
    base = F.element_at(opts, base_index + 1)
    rows = priced.select(*WS, "usage_bytes", "n_files", "home",
                         F.explode(F.filter(opts, lambda o: o["option_order"] != base_index))
                         .alias("o"))
    o = F.col("o")
    rows = rows.select(
        *WS, F.col("o.option_location").alias("location"), F.col("o.storage_type"),
        _exact_slope(o, b).alias("_s"), _exact_fees(o, b, nd, home, prices).alias("_f"),
        o["floor_day"].cast(DEC).alias("_floor"),
        _exact_slope(base, b).alias("_s0"), _exact_fees(base, b, nd, home, prices).alias("_f0"))
    rows = rows.withColumn("_n1", F.col("_s") * F.col("_floor") + F.col("_f") - F.col("_f0")) \
        .withColumn("_n2", F.col("_f") - F.col("_f0")) \
        .withColumn("_d2", F.col("_s0") - F.col("_s"))
    d1 = _ceil_div_days("_n1", "_s0", horizon)
    d2 = _ceil_div_days("_n2", "_d2", horizon)
    nonempty = F.when(d1.isNotNull() & d2.isNotNull(), F.greatest(F.lit(1).cast("bigint"), d1, d2))
    zero = F.lit(0).cast(DEC)
    day = F.when(F.col("_s0") == zero,
                 F.when(F.col("_f") <= F.col("_f0"), F.lit(1).cast("bigint"))).otherwise(nonempty)
    return rows.select(*WS, "location", "storage_type", day.cast("int").alias("break_even_day"))


def scan_break_even_days(curve: DataFrame, prices: PriceTable = DEFAULT_PRICES) -> DataFrame:
    """Break-even days by scanning an exact total-cost curve (for checking).

    ``curve`` has WS, location, storage_type, day and an exact ``exact`` cost.
    """
    base_loc, base_type = prices.baseline
    base = curve.where((F.col("location") == base_loc) & (F.col("storage_type") == base_type)) \
        .select(*WS, "day", F.col("exact").alias("_base"))
    rest = curve.where(~((F.col("location") == base_loc) & (F.col("storage_type") == base_type)))
    j = rest.join(base, [*WS, "day"])
    return j.groupBy(*WS, "location", "storage_type").agg(
        F.min(F.when(F.col("exact") <= F.col("_base"), F.col("day"))).cast("int")
        .alias("break_even_day"))


def exact_cost_curve(priced: DataFrame, prices: PriceTable = DEFAULT_PRICES,
                     horizon: int = 550) -> DataFrame:
    """Exact total cost per option and day (units of 1/(30*2^30*10^8) USD)."""
    gib, n, b, nd, home = _row_terms()
    o = F.col("o")
    rows = priced.select(*WS, "usage_bytes", "n_files", "home",
                         F.explode(_option_array(prices)).alias("o"),
                         F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("day"))
    return rows.select(*WS, F.col("o.option_location").alias("location"),
                       F.col("o.storage_type"), "day",
                       _exact_cost(o, b, nd, home, F.col("day"), prices).alias("exact"))
