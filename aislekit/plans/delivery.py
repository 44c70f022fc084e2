"""End-to-end delivery jobs over a folder of raw tables.

Written tables (registry, daily mart, store mart) live under one output
root. Every load replaces whole day partitions, so each job can be rerun or
restarted after a failed step and converges to the same tables:

1. the registry is refreshed first (its days in the range are recomputed
   against the registry outside the range);
2. the marts are rebuilt for the range, reading the registry back;
3. requested days that come out empty are cleared.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from aislekit.functions.rules import between_days, day_range
from aislekit.operators import mart as M
from aislekit.operators.checks import mart_input_checks, partition_audit
from aislekit.operators.eligibility import FLAG_COLUMNS
from aislekit.operators.joins import fits_broadcast
from aislekit.operators.registry import (
    REGISTRY_COLUMNS,
    REGISTRY_SCHEMA,
    first_orders_history,
    history_keys,
    registry_as_of,
    registry_increment,
)
from aislekit.operators.versions import compare_versions
from aislekit.session import new_run_dir
from aislekit.sources.sinks import overwrite_table, read_partitioned, replace_partitions, table_exists
from aislekit.sources.tables import MartInputs, event_day_span, order_day_max


# What tells mart rows apart; users with several first-seen dates have a row for each.
MART_KEYS = (*M.JOIN_KEYS, "city", "min_date_overall")


@dataclass(frozen=True)
class MartTables:
    """Locations of the written delivery tables."""

    root: str

    @property
    def registry(self) -> str:
        return f"{self.root}/first_orders"

    @property
    def daily_mart(self) -> str:
        return f"{self.root}/daily_mart"

    @property
    def daily_mart_user_launch(self) -> str:
        return f"{self.root}/daily_mart_user_launch"

    @property
    def store_mart(self) -> str:
        return f"{self.root}/store_mart"


_STRINGS = ArrayType(StringType())
_FIELD_TYPES = {
    "event_date": DateType(),
    "device_id_arr": ArrayType(DecimalType(20, 0)),
    "first_order_dt": DateType(),
    "min_date_overall": DateType(),
    **{c: DecimalType(18, 3) for c in ("money_paid", "margin_paid", "cm2_amt", "dct_amt", "dct_promo_amt", "net_revenue")},
    **{c: IntegerType() for c in FLAG_COLUMNS},
    **{
        c: _STRINGS
        for c in (
            "ab_arr",
            "loyalty_card_id_arr",
            "order_arr",
            "coupon_arr",
            "product_arr",
            "order_id_app_arr",
            "first_order_id_arr",
        )
    },
}


def mart_schema(opts: M.MartOptions) -> StructType:
    cols = M.mart_columns(opts)
    data = [c for c in cols if c != "event_date"] + ["event_date"]
    return StructType([StructField(c, _FIELD_TYPES.get(c, StringType())) for c in data])


# --- Registry ---------------------------------------------------------------


def read_registry(spark: SparkSession, tables: MartTables) -> DataFrame:
    return read_partitioned(spark, tables.registry, REGISTRY_SCHEMA, REGISTRY_COLUMNS)


def seed_registry(
    spark: SparkSession, inputs: MartInputs, tables: MartTables, cutoff: dt.date | None
) -> DataFrame:
    """Replace the whole registry with the first orders up to ``cutoff``."""
    overwrite_table(first_orders_history(inputs.orders, cutoff), tables.registry, "first_order_dt")
    return read_registry(spark, tables)


def refresh_registry(
    spark: SparkSession, inputs: MartInputs, tables: MartTables, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Register first-time keys of days [lo, hi]; seeds the registry if absent.

    The history (registry partitions before ``lo``) is read in place: the
    dynamic overwrite only replaces partitions in [lo, hi], which the
    partition-pruned history read never touches."""
    if not table_exists(spark, tables.registry):
        return seed_registry(spark, inputs, tables, hi)
    known = history_keys(read_registry(spark, tables), lo)
    fresh = registry_increment(inputs.orders, known, lo, hi)
    replace_partitions(fresh, tables.registry, "first_order_dt", day_range(lo, hi))
    return registry_as_of(read_registry(spark, tables), hi)


# --- Marts ------------------------------------------------------------------


def run_users(spark: SparkSession, day_inputs: MartInputs) -> DataFrame | None:
    """The users of a short run, found and written once for all its marts and
    marked for broadcast; None when they are too many for that."""
    path = new_run_dir(spark, "active_users")
    M.active_users(day_inputs.orders, day_inputs.events).write.parquet(path)
    users = spark.read.schema("user_id string").parquet(path)
    return F.broadcast(users) if fits_broadcast(users) else None


def build_mart(
    spark: SparkSession,
    inputs: MartInputs,
    tables: MartTables,
    lo: dt.date,
    hi: dt.date,
    opts: M.MartOptions = M.DAILY,
    path: str | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Rebuild mart days [lo, hi] from the registry as it stands, replacing
    those partitions; returns the rows read back. With the run's ``users``,
    registry and first-seen dates are narrowed to them during their scans, so
    that a short run doesn't shuffle the whole tables."""
    path = path or (tables.store_mart if opts.store_level else tables.daily_mart)
    rows = rows_of_days(spark, inputs, tables, lo, hi, opts, users)
    replace_partitions(rows, path, "event_date", day_range(lo, hi), sort_within=M.MART_SORT)
    return read_mart(spark, path, opts).where(between_days("event_date", lo, hi))


def rows_of_days(
    spark: SparkSession, inputs: MartInputs, tables: MartTables, lo: dt.date, hi: dt.date, opts: M.MartOptions, users: DataFrame | None = None
) -> DataFrame:
    day_inputs = inputs.days(lo, hi)
    own = lambda table: table if users is None else table.join(users, "user_id", "left_semi")
    return M.mart_rows(
        day_inputs.orders,
        day_inputs.economics,
        day_inputs.events,
        registry_as_of(own(read_registry(spark, tables)), hi),
        own(inputs.first_seen),
        inputs.blocked_users,
        opts,
        inputs.stores,
        day_inputs.launches,
    )


def build_launch_versions(spark: SparkSession, inputs: MartInputs, tables: MartTables, lo: dt.date, hi: dt.date) -> tuple[DataFrame, DataFrame]:
    """Rebuild days [lo, hi] of the daily mart with either meaning of the launch
    flag. The rows are worked out once, with both flags, and stored by day."""
    days = day_range(lo, hi)
    rows = rows_of_days(spark, inputs, tables, lo, hi, replace(M.DAILY_USER_LAUNCH, both_launch_flags=True))
    stored = new_run_dir(spark, "mart_rows")
    replace_partitions(rows, stored, "event_date", days, sort_within=M.MART_SORT)
    both = read_partitioned(spark, stored, rows.schema, rows.columns)
    versions = {tables.daily_mart: both.withColumn("app_launch_flg", F.col("group_launch_flg")), tables.daily_mart_user_launch: both}
    for path, version in versions.items():
        replace_partitions(version.drop("group_launch_flg"), path, "event_date", days, sort_within=M.MART_SORT, clustered=True)
    old, new = (read_mart(spark, path).where(between_days("event_date", lo, hi)) for path in versions)
    return old, new


def read_mart(spark: SparkSession, path: str, opts: M.MartOptions = M.DAILY) -> DataFrame:
    return read_partitioned(spark, path, mart_schema(opts), M.mart_columns(opts))


def run_mart(
    spark: SparkSession,
    inputs: MartInputs,
    tables: MartTables,
    lo: dt.date,
    hi: dt.date,
    opts: M.MartOptions = M.DAILY,
    path: str | None = None,
) -> DataFrame:
    """Registry first, then the mart, for days [lo, hi]."""
    refresh_registry(spark, inputs, tables, lo, hi)
    return build_mart(spark, inputs, tables, lo, hi, opts, path)


def refresh_days(ds: dt.date, today: dt.date, lookback: int = 6) -> list[dt.date]:
    """Days a scheduled run rebuilds: the last ``lookback`` days up to ``ds``,
    or only ``ds`` when it is replayed more than a day after it."""
    if ds + dt.timedelta(days=1) < today:
        return [ds]
    return day_range(ds - dt.timedelta(days=lookback - 1), ds)


def lookback_refresh(
    spark: SparkSession,
    inputs: MartInputs,
    tables: MartTables,
    ds: dt.date,
    today: dt.date,
    lookback: int = 6,
) -> DataFrame:
    """The scheduled daily run: over rows loaded before ``today``, refresh the
    registry, the daily mart and the store mart for the lookback days."""
    visible = inputs.loaded_before(today)
    days = refresh_days(ds, today, lookback)
    lo, hi = days[0], days[-1]
    refresh_registry(spark, visible, tables, lo, hi)
    users = run_users(spark, visible.days(lo, hi))
    daily = build_mart(spark, visible, tables, lo, hi, M.DAILY, tables.daily_mart, users)
    build_mart(spark, visible, tables, lo, hi, M.STORE, tables.store_mart, users)
    return daily


def range_backfill(
    spark: SparkSession, inputs: MartInputs, tables: MartTables, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Rebuild registry and daily mart for [lo, hi] from every loaded row."""
    return run_mart(spark, inputs, tables, lo, hi, M.DAILY)


# --- Jobs over a folder of tables (defaults: the whole span of the data) -----


def day_span(inputs: MartInputs, lo: dt.date | None = None, hi: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The given days; by default the first and last day of events and orders."""
    if lo is None or hi is None:
        spans = [event_day_span(inputs.events), event_day_span(inputs.orders.select(F.col("created_dt").alias("event_date")))]
        lo = lo or min(first for first, _ in spans if first)
        hi = hi or max(last for _, last in spans if last)
    return lo, hi


def _tables(spark: SparkSession, out: str | None, name: str) -> MartTables:
    return MartTables(out or new_run_dir(spark, name))


def daily_mart_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    return run_mart(spark, inputs, _tables(spark, out, "daily_mart"), lo, hi, M.DAILY)


def daily_mart_user_launch_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    tables = _tables(spark, out, "daily_mart_user_launch")
    return run_mart(spark, inputs, tables, lo, hi, M.DAILY_USER_LAUNCH, tables.daily_mart_user_launch)


def store_mart_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    return run_mart(spark, inputs, _tables(spark, out, "store_mart"), lo, hi, M.STORE)


def store_mart_money_by_store_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    """The dark-store mart with each store's own money, safe to add up."""
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    return run_mart(spark, inputs, _tables(spark, out, "store_mart_money"), lo, hi, replace(M.STORE, money_by_store=True))


def mart_version_compare_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    """Write the mart with either meaning of the launch flag, and compare the
    written tables day by day."""
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    tables = _tables(spark, out, "mart_versions")
    refresh_registry(spark, inputs, tables, lo, hi)
    old, new = build_launch_versions(spark, inputs, tables, lo, hi)
    return compare_versions(old, new, MART_KEYS)


def lookback_refresh_job(spark, base, ds=None, today=None, out=None) -> DataFrame:
    inputs = MartInputs.from_folder(spark, base)
    if ds is None:
        ds = event_day_span(inputs.events)[1]
    today = today or ds + dt.timedelta(days=1)
    return lookback_refresh(spark, inputs, _tables(spark, out, "lookback_refresh"), ds, today)


def range_backfill_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    return range_backfill(spark, inputs, _tables(spark, out, "range_backfill"), lo, hi)


def archive_backfill(
    spark: SparkSession, archive: MartInputs, live_events: DataFrame, tables: MartTables, lo: dt.date, hi: dt.date
) -> DataFrame:
    """Rebuild registry and mart for [lo, hi] from archived events; launches are
    those that the live events hold, from any service."""
    inputs = replace(archive, launches=live_events)
    return run_mart(spark, inputs, tables, lo, hi, M.DAILY_USER_LAUNCH, tables.daily_mart_user_launch)


def partition_audit_job(spark, base, lo=None, hi=None, requested=None, out=None) -> DataFrame:
    """Write the daily mart for [lo, hi], then count rows of requested days
    (default: every day of the range, a repeat, and one day either side)."""
    inputs = MartInputs.from_folder(spark, base)
    lo, hi = day_span(inputs, lo, hi)
    tables = _tables(spark, out, "partition_audit")
    run_mart(spark, inputs, tables, lo, hi, M.DAILY)
    if requested is None:
        one = dt.timedelta(days=1)
        requested = [lo - one, *day_range(lo, hi), hi, hi + one]
    return partition_audit(spark, read_mart(spark, tables.daily_mart), requested)


def first_orders_history_job(spark, base, cutoff=None, out=None) -> DataFrame:
    """Seed the registry table from all orders up to ``cutoff`` (default: the
    last order day) and return it as written."""
    inputs = MartInputs.from_folder(spark, base)
    cutoff = cutoff or order_day_max(inputs.orders)
    return seed_registry(spark, inputs, _tables(spark, out, "first_orders_history"), cutoff)


def first_orders_incremental_job(spark, base, lo=None, hi=None, out=None) -> DataFrame:
    """Seed the registry up to ``lo - 1``, then register the keys of [lo, hi]
    (default: the last 14 days of the data, the seed covering the rest)."""
    inputs = MartInputs.from_folder(spark, base)
    last = order_day_max(inputs.orders)
    hi = hi or last
    lo = lo or hi - dt.timedelta(days=13)
    tables = _tables(spark, out, "first_orders_incremental")
    seed_registry(spark, inputs, tables, lo - dt.timedelta(days=1))
    return refresh_registry(spark, inputs, tables, lo, hi)


def mart_input_checks_job(spark, base) -> DataFrame:
    i = MartInputs.from_folder(spark, base)
    return mart_input_checks(i.events, i.orders, i.economics, i.first_seen)
