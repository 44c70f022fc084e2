"""The daily delivery mart: order rollup outer-joined to event groups,
enriched with first-order data and first-seen dates.

Plan shape: events and orders are each shuffled once, by user. Their groups,
the outer join of the two and the join with all that is known of a user keep
that layout, so the wide rows move only once more, when they are written by
day. Stores and blocked users are broadcast only after a bounded count proves
them small.

Variants (``MartOptions``):

* ``launch_scope="group"``: the launch flag is the event group's own flag;
  ``"user_day"``: 1 on every event-side row of a user who launched the app
  that day from any service; ``both_launch_flags`` adds the group's own flag
  as ``group_launch_flg``.
* ``store_level``: only orders and events at open dark stores count, and
  event groups are split by store; money is not, so it repeats per store
  group unless ``money_by_store`` is set.
* ``apply_blocked``: remove blocked users; ``with_cm2``: keep ``cm2_amt``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions.rules import empty_string_array
from aislekit.operators.eligibility import FLAG_COLUMNS, LAUNCH_EVENT, mapped_events, mapped_orders, order_rules
from aislekit.operators.funnel import event_groups
from aislekit.operators.joins import BY_USER, for_all_day_parts, join_small, small_side
from aislekit.operators.orders import MONEY_COLUMNS, order_groups
from aislekit.operators.registry import REGISTRY_KEYS

JOIN_KEYS = ("event_date", "user_id", "os_name", "service_name", "delivery_type")
DARK_STORE_MARK = "Даркстор"


@dataclass(frozen=True)
class MartOptions:
    launch_scope: str = "group"
    store_level: bool = False
    money_by_store: bool = False
    apply_blocked: bool = True
    with_cm2: bool = True
    drop_numeric_services: bool = False
    both_launch_flags: bool = False


DAILY = MartOptions()
DAILY_USER_LAUNCH = MartOptions(launch_scope="user_day")
STORE = MartOptions(launch_scope="user_day", store_level=True, apply_blocked=False, with_cm2=False)


def open_dark_stores(stores: DataFrame) -> DataFrame:
    """Stores operating now as open dark stores (current status)."""
    return stores.where(
        F.col("subformat").contains(DARK_STORE_MARK)
        & F.col("open_dt").isNotNull()
        & F.col("close_dt").isNull()
    ).select("store_id", "subformat", "open_dt")


def dark_store_ids(stores: DataFrame) -> DataFrame:
    """Ids of open dark stores, broadcast-marked when proven small."""
    return small_side(open_dark_stores(stores).select("store_id"))


def _at_stores(df: DataFrame, store_ids: DataFrame) -> DataFrame:
    return df.join(store_ids, "store_id", "left_semi")


def outer_join_in_place(m: DataFrame, e: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The full outer join of ``m`` and ``e`` on ``keys``: the keys, and each
    side's row as a struct ``m`` and ``e``, null where it has none.

    A join would shuffle both sides by all the keys, and its result again for
    the next join; a grouping leaves rows that lie together by one of the keys
    where they are. As in a join, null keys match nothing."""
    no_match = F.array_contains(F.array(*[F.col(k).isNull() for k in keys]), True)
    side = lambda df, name: df.select(*keys, F.when(no_match, name).alias("_alone"), F.struct(*df.columns).alias(name))
    both = side(m, "m").unionByName(side(e, "e"), allowMissingColumns=True)
    pairs = both.groupBy(*keys, "_alone").agg(F.collect_list("m").alias("m"), F.collect_list("e").alias("e"))
    return pairs.withColumn("m", F.explode_outer("m")).withColumn("e", F.explode_outer("e")).drop("_alone")


def combined_groups(
    orders: DataFrame,
    economics: DataFrame,
    events: DataFrame,
    opts: MartOptions = DAILY,
    stores: DataFrame | None = None,
    store_ids: DataFrame | None = None,
) -> DataFrame:
    """Money groups full-outer-joined to event groups, every column filled."""
    mapped = mapped_orders(orders)
    if opts.store_level:
        store_ids = store_ids if store_ids is not None else dark_store_ids(stores)
        mapped = _at_stores(mapped, store_ids)
        events = _at_stores(events, store_ids)
    money_keys = ("store_id",) if (opts.store_level and opts.money_by_store) else ()
    event_keys = ("store_id",) if opts.store_level else ()
    money = order_groups(mapped, economics, money_keys, by_user=True)
    ev = event_groups(events, event_keys, opts.drop_numeric_services, by_user=True)
    joined = outer_join_in_place(money, ev, (*JOIN_KEYS, "day_part", *money_keys))

    m_present = F.col("m").isNotNull()
    e_present = F.col("e").isNotNull()

    def e_arr(name: str, empty: Column) -> Column:
        return F.coalesce(F.col(f"e.{name}"), empty)

    cols: dict[str, Column] = {k: F.col(k) for k in (*JOIN_KEYS, "day_part")}
    if opts.store_level:
        cols["store_id"] = F.col("store_id" if money_keys else "e.store_id")
    cols.update(
        {
            "city": F.when(m_present, F.col("m.city")).otherwise(F.col("e.city")),
            "app_version_name": F.coalesce(F.col("m.app_version_name"), F.col("e.app_version_name")),
            "attribution_id": F.col("e.attribution_id"),
            "device_id_arr": e_arr("device_id_arr", F.array().cast("array<decimal(20,0)>")),
            "ab_arr": e_arr("ab_arr", empty_string_array()),
            "order_id_app_arr": e_arr("order_id_app_arr", empty_string_array()),
            "loyalty_card_id_arr": F.sort_array(
                F.array_union(
                    F.coalesce(F.col("m.loyalty_card_id_arr"), empty_string_array()),
                    F.coalesce(F.col("e.loyalty_card_id_arr"), empty_string_array()),
                )
            ),
        }
    )
    for c in MONEY_COLUMNS:
        cols[c] = F.coalesce(F.col(f"m.{c}"), F.lit(0).cast("decimal(18,3)"))
    for c in ("order_arr", "coupon_arr", "product_arr"):
        cols[c] = F.coalesce(F.col(f"m.{c}"), empty_string_array())
    for c in FLAG_COLUMNS:
        cols[c] = F.coalesce(F.col(f"e.{c}"), F.lit(0))
    cols["has_events"] = e_present
    return joined.select(*[v.alias(k) for k, v in cols.items()])


FUNNEL_AND_SPEND_COLUMNS = (
    *JOIN_KEYS,
    "city",
    "app_version_name",
    "money_paid",
    "margin_paid",
    "dct_promo_amt",
    "dct_amt",
    "net_revenue",
    "cm2_amt",
    "order_arr",
    "loyalty_card_id_arr",
    *FLAG_COLUMNS,
)


def funnel_and_spend(orders: DataFrame, economics: DataFrame, events: DataFrame) -> DataFrame:
    """Per user and day: funnel steps reached and money spent."""
    return combined_groups(orders, economics, events).select(*FUNNEL_AND_SPEND_COLUMNS)


def mart_columns(opts: MartOptions) -> tuple[str, ...]:
    money = ["money_paid", "margin_paid"] + (["cm2_amt"] if opts.with_cm2 else []) + [
        "dct_amt",
        "dct_promo_amt",
        "net_revenue",
    ]
    store = ["store_id"] if opts.store_level else []
    return (
        "event_date",
        "user_id",
        "device_id_arr",
        "service_name",
        "delivery_type",
        *store,
        "os_name",
        "city",
        "app_version_name",
        "attribution_id",
        "ab_arr",
        "loyalty_card_id_arr",
        *money,
        "order_arr",
        "coupon_arr",
        "product_arr",
        *FLAG_COLUMNS,
        "order_id_app_arr",
        "first_order_id_arr",
        "first_order_dt",
        "min_date_overall",
    )


def user_day_launches(events: DataFrame, store_ids: DataFrame | None = None) -> DataFrame:
    """(day, user) pairs with an app launch from any service (at the given
    stores only, when store ids are given)."""
    launches = events.where(F.col("event_name") == LAUNCH_EVENT)
    if store_ids is not None:
        launches = _at_stores(launches, store_ids)
    return launches.select("event_date", "user_id").distinct()


def active_users(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Distinct users with an eligible order or event in the inputs."""
    return (
        order_rules(orders).select("user_id").unionByName(mapped_events(events).select("user_id")).distinct()
    )


def with_first_orders(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Mart rows with their first-order columns taken from the registry; a row
    with orders but without a registry entry is its own first order."""
    reg = registry.select(
        *REGISTRY_KEYS,
        F.col("first_order_dt").alias("_reg_dt"),
        F.col("first_order_id_arr").alias("_reg_ids"),
    )
    rows = rows.join(reg, list(REGISTRY_KEYS), "left")
    return with_first_order_columns(rows, F.col("_reg_dt"), F.col("_reg_ids")).drop("_reg_dt", "_reg_ids")


def with_first_order_columns(rows: DataFrame, day: Column, ids: Column) -> DataFrame:
    from_today = (F.size("order_arr") > 0) & day.isNull()
    return rows.withColumns(
        {
            "first_order_id_arr": F.when(from_today, F.col("order_arr")).otherwise(F.coalesce(ids, empty_string_array())),
            "first_order_dt": F.when(from_today, F.col("event_date")).otherwise(day),
        }
    )


def with_user_facts(rows: DataFrame, registry: DataFrame, first_seen: DataFrame, launches: DataFrame | None = None) -> DataFrame:
    """Mart rows with first-order columns, ``min_date_overall`` and, given
    ``launches``, ``_launch``: whether the user launched the app that day.

    All that is known of a user is gathered in one row first. The mart rows are
    wide; so they are shuffled once, not for each of the tables."""
    fact = lambda df, name, *columns: df.select("user_id", F.struct(*columns).alias(name))
    orders = fact(registry, "_orders", "service_name", "delivery_type", "first_order_dt", "first_order_id_arr")
    facts = orders.unionByName(fact(first_seen, "_seen", "first_date"), allowMissingColumns=True)
    if launches is not None:
        facts = facts.unionByName(fact(launches, "_launches", "event_date"), allowMissingColumns=True)
    names = [c for c in facts.columns if c != "user_id"]
    users = facts.where("user_id is not null").groupBy("user_id").agg(*[F.collect_list(c).alias(c) for c in names])
    if "day_part" in rows.columns:
        rows = rows.join(for_all_day_parts(users), list(BY_USER), "left")
    else:
        rows = rows.join(users, "user_id", "left")
    if launches is not None:
        rows = rows.withColumn("_launch", F.coalesce(F.exists("_launches", lambda x: x.event_date == F.col("event_date")), F.lit(False)))
    own = F.filter("_orders", lambda x: (x.service_name == F.col("service_name")) & (x.delivery_type == F.col("delivery_type")))
    rows = rows.withColumn("_first", F.try_element_at(own, F.lit(1)))
    rows = with_first_order_columns(rows, F.col("_first.first_order_dt"), F.col("_first.first_order_id_arr"))
    return rows.withColumn("_seen", F.explode_outer("_seen")).withColumn("min_date_overall", F.col("_seen.first_date")).drop(*names, "_first")


def mart_rows(
    orders: DataFrame,
    economics: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    first_seen: DataFrame,
    blocked_users: DataFrame | None,
    opts: MartOptions = DAILY,
    stores: DataFrame | None = None,
    launches: DataFrame | None = None,
) -> DataFrame:
    """All mart rows for the days present in the (already day-filtered) inputs.
    ``launches`` are the events that set the launch flag of the user-day
    variants, ``events`` by default."""
    store_ids = dark_store_ids(stores) if opts.store_level else None
    rows = combined_groups(orders, economics, events, opts, stores, store_ids)
    if opts.launch_scope not in ("group", "user_day"):
        raise ValueError(f"unknown launch_scope {opts.launch_scope!r}")
    by_user_day = opts.launch_scope == "user_day"

    if opts.apply_blocked and blocked_users is not None:
        blocked = (
            blocked_users.where(F.col("user_id").isNotNull())
            .select(F.col("user_id").cast("string").alias("user_id"))
            .distinct()
        )
        rows = join_small(rows, blocked, "user_id", "left_anti")

    launches = user_day_launches(events if launches is None else launches, store_ids) if by_user_day else None
    rows = with_user_facts(rows, registry, first_seen, launches)
    if by_user_day:
        launched = F.when(F.col("has_events") & F.col("_launch"), 1).otherwise(0)
        rows = rows.withColumns({"group_launch_flg": F.col("app_launch_flg"), "app_launch_flg": launched})
        if opts.both_launch_flags:
            return rows.select(*mart_columns(opts), "group_launch_flg")
    return rows.select(*mart_columns(opts))


MART_SORT = ("event_date", "service_name", "delivery_type", "user_id")


# --- Reference SQL (DuckDB) ---------------------------------------------------


def _mart_sql(opts: MartOptions) -> str:
    """DuckDB SQL for a mart variant over the whole event span."""
    from aislekit.operators.eligibility import ELIGIBLE_ORDERS_SQL
    from aislekit.operators.funnel import ACTIVITY_SQL_COLUMNS, MAPPED_EVENTS_SQL, FLAGS_SQL_COLUMNS

    stores = (
        "SELECT store_id FROM stores WHERE subformat LIKE '%Даркстор%' "
        "AND open_dt IS NOT NULL AND close_dt IS NULL"
    )
    store_o = f"AND store_id IN ({stores})" if opts.store_level else ""
    store_e = f"AND store_id IN ({stores})" if opts.store_level else ""
    ekey = ", store_id" if opts.store_level else ""
    launch_store = f"AND l.store_id IN ({stores})" if opts.store_level else ""
    orders_sql = ELIGIBLE_ORDERS_SQL.replace("loyalty_card_id, list_sku", "loyalty_card_id, list_sku, store_id")
    if opts.launch_scope == "user_day":
        launch = (
            "CASE WHEN e.user_id IS NOT NULL AND EXISTS (SELECT 1 FROM app_events l WHERE l.event_name = 'app_launch' "
            f"AND l.user_id = e.user_id AND l.event_date = e.event_date {launch_store}) "
            "THEN 1 ELSE 0 END"
        )
    else:
        launch = "coalesce(e.app_launch_flg, 0)"
    flags = [f for f in FLAG_COLUMNS]
    flag_cols = ",\n    ".join(
        (launch if f == "app_launch_flg" else f"coalesce(e.{f}, 0)") + f" AS {f}" for f in flags
    )
    blocked = (
        "WHERE j.user_id NOT IN (SELECT CAST(user_id AS VARCHAR) FROM blocked_users WHERE user_id IS NOT NULL)"
        if opts.apply_blocked
        else ""
    )
    cols = ", ".join(f"j.{c}" for c in mart_columns(opts) if c not in ("first_order_id_arr", "first_order_dt", "min_date_overall"))
    store_col = "e.store_id AS store_id," if opts.store_level else ""
    return f"""
WITH span AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM app_events),
o_all AS ({orders_sql}),
o AS (SELECT o_all.* FROM o_all, span WHERE event_date BETWEEN span.lo AND span.hi {store_o}),
j1 AS (
  SELECT o.*, x.cm_net_amt, x.dct_promo_amt, x.dct_amt, x.net_revenue, x.cm2_amt, x.coupon_name
  FROM o LEFT JOIN order_economics x ON x.create_date = o.event_date AND x.order_id = o.order_id
),
m AS (
  SELECT event_date, user_id, os_name, city, delivery_type, service_name,
    arg_max(app_version, (created_ts, order_id)) FILTER (WHERE app_version IS NOT NULL) AS app_version_name,
    coalesce(sum(order_price), 0)::DECIMAL(18,3) AS money_paid,
    coalesce(sum(cm_net_amt), 0)::DECIMAL(18,3) AS margin_paid,
    coalesce(sum(dct_promo_amt), 0)::DECIMAL(18,3) AS dct_promo_amt,
    coalesce(sum(dct_amt), 0)::DECIMAL(18,3) AS dct_amt,
    coalesce(sum(net_revenue), 0)::DECIMAL(18,3) AS net_revenue,
    coalesce(sum(cm2_amt), 0)::DECIMAL(18,3) AS cm2_amt,
    coalesce(list_sort(list_distinct(list(loyalty_card_id) FILTER (WHERE loyalty_card_id IS NOT NULL))), []) AS loyalty_card_id_arr,
    list_sort(list_distinct(list(order_id))) AS order_arr,
    coalesce(list_sort(list(coupon_name) FILTER (WHERE coupon_name IS NOT NULL)), []) AS coupon_arr,
    coalesce(list_sort(list_distinct(flatten(list(list_filter(list_sku, lambda x: x IS NOT NULL)) FILTER (WHERE list_sku IS NOT NULL)))), []) AS product_arr
  FROM j1 GROUP BY ALL
),
ev_rows AS (SELECT * FROM ({MAPPED_EVENTS_SQL}) r, span WHERE r.event_date BETWEEN span.lo AND span.hi {store_e}),
e AS (
  SELECT event_date, user_id, os_name, mapped_service AS service_name, mapped_delivery AS delivery_type{ekey},
  {FLAGS_SQL_COLUMNS},
  {ACTIVITY_SQL_COLUMNS}
  FROM ev_rows GROUP BY ALL
),
j AS (
  SELECT coalesce(m.event_date, e.event_date) AS event_date, coalesce(m.user_id, e.user_id) AS user_id,
    coalesce(m.os_name, e.os_name) AS os_name, coalesce(m.service_name, e.service_name) AS service_name,
    coalesce(m.delivery_type, e.delivery_type) AS delivery_type, {store_col}
    CASE WHEN m.user_id IS NOT NULL THEN m.city ELSE e.city END AS city,
    coalesce(m.app_version_name, e.app_version_name) AS app_version_name,
    e.attribution_id,
    coalesce(e.device_id_arr, []) AS device_id_arr, coalesce(e.ab_arr, []) AS ab_arr,
    coalesce(e.order_id_app_arr, []) AS order_id_app_arr,
    list_sort(list_distinct(list_concat(coalesce(m.loyalty_card_id_arr, []), coalesce(e.loyalty_card_id_arr, [])))) AS loyalty_card_id_arr,
    coalesce(m.money_paid, 0)::DECIMAL(18,3) AS money_paid, coalesce(m.margin_paid, 0)::DECIMAL(18,3) AS margin_paid,
    coalesce(m.dct_promo_amt, 0)::DECIMAL(18,3) AS dct_promo_amt, coalesce(m.dct_amt, 0)::DECIMAL(18,3) AS dct_amt,
    coalesce(m.net_revenue, 0)::DECIMAL(18,3) AS net_revenue, coalesce(m.cm2_amt, 0)::DECIMAL(18,3) AS cm2_amt,
    coalesce(m.order_arr, []) AS order_arr, coalesce(m.coupon_arr, []) AS coupon_arr,
    coalesce(m.product_arr, []) AS product_arr,
    {flag_cols}
  FROM m FULL OUTER JOIN e ON m.event_date = e.event_date AND m.user_id = e.user_id AND m.os_name = e.os_name
    AND m.service_name = e.service_name AND m.delivery_type = e.delivery_type
),
reg_o AS (SELECT o_all.* FROM o_all, span WHERE o_all.event_date <= span.hi),
reg_f AS (SELECT user_id, service_name, delivery_type, min(event_date) AS first_order_dt FROM reg_o GROUP BY ALL),
reg AS (
  SELECT f.user_id, f.service_name, f.delivery_type, f.first_order_dt,
    list_sort(list_distinct(list(o2.order_id))) AS first_order_id_arr
  FROM reg_f f JOIN reg_o o2 ON o2.user_id = f.user_id AND o2.service_name = f.service_name
    AND o2.delivery_type = f.delivery_type AND o2.event_date = f.first_order_dt
  GROUP BY ALL
)
SELECT {cols},
  CASE WHEN len(j.order_arr) > 0 AND r.user_id IS NULL THEN j.order_arr ELSE coalesce(r.first_order_id_arr, []) END AS first_order_id_arr,
  CASE WHEN len(j.order_arr) > 0 AND r.user_id IS NULL THEN j.event_date ELSE r.first_order_dt END AS first_order_dt,
  s.first_date AS min_date_overall
FROM j
LEFT JOIN reg r ON r.user_id = j.user_id AND r.service_name = j.service_name AND r.delivery_type = j.delivery_type
LEFT JOIN first_seen s ON s.user_id = j.user_id
{blocked}
"""


# Reference SQL (DuckDB) for the daily mart over the whole event span.
DAILY_MART_SQL = _mart_sql(DAILY)
# Reference SQL (DuckDB) for the mart with the per-user-and-day launch flag.
DAILY_MART_USER_LAUNCH_SQL = _mart_sql(DAILY_USER_LAUNCH)
# Reference SQL (DuckDB) for the dark-store mart.
STORE_MART_SQL = _mart_sql(STORE)

# Reference SQL (DuckDB) for open dark stores.
OPEN_DARK_STORES_SQL = """
SELECT store_id, subformat, open_dt FROM stores
WHERE subformat LIKE '%Даркстор%' AND open_dt IS NOT NULL AND close_dt IS NULL
"""

# Reference SQL (DuckDB) for the order rollup outer-joined to the funnel flags.
FUNNEL_AND_SPEND_SQL = (
    "SELECT " + ", ".join(FUNNEL_AND_SPEND_COLUMNS) + " FROM ("
    + _mart_sql(MartOptions(apply_blocked=False)).split("\nreg_o AS")[0].rstrip().rstrip(",")
    + "\nSELECT * FROM j)"
)


def _lookback_sql(lookback: int = 6) -> str:
    """The daily mart as the scheduled run for the last event day leaves it:
    only events and orders loaded before the next day, the last ``lookback``
    days, and the registry from those orders."""
    header = f"""WITH bounds AS (SELECT max(event_date) AS ds FROM main.app_events),
app_events AS (
  SELECT a.* FROM main.app_events a, bounds WHERE a.load_ts < timezone('UTC', CAST(bounds.ds + 1 AS TIMESTAMP))
),
delivery_orders AS (
  SELECT o.* FROM main.delivery_orders o, bounds WHERE o.load_ts < timezone('UTC', CAST(bounds.ds + 1 AS TIMESTAMP))
),
span AS (SELECT ds - {lookback - 1} AS lo, ds AS hi FROM bounds),"""
    daily = DAILY_MART_SQL
    original = "WITH span AS (SELECT min(event_date) AS lo, max(event_date) AS hi FROM app_events),"
    assert original in daily
    return daily.replace(original, header)


# Reference SQL (DuckDB) for the scheduled refresh of the last event day.
LOOKBACK_REFRESH_SQL = _lookback_sql()
