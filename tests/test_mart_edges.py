"""Hand-made edge cases for the delivery mart, the registry and the
day-partitioned loads. Every table is written by the test as a small
Parquet folder, so the jobs run exactly as they do on real tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from aislekit.functions.rules import is_integer_literal
from aislekit.operators import eligibility, funnel, mart
from aislekit.plans import delivery as D
from aislekit.sources.tables import MartInputs

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 3)

EVENTS = (
    "event_id long, event_ts timestamp, event_date date, load_ts timestamp, event_name string, user_id string, "
    "os_name string, service_name string, delivery_type string, city string, store_id string, device_id decimal(20,0), "
    "attribution_id string, card_number string, app_version_name string, ab array<string>, order_id string"
)
ORDERS = (
    "order_id string, user_id string, created_dt date, created_ts timestamp, load_ts timestamp, is_cancelled int, "
    "order_source string, order_type string, whs_frmt string, store_format string, store_id string, city string, "
    "os_name string, app_version string, loyalty_card_id string, qr_code_s decimal(18,3), final_price decimal(18,3), "
    "initial_price decimal(18,3), list_sku array<string>"
)
ECON = (
    "create_date date, order_id string, cm_net_amt decimal(18,3), dct_promo_amt decimal(18,3), dct_amt decimal(18,3), "
    "net_revenue decimal(18,3), cm2_amt decimal(18,3), coupon_name string"
)


def ts(day: dt.date, hour: int = 10) -> dt.datetime:
    return dt.datetime.combine(day, dt.time(hour), tzinfo=UTC)


def event(eid, day, name, user, service="express", delivery="delivery", os="iOS", **kw):
    # Users, devices, stores and orders in these tests are made up.
    row = dict(
        event_id=eid, event_ts=ts(day, 10 + eid % 10), event_date=day, load_ts=ts(day, 23), event_name=name,
        user_id=user, os_name=os, service_name=service, delivery_type=delivery, city="Town", store_id="S1",
        device_id=Decimal(18446744073709551615 - eid), attribution_id="organic", card_number=None,
        app_version_name="1.0", ab=["exp:a", None], order_id=None,
    )
    row.update(kw)
    return row


def order(oid, day, user, price="10.000", os="iOS", load_day=None, **kw):
    row = dict(
        order_id=oid, user_id=user, created_dt=day, created_ts=ts(day, 12), load_ts=ts(load_day or day, 20),
        is_cancelled=0, order_source="Own wl2", order_type="Доставка", whs_frmt="МД", store_format="МД", store_id="S1",
        city="Town", os_name=os, app_version="2.0", loyalty_card_id="card-1", qr_code_s=None,
        final_price=Decimal(price) if price is not None else None, initial_price=None, list_sku=["sku1", None],
    )
    row.update(kw)
    return row


def econ(oid, day, amt="1.000", coupon=None):
    a = Decimal(amt)
    return dict(create_date=day, order_id=oid, cm_net_amt=a, dct_promo_amt=a, dct_amt=a, net_revenue=a, cm2_amt=a, coupon_name=coupon)


def write_tables(spark, root, events, orders, economics, first_seen=(), blocked=(), stores=None):
    spark.createDataFrame(events, EVENTS).write.parquet(f"{root}/app_events.parquet")
    spark.createDataFrame(orders, ORDERS).write.parquet(f"{root}/delivery_orders.parquet")
    spark.createDataFrame(economics, ECON).write.parquet(f"{root}/order_economics.parquet")
    spark.createDataFrame(list(first_seen), "user_id string, first_date date").write.parquet(f"{root}/first_seen.parquet")
    spark.createDataFrame([(b,) for b in blocked], "user_id string").write.parquet(f"{root}/blocked_users.parquet")
    stores = stores or [("S1", "Даркстор", dt.date(2020, 1, 1), None), ("S2", "Магазин у дома", dt.date(2020, 1, 1), None)]
    spark.createDataFrame(stores, "store_id string, subformat string, open_dt date, close_dt date").write.parquet(f"{root}/stores.parquet")
    return root


def rows_by(df, *keys):
    if len(keys) == 1:
        return {r[keys[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_valid_ids_and_blocked_users(spark, scratch):
    ev = [event(1, D1, "app_launch", u) for u in (None, "", "unknown")] + [event(2, D1, "app_launch", "u1"), event(3, D1, "app_launch", "u2")]
    base = write_tables(spark, f"{scratch}/t", ev, [], [], blocked=[None, "u2", " u1"])
    out = D.daily_mart_job(spark, base, D1, D1, out=f"{scratch}/o")
    assert {r["user_id"] for r in out.collect()} == {"u1"}


def test_order_rules_mapping(spark):
    rows = [
        order("a", D1, "u", store_format="Sellers/BH", order_source="Аптеки Собственные", whs_frmt="МА"),
        order("b", D1, "u", whs_frmt=None, order_type=None, price=None, qr_code_s=Decimal("0.000"), initial_price=Decimal("5.000")),
        order("c", D1, "u", order_source="Аптеки Собственные", order_type="other", whs_frmt="БФ"),
        order("d", D1, "u", order_type=None, whs_frmt="МА"),
        order("e", D1, "u", order_type=None, whs_frmt="XX", price=None),
        order("f", D1, "u", is_cancelled=None),
        order("g", D1, "u", order_source="own wl2"),
    ]
    got = rows_by(eligibility.eligible_orders(spark.createDataFrame(rows, ORDERS)), "order_id")
    assert set(got) == {"a", "b", "c", "d", "e"}
    assert (got["a"]["service_name"], got["a"]["delivery_type"]) == ("Зоотовары", "Доставка")
    assert (got["b"]["delivery_type"], got["b"]["order_price"]) == ("Доставка", Decimal("0.000"))
    assert (got["c"]["service_name"], got["c"]["delivery_type"]) == ("Аптека", "")
    assert (got["d"]["service_name"], got["d"]["delivery_type"]) == ("Аптека", "Самовывоз")
    assert (got["e"]["service_name"], got["e"]["order_price"]) == ("Экспресс", None)


def test_outer_join_sides_and_os_case(spark, scratch):
    ev = [event(1, D1, "delivery_catalogScreen_view", "browser"), event(2, D1, "app_launch", "both", os="iOS")]
    orders = [order("o1", D1, "buyer"), order("o2", D1, "both", os="iOS")]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [])
    out = rows_by(D.daily_mart_job(spark, base, D1, D1, out=f"{scratch}/o"), "user_id", "os_name")
    assert out[("browser", "iOS")]["money_paid"] == 0 and out[("browser", "iOS")]["order_arr"] == []
    assert out[("browser", "iOS")]["catalog_main_flg"] == 1
    assert out[("buyer", "ios")]["app_launch_flg"] == 0 and out[("buyer", "ios")]["order_arr"] == ["o1"]
    assert out[("buyer", "ios")]["loyalty_card_id_arr"] == ["card-1"]
    # Event OS 'iOS' and order OS 'ios' do not meet.
    assert ("both", "iOS") in out and ("both", "ios") in out
    assert out[("both", "ios")]["money_paid"] == Decimal("10.000")


def test_numeric_services_and_market(spark):
    ev = [
        event(1, D1, "app_launch", "u", service="12"),
        event(2, D1, "delivery_productScreen_view", "u", service="foo"),
        event(3, D1, "app_launch", "u", service="MARKET"),
        event(4, D1, "app_launch", "u", service=None),
    ]
    df = spark.createDataFrame(ev, EVENTS)
    flags = rows_by(funnel.funnel_flags(df), "service_name")
    assert set(flags) == {"Не удалось аттрибуцировать"}
    row = flags["Не удалось аттрибуцировать"]
    assert (row["app_launch_flg"], row["product_screen_flg"]) == (1, 1)
    guarded = rows_by(funnel.numeric_service_guard(df), "service_name")
    assert guarded["Не удалось аттрибуцировать"]["app_launch_flg"] == 0


def test_launch_scope(spark, scratch):
    ev = [event(1, D1, "app_launch", "u", service="express"), event(2, D1, "delivery_productScreen_view", "u", service="apteka"),
          event(3, D1, "app_launch", "v", service="market"), event(4, D1, "delivery_productScreen_view", "v")]
    base = write_tables(spark, f"{scratch}/t", ev, [order("o", D1, "w")], [])
    group = rows_by(D.daily_mart_job(spark, base, D1, D1, out=f"{scratch}/a"), "user_id", "service_name")
    user = rows_by(D.daily_mart_user_launch_job(spark, base, D1, D1, out=f"{scratch}/b"), "user_id", "service_name")
    assert group[("u", "Аптека")]["app_launch_flg"] == 0 and user[("u", "Аптека")]["app_launch_flg"] == 1
    assert group[("v", "Экспресс")]["app_launch_flg"] == 0 and user[("v", "Экспресс")]["app_launch_flg"] == 1
    assert user[("w", "Экспресс")]["app_launch_flg"] == 0  # order-only rows never get the flag


def test_money_repeats_per_city_and_store(spark, scratch):
    ev = [event(1, D1, "app_launch", "u", store_id="S1"), event(2, D1, "app_launch", "u", store_id="S3")]
    orders = [order("o1", D1, "u", os="iOS", city="A"), order("o2", D1, "u", os="iOS", city="B")]
    stores = [("S1", "Даркстор", D1, None), ("S3", "Даркстор Экспресс", D1, None)]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [econ("o1", D1), econ("o1", D1, "2.000")], stores=stores)
    daily = D.daily_mart_job(spark, base, D1, D1, out=f"{scratch}/a").where("os_name = 'ios'").collect()
    assert sorted(r["city"] for r in daily) == ["A", "B"]
    a = [r for r in daily if r["city"] == "A"][0]
    assert a["money_paid"] == Decimal("20.000") and a["margin_paid"] == Decimal("3.000")  # two economics rows
    ev2 = [event(1, D1, "app_launch", "u", os="ios", store_id="S1"), event(2, D1, "app_launch", "u", os="ios", store_id="S3")]
    base2 = write_tables(spark, f"{scratch}/t2", ev2, [order("o1", D1, "u", store_id="S1")], [], stores=stores)
    store_rows = D.store_mart_job(spark, base2, D1, D1, out=f"{scratch}/b").collect()
    assert sorted(r["store_id"] for r in store_rows) == ["S1", "S3"]
    assert all(r["money_paid"] == Decimal("10.000") for r in store_rows)


def test_latest_version_and_first_orders(spark, scratch):
    orders = [
        order("o1", D1, "u", app_version="1.1"),
        order("o3", D1, "u", app_version="1.2", created_ts=ts(D1, 15)),
        order("o2", D1, "u", app_version="1.3", created_ts=ts(D1, 15)),
        order("o4", D1, "u", app_version=None, created_ts=ts(D1, 18)),
        order("o5", D2, "u"),
    ]
    ev = [event(1, D3, "app_launch", "u")]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [], first_seen=[("u", D1), ("u", D2)])
    out = D.daily_mart_job(spark, base, D1, D3, out=f"{scratch}/o")
    rows = [r for r in out.collect() if r["event_date"] == D1]
    assert len(rows) == 2  # two first_seen rows give two mart rows
    assert rows[0]["app_version_name"] == "1.2"  # greater order id wins the time tie; null versions skipped
    assert rows[0]["first_order_id_arr"] == ["o1", "o2", "o3", "o4"] and rows[0]["first_order_dt"] == D1
    later = [r for r in out.collect() if r["event_date"] == D3][0]
    assert later["first_order_dt"] == D1


def test_lookback_law_and_reruns(spark, scratch):
    """Running the schedule with today = ds + 1 picks up an order 5 days late
    but never one 6 days late; reruns leave the same tables."""
    days = [dt.date(2024, 3, d) for d in range(1, 11)]
    orders = [order("late5", days[2], "a", load_day=days[7]), order("late6", days[2], "b", load_day=days[8])]
    orders += [order("cancel", days[3], "c", is_cancelled=1)]
    ev = [event(i, d, "app_launch", "e") for i, d in enumerate(days)]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [])
    inputs = MartInputs.from_folder(spark, base)
    tables = D.MartTables(f"{scratch}/tables")
    for ds in days:
        D.lookback_refresh(spark, inputs, tables, ds, ds + dt.timedelta(days=1))
    mart_rows = D.read_mart(spark, tables.daily_mart).collect()
    ids = {o for r in mart_rows for o in r["order_arr"]}
    assert "late5" in ids and "late6" not in ids
    before = sorted(map(tuple, D.read_mart(spark, tables.daily_mart).collect()))
    D.lookback_refresh(spark, inputs, tables, days[-1], days[-1] + dt.timedelta(days=1))
    assert sorted(map(tuple, D.read_mart(spark, tables.daily_mart).collect())) == before
    assert D.refresh_days(days[5], days[5] + dt.timedelta(days=2)) == [days[5]]


def test_range_equals_single_days_and_empty_days_cleared(spark, scratch):
    ev = [event(1, D1, "app_launch", "a"), event(2, D2, "app_launch", "b"), event(3, D3, "app_launch", "c")]
    orders = [order("o1", D1, "a"), order("o2", D2, "x")]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [])
    whole = D.range_backfill_job(spark, base, D1, D3, out=f"{scratch}/r")
    singles = []
    for d in (D1, D2, D3):
        singles += D.daily_mart_job(spark, base, d, d, out=f"{scratch}/s").collect()
    single_rows = sorted(map(tuple, D.read_mart(spark, f"{scratch}/s/daily_mart").collect()))
    assert sorted(map(tuple, whole.collect())) == single_rows
    # A later run where day 2 has nothing left: its partition is cleared.
    base2 = write_tables(spark, f"{scratch}/t2", [ev[0], ev[2]], [orders[0]], [])
    D.range_backfill_job(spark, base2, D1, D3, out=f"{scratch}/r")
    audit = {r["event_date"]: r["n_rows"] for r in D.partition_audit(spark, D.read_mart(spark, f"{scratch}/r/daily_mart"), [D1, D2, D2, D3]).collect()}
    assert audit == {D1: 2, D2: 0, D3: 1}  # day 1: event OS 'iOS' and order OS 'ios' stay apart
    registry = D.read_registry(spark, D.MartTables(f"{scratch}/r")).collect()
    assert {r["user_id"] for r in registry} == {"a"}


def test_registry_increment_equals_history(spark, scratch):
    orders = [order("o1", D1, "a"), order("o2", D2, "a"), order("o3", D2, "b"), order("o4", D3, "b"), order("o5", D3, "c")]
    base = write_tables(spark, f"{scratch}/t", [event(1, D1, "app_launch", "a")], orders, [])
    inputs = MartInputs.from_folder(spark, base)
    tables = D.MartTables(f"{scratch}/tables")
    D.seed_registry(spark, inputs, tables, D1)
    D.refresh_registry(spark, inputs, tables, D2, D3)
    D.refresh_registry(spark, inputs, tables, D2, D3)
    got = sorted(map(tuple, D.read_registry(spark, tables).collect()))
    want = sorted(map(tuple, D.seed_registry(spark, inputs, D.MartTables(f"{scratch}/h"), D3).collect()))
    assert got == want


def test_mart_plan_prunes_and_stays_in_the_jvm(spark, sf0001):
    inputs = MartInputs.from_folder(spark, sf0001).days(D1, D2)
    rows = mart.combined_groups(inputs.orders, inputs.economics, inputs.events)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_date), GreaterThanOrEqual(event_date" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "ReadSchema" in plan and "conversation" not in plan


def test_money_by_store_option(spark):
    ev = spark.createDataFrame([event(1, D1, "app_launch", "u", os="ios", store_id="S1"), event(2, D1, "app_launch", "u", os="ios", store_id="S3")], EVENTS)
    orders = spark.createDataFrame([order("o1", D1, "u", store_id="S1")], ORDERS)
    econ = spark.createDataFrame([], ECON)
    stores = spark.createDataFrame([("S1", "Даркстор", D1, None), ("S3", "Даркстор", D1, None)], "store_id string, subformat string, open_dt date, close_dt date")
    registry = spark.createDataFrame([], "user_id string, service_name string, delivery_type string, first_order_dt date, first_order_id_arr array<string>")
    seen = spark.createDataFrame([], "user_id string, first_date date")
    opts = mart.MartOptions(launch_scope="user_day", store_level=True, money_by_store=True, apply_blocked=False, with_cm2=False)
    rows = {r["store_id"]: r for r in mart.mart_rows(orders, econ, ev, registry, seen, None, opts, stores).collect()}
    assert rows["S1"]["money_paid"] == Decimal("10.000") and rows["S3"]["money_paid"] == 0


def test_lookback_restarts_after_a_failed_step(spark, scratch):
    days = [dt.date(2024, 3, d) for d in range(1, 8)]
    ev = [event(i, d, "app_launch", f"e{i % 3}", store_id="S1") for i, d in enumerate(days)]
    orders = [order(f"o{i}", d, f"e{i % 3}") for i, d in enumerate(days)]
    base = write_tables(spark, f"{scratch}/t", ev, orders, [])
    inputs = MartInputs.from_folder(spark, base)
    ds, today = days[-1], days[-1] + dt.timedelta(days=1)

    clean = D.MartTables(f"{scratch}/clean")
    D.lookback_refresh(spark, inputs, clean, ds, today)

    broken = D.MartTables(f"{scratch}/broken")
    # A made-up failure: the stores input raises when the store mart reads it,
    # after the registry and the daily mart have been written.
    failing = inputs.stores.withColumn("subformat", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception):
        D.lookback_refresh(spark, MartInputs(**{**inputs.__dict__, "stores": failing}), broken, ds, today)
    assert D.read_mart(spark, broken.daily_mart).count() > 0
    D.lookback_refresh(spark, inputs, broken, ds, today)

    def snapshot(tables, path, opts):
        return sorted(map(tuple, D.read_mart(spark, path, opts).collect()))

    assert snapshot(broken, broken.daily_mart, mart.DAILY) == snapshot(clean, clean.daily_mart, mart.DAILY)
    assert snapshot(broken, broken.store_mart, mart.STORE) == snapshot(clean, clean.store_mart, mart.STORE)
    assert sorted(map(tuple, D.read_registry(spark, broken).collect())) == sorted(map(tuple, D.read_registry(spark, clean).collect()))


def test_top_n_plans_limit_before_the_shuffle(spark, sf0001):
    from aislekit.operators import labels, suppliers
    from aislekit.sources.tables import read_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shots = labels.few_shot_examples(read_table(spark, sf0001, "labelled_reviews"))
        plan = shots._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in plan
        profile = suppliers.supplier_row_profile(suppliers.month_rows(read_table(spark, sf0001, "supplier_sales")))
        plan = suppliers.smallest_suppliers(profile)._jdf.queryExecution().executedPlan().toString()
        assert "TakeOrderedAndProject" in plan
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_backfill_of_an_earlier_day_keeps_one_registry_row_per_key(spark, scratch):
    """A buyer registered on day 3 turns out to have ordered on day 1 as well."""
    late, seen = order("o1", D1, "u1"), order("o3", D3, "u1")
    money = [econ("o1", D1), econ("o3", D3)]
    before, after = f"{scratch}/before", f"{scratch}/after"
    write_tables(spark, before, [event(1, D3, "app_launch", "u1")], [seen], money)
    write_tables(spark, after, [event(1, D3, "app_launch", "u1")], [seen, late], money)
    tables = D.MartTables(f"{scratch}/out")
    D.range_backfill(spark, MartInputs.from_folder(spark, before), tables, D3, D3)
    inputs = MartInputs.from_folder(spark, after)

    day1 = D.range_backfill(spark, inputs, tables, D1, D1).collect()
    assert [(r.order_arr, r.first_order_dt) for r in day1] == [(["o1"], D1)]
    day3 = D.build_mart(spark, inputs, tables, D3, D3).where("size(order_arr) > 0").collect()
    assert [(r.order_arr, r.first_order_dt) for r in day3] == [(["o3"], D1)]
    for day in (D1, D3):
        registry = [(r.user_id, r.first_order_dt, r.first_order_id_arr) for r in D.refresh_registry(spark, inputs, tables, day, day).collect()]
        assert registry == [("u1", D1, ["o1"])]


def test_integer_literals_hold_no_line_break(spark):
    texts = spark.createDataFrame([("12",), ("12\n",), ("-3",), ("x",)], "s string")
    assert [r[0] for r in texts.select(is_integer_literal("s")).collect()] == [True, False, True, False]


def test_wide_mart_rows_are_shuffled_once_for_all_user_facts(spark):
    empty = lambda schema: spark.createDataFrame([], schema)
    rows = empty("event_date date, user_id string, service_name string, delivery_type string, order_arr array<string>, product_arr array<string>")
    registry = empty("user_id string, service_name string, delivery_type string, first_order_dt date, first_order_id_arr array<string>")
    seen, launches = empty("user_id string, first_date date"), empty("event_date date, user_id string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = mart.with_user_facts(rows, registry, seen, launches)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0] and "Input" in part]
    assert sum("product_arr" in part for part in exchanges) == 1


def test_launch_versions_equal_marts_built_one_by_one(spark, scratch):
    ev = [event(1, D1, "app_launch", "u", service="market"), event(2, D1, "catalog_main", "u"), event(3, D2, "app_launch", "v")]
    base = write_tables(spark, f"{scratch}/t", ev, [order("o1", D1, "u"), order("o2", D2, "w")], [], [("u", D1), ("u", D2)])
    inputs, together, alone = MartInputs.from_folder(spark, base), D.MartTables(f"{scratch}/a"), D.MartTables(f"{scratch}/b")
    for tables in (together, alone):
        D.refresh_registry(spark, inputs, tables, D1, D3)
    versions = D.build_launch_versions(spark, inputs, together, D1, D3)
    for got, opts, path in zip(versions, (mart.DAILY, mart.DAILY_USER_LAUNCH), (alone.daily_mart, alone.daily_mart_user_launch)):
        want = D.build_mart(spark, inputs, alone, D1, D3, opts, path)
        assert got.count() > 0 and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_mart_groups_are_not_shuffled_again(spark, scratch):
    """Events and orders move once, by user; their wide groups stay where they are."""
    base = write_tables(spark, f"{scratch}/t", [event(1, D1, "app_launch", "u")], [order("o1", D1, "u")], [], [("u", D1)])
    i = MartInputs.from_folder(spark, base)
    registry = spark.createDataFrame([], "user_id string, service_name string, delivery_type string, first_order_dt date, first_order_id_arr array<string>")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = mart.mart_rows(i.orders, i.economics, i.events, registry, i.first_seen, None, mart.DAILY_USER_LAUNCH)
        plan = rows._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0] and "Input" in part]
    assert exchanges and not [part for part in exchanges if "device_id_arr" in part or "product_arr" in part]


def test_outer_join_in_place_equals_a_full_join(spark):
    left = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("a", None, "z"), ("b", 1, "x"), ("b", 1, None)], "user_id string, k int, city string")
    right = spark.createDataFrame([("a", 1, "p"), ("a", 1, "q"), ("a", None, "r"), ("c", 2, "s"), ("c", 2, "s")], "user_id string, k int, shop string")
    got = mart.outer_join_in_place(left, right, ("user_id", "k")).select("user_id", "k", "m.city", "e.shop")
    want = left.join(right, ["user_id", "k"], "full")
    assert want.count() == 10
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
