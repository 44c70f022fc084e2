"""Streams on feeds written by the test: late orders on earlier days,
copies arriving in later batches, and restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aislekit.operators.labels import Taxonomy
from aislekit.streaming import delivery as SD
from aislekit.streaming import registry as SG
from aislekit.streaming import reviews as SR

from test_mart_edges import ECON, ORDERS, order

D3, D5, D6 = dt.date(2024, 3, 3), dt.date(2024, 3, 5), dt.date(2024, 3, 6)


def feed(spark, folder, rows):
    spark.createDataFrame(rows, ORDERS).write.mode("append").parquet(folder)


def test_first_orders_stream_takes_late_earlier_orders(spark, scratch):
    schema = spark.createDataFrame([], ORDERS).schema
    f, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    feed(spark, f, [order("o5", D5, "u"), order("o6", D6, "v")])
    SD.run_first_orders(spark, f, schema, out, ck)
    got = {r["user_id"]: (r["first_order_dt"], r["first_order_id_arr"]) for r in SG.read_first_orders(spark, out).collect()}
    assert got == {"u": (D5, ["o5"]), "v": (D6, ["o6"])}
    # After a restart: a late order on an earlier day replaces u's first day;
    # one on the same day joins v's ids; a copy of o6 changes nothing.
    feed(spark, f, [order("o3", D3, "u", load_day=D6), order("o6b", D6, "v"), order("o6", D6, "v")])
    SD.run_first_orders(spark, f, schema, out, ck)
    got = {r["user_id"]: (r["first_order_dt"], r["first_order_id_arr"]) for r in SG.read_first_orders(spark, out).collect()}
    assert got == {"u": (D3, ["o3"]), "v": (D6, ["o6", "o6b"])}


def test_order_rollup_stream_counts_copies_once(spark, scratch):
    schema = spark.createDataFrame([], ORDERS).schema
    econ = spark.createDataFrame([dict(create_date=D5, order_id="o1", cm_net_amt=Decimal("1.000"), dct_promo_amt=None,
                                       dct_amt=None, net_revenue=None, cm2_amt=None, coupon_name="C")], ECON)
    f, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    feed(spark, f, [order("o1", D5, "u")])
    SD.run_order_rollup(spark, f, schema, econ, out, ck)
    feed(spark, f, [order("o1", D5, "u"), order("o2", D5, "u", price="5.000")])
    SD.run_order_rollup(spark, f, schema, econ, out, ck)
    rows = SD.read_order_rollup(spark, out).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["money_paid"], r["margin_paid"], r["order_arr"], r["coupon_arr"]) == (Decimal("15.000"), Decimal("1.000"), ["o1", "o2"], ["C"])


def test_order_rollup_takes_orders_of_any_age(spark, scratch):
    schema = spark.createDataFrame([], ORDERS).schema
    econ = spark.createDataFrame([], ECON)
    f, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    feed(spark, f, [order("new", D6, "u"), order("old", D5, "u")])
    SD.run_order_rollup(spark, f, schema, econ, out, ck)
    long_ago = D6 - dt.timedelta(days=40)
    feed(spark, f, [order("late", long_ago, "u", load_day=D6)])
    SD.run_order_rollup(spark, f, schema, econ, out, ck)
    got = {r["event_date"]: r["order_arr"] for r in SD.read_order_rollup(spark, out).collect()}
    assert got == {D6: ["new"], D5: ["old"], long_ago: ["late"]}


def test_registry_reads_the_same_before_and_after_folding(spark, scratch):
    batches = [
        [order("o5", D5, "u"), order("o6", D6, "v")],
        [order("o3", D3, "u"), order("o6b", D6, "v")],
        [order("o3b", D3, "u"), order("o5", D5, "u")],
    ]
    read = lambda: {r["user_id"]: (r["first_order_dt"], r["first_order_id_arr"]) for r in SG.read_first_orders(spark, scratch).collect()}
    for number, rows in enumerate(batches):
        SG.write_first_orders(spark.createDataFrame(rows, ORDERS), number, scratch)
        before = read()
        if number != 1:
            SG.compact_first_orders(spark, scratch)
            SG.compact_first_orders(spark, scratch)
            assert SG.last_folded(spark, scratch) == number
        assert read() == before
    assert read() == {"u": (D3, ["o3", "o3b"]), "v": (D6, ["o6", "o6b"])}
    # A later snapshot that was never finished is not read.
    spark.createDataFrame([], SG.REGISTRY_SCHEMA).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/snapshots/through=9")
    assert SG.last_folded(spark, scratch) == 2


def test_a_batch_of_reviews_is_labelled_without_broadcasts(spark, scratch):
    # Reviews and replies are made up for the test.
    texts = [(1, "f", 1, " slow courier "), (2, "f", 2, "fine"), (3, "f", 3, "no reply"), (4, "f", 4, " ")]
    lines = spark.createDataFrame(texts, "review_id long, file_name string, line_no int, line string")
    answer = '{"категория": "A", "подкатегория": "B", "теги": ["t"]}'
    replies = spark.createDataFrame([(1, 1, "?"), (1, 2, answer), (2, 1, "?"), (9, 1, answer)], "review_id long, attempt int, reply string")
    stored = SR.store_replies(spark, replies, f"{scratch}/replies")
    assert sorted(stored.collect()) == sorted(replies.collect())
    labels = SR.label_batch(lines, stored, Taxonomy(("A",), ("B",), ("t",)))
    got = {r["review_id"]: (r["text"], r["category"], r["tags"], r["attempts"], r["error"]) for r in labels.collect()}
    assert got == {1: ("slow courier", "A", ["t"], 2, None), 2: ("fine", None, None, 1, "unparsable"), 3: ("no reply", None, None, 0, "no_reply")}
    plan = labels._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "Broadcast" not in plan
    assert "Bucketed: true" in plan
