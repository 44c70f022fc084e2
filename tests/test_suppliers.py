"""Per-supplier export and reconciliation on hand-made rows with awkward
names, and CSV round trips of the sales table."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from aislekit.operators import suppliers as S
from aislekit.sources import supplier_files as SF

D = Decimal


def sales_rows():
    # Supplier names, codes and amounts are made up for the test.
    base = dict(
        calc_dt=dt.date(2024, 3, 5), year_id=2024, month_id="202403", week_id="2024-W10", branch="b", city="c",
        format="f", group_l0="g0", group_l1="g1", group_l2="g2", vendor="v", art_name="a", art_code="A1",
        is_promo=0, quantity=D("1.000"), cost_with_vat=D("10.500"), cost_without_vat=D("9.000"), art_id=1,
    )
    rows = [
        dict(base, supplier_id=1, supplier_code="C1", supplier_name='Рога/Копыта "ООО"'),
        dict(base, supplier_id=1, supplier_code="C1", supplier_name=None, quantity=D("-2.000")),
        dict(base, supplier_id=7, supplier_code="X", supplier_name="Same"),
        dict(base, supplier_id=8, supplier_code="X", supplier_name="Same", art_code=None),
        dict(base, supplier_id=9, supplier_code="Z", supplier_name=None),
        dict(base, supplier_id=10, supplier_code="K", supplier_name="  spaced, name  ", city=None),
        dict(base, supplier_id=10, supplier_code="K", supplier_name="  spaced, name  ", month_id="202402"),
        dict(base, supplier_id=11, supplier_code="L", supplier_name="Очень длинное/имя " * 12),
    ]
    return rows


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(sales_rows(), SF.SALES_SCHEMA)


@pytest.fixture()
def articles(spark):
    return spark.createDataFrame([(1, "g3", None)], "art_id long, group_l3 string, brand string")


def test_report_names(spark, sales):
    names = {r["supplier_id"]: (r["report_name"], r["collides"]) for r in S.report_names(S.month_rows(sales)).collect()}
    assert names == {
        1: ('Рога/Копыта "ООО" - C1', False),
        7: ("Same - X - 7", True),
        8: ("Same - X - 8", True),
        9: ("supplier 9", False),
        10: ("  spaced, name   - K", False),
        11: ("Очень длинное/имя " * 12 + " - L", False),
    }


def test_export_and_reconcile(spark, sales, articles, scratch):
    extract = S.supplier_extract(sales, articles)
    names = S.report_names(extract)
    manifest = SF.export_per_supplier(extract, names, f"{scratch}/export", f"{scratch}/manifest")
    assert {r["supplier_id"]: r["n_rows"] for r in manifest.collect()} == {1: 2, 7: 1, 8: 1, 9: 1, 10: 1, 11: 1}
    back = SF.read_export(spark, f"{scratch}/export", manifest)
    want = Counter(tuple(r) for r in extract.join(names.select("supplier_id", "report_name"), "supplier_id").select(*S.EXTRACT_COLUMNS, "report_name").collect())
    assert Counter(tuple(r) for r in back.collect()) == want
    # one file per report folder
    raw = SF.read_export(spark, f"{scratch}/export")
    files = raw.select("report_name", "_metadata.file_path").distinct().groupBy("report_name").count().collect()
    assert all(r["count"] == 1 for r in files) and len(files) == 6

    status = {r["report_name"]: r["status"] for r in SF.reconcile_export(extract, names, back).collect()}
    assert set(status.values()) == {"ok"}

    # An export of two suppliers only: the others are missing.
    part = extract.where("supplier_id IN (7, 8)")
    SF.export_per_supplier(part, names, f"{scratch}/part", f"{scratch}/part_manifest")
    status = {r["report_name"]: r["status"] for r in SF.reconcile_export(extract, names, SF.read_export(spark, f"{scratch}/part", manifest)).collect()}
    assert status["Same - X - 7"] == "ok" and status["supplier 9"] == "missing"

    # Source narrowed to one supplier: the other folders are unexpected.
    status = {r["report_name"]: r["status"] for r in SF.reconcile_export(extract.where("supplier_id = 9"), names, back).collect()}
    assert status["supplier 9"] == "ok" and status["Same - X - 7"] == "unexpected"

    # A folder edited after the export (an extra file appended): mismatch.
    extra = extract.where("supplier_id = 9").select(*S.EXTRACT_COLUMNS)
    extra.write.mode("append").options(**SF.CSV_WRITE_OPTIONS).csv(f"{scratch}/export/report_name=supplier 9")
    status = {r["report_name"]: r["status"] for r in SF.reconcile_export(extract, names, SF.read_export(spark, f"{scratch}/export", manifest)).collect()}
    assert status["supplier 9"] == "mismatch" and status["Same - X - 8"] == "ok"


def test_sales_csv_round_trip(spark, sales, scratch):
    odd = spark.createDataFrame(
        [dict(sales_rows()[0], supplier_name='say "hi", then\nleave', art_name="", branch=" x ")], SF.SALES_SCHEMA
    )
    both = sales.unionByName(odd)
    SF.write_sales_csv(both, f"{scratch}/csv")
    back = SF.read_sales_csv(spark, f"{scratch}/csv")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in both.collect())


def test_wide_pivot_matches_long(spark, data_root):
    from aislekit.sources.tables import read_table

    base = f"{data_root}/sf0.01"
    extract = S.supplier_extract(read_table(spark, base, "supplier_sales"), read_table(spark, base, "articles"))
    long = {
        (r["supplier_id"], r["group_l1"], r["is_promo"], r["week_id"]): r["cost_with_vat"]
        for r in S.supplier_pivot(extract).collect()
    }
    wide = S.supplier_pivot_wide(extract)
    weeks = [c for c in wide.columns if c not in ("supplier_id", "group_l1", "is_promo")]
    got = {}
    for r in wide.collect():
        for w in weeks:
            if r[w] is not None:
                got[(r["supplier_id"], r["group_l1"], r["is_promo"], w)] = r[w]
    assert got == long


def test_wide_pivot_keeps_rows_without_week_and_any_number_of_weeks(spark, articles):
    rows = [dict(sales_rows()[0], week_id=None)] + [dict(sales_rows()[0], week_id=f"2024-W{w:02d}") for w in range(1, 21)]
    extract = S.supplier_extract(spark.createDataFrame(rows, SF.SALES_SCHEMA), articles)
    row = S.supplier_pivot_wide(extract).collect()[0].asDict()
    assert len(row) == 3 + 21 and row[S.NO_WEEK] == row["2024-W20"] == D("10.500")


def test_suppliers_with_one_report_name_have_their_own_folders(spark, articles, scratch):
    rows = [dict(sales_rows()[0], supplier_id=i, supplier_name="A", supplier_code="B", art_name=f"of {i}") for i in (1, 2)]
    rows.append(dict(sales_rows()[0], supplier_id=3, supplier_name="A", supplier_code="B - 1", art_name="of 3"))
    extract = S.supplier_extract(spark.createDataFrame(rows, SF.SALES_SCHEMA), articles)
    manifest = SF.export_per_supplier(extract, S.report_names(extract), f"{scratch}/export", f"{scratch}/manifest").collect()
    assert [r["report_name"] for r in manifest].count("A - B - 1") == 2
    folders = {r["folder"]: r["supplier_id"] for r in manifest}
    found = {(folders[r["report_name"]], r["art_name"]) for r in SF.read_export(spark, f"{scratch}/export").collect()}
    assert found == {(1, "of 1"), (2, "of 2"), (3, "of 3")}
