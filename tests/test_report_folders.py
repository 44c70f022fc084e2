"""The folders of supplier reports: whole, replaced per supplier, resent when outdated."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from aislekit.operators.suppliers import EXTRACT_COLUMNS, supplier_pivot
from aislekit.plans import suppliers as jobs
from aislekit.sources.report_folders import SUMMARY_COLUMNS, read_reports, resend_reports, write_reports
from oracle import spark_rows


def files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/supplier=*/kind=*/part-*")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_hold_data_and_summary(spark, data_root, scratch, folder):
    base = f"{data_root}/{folder}"
    checked = jobs.report_run_job(spark, base, out=scratch)
    assert {r.status for r in checked.collect()} == {"ok"}
    extract = jobs.extract_job(spark, base)
    data, summary = (read_reports(spark, f"{scratch}/reports", kind) for kind in ("data", "summary"))
    assert spark_rows(data.select(*EXTRACT_COLUMNS)) == spark_rows(extract)
    assert spark_rows(summary.select(*SUMMARY_COLUMNS)) == spark_rows(supplier_pivot(extract).select(*SUMMARY_COLUMNS))
    assert len(files(f"{scratch}/reports")) == 2 * checked.count()


def test_a_rerun_replaces_its_own_suppliers_only(spark, sf0001, scratch):
    jobs.report_run_job(spark, sf0001, out=scratch)
    path = f"{scratch}/reports"
    before = files(path)
    some = [r[0] for r in jobs.extract_job(spark, sf0001).select("supplier_id").distinct().orderBy("supplier_id").limit(2).collect()]
    jobs.report_run_job(spark, sf0001, suppliers=some, out=scratch)
    own = lambda f: any(f"supplier={s}/" in f for s in some)
    after = files(path)
    assert {f: t for f, t in after.items() if not own(f)} == {f: t for f, t in before.items() if not own(f)}
    assert len(after) == len(before) and not {f for f in after if own(f)} & set(before)


def test_only_outdated_and_missing_reports_are_resent(spark, sf0001, scratch):
    extract = jobs.extract_job(spark, sf0001)
    ids = [r[0] for r in extract.select("supplier_id").distinct().orderBy("supplier_id").collect()]
    returns = {r[0] for r in extract.where("quantity <= 0").select("supplier_id").distinct().collect()}
    new = {ids[0]} | set(ids) - {r[0] for r in extract.where("quantity > 0").select("supplier_id").distinct().collect()}
    path = f"{scratch}/reports"
    write_reports(extract.where((F.col("quantity") > 0) & (F.col("supplier_id") != ids[0])), path)
    before = files(path)
    status = {r.supplier_id: r.status for r in resend_reports(extract, path, f"{scratch}/1").collect()}
    assert status == {s: "new" if s in new else "resent" if s in returns else "unchanged" for s in ids}
    kept = {f for f in files(path) if f in before}
    assert {int(f.split("supplier=")[1].split("/")[0]) for f in kept} == {s for s in ids if status[s] == "unchanged"}
    after = files(path)
    assert {r.status for r in resend_reports(extract, path, f"{scratch}/2").collect()} == {"unchanged"}
    assert files(path) == after
