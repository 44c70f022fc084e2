"""Monthly supplier report jobs over a folder of tables.

Flow: extract the month for the supplier list, profile rows per supplier,
export one folder and file per supplier with a manifest, then read the
export back and reconcile every report against the extract.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import suppliers as S
from aislekit.session import new_run_dir
from aislekit.sources.report_folders import check_reports, resend_reports, write_reports
from aislekit.sources.supplier_files import export_per_supplier, read_export, reconcile_export
from aislekit.sources.tables import read_table


def extract_job(spark: SparkSession, base: str, month: str = S.DEFAULT_MONTH, suppliers: Sequence[int] | None = None) -> DataFrame:
    return S.supplier_extract(read_table(spark, base, "supplier_sales"), read_table(spark, base, "articles"), month, suppliers)


def report_names_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None) -> DataFrame:
    """Names depend only on the sales rows, so the article join is skipped."""
    rows = S.month_rows(read_table(spark, base, "supplier_sales"), month, suppliers)
    return S.report_names(rows)


def row_profile_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None) -> DataFrame:
    return S.supplier_row_profile(S.month_rows(read_table(spark, base, "supplier_sales"), month, suppliers))


def smallest_suppliers_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None, k=20) -> DataFrame:
    return S.smallest_suppliers(row_profile_job(spark, base, month, suppliers), k)


def pivot_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None) -> DataFrame:
    return S.supplier_pivot(extract_job(spark, base, month, suppliers))


def export_split_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None, out=None, files_per_report=1) -> DataFrame:
    """Write the per-supplier export under ``out/export`` and return the manifest."""
    out = out or new_run_dir(spark, "supplier_export")
    extract = extract_job(spark, base, month, suppliers)
    names = report_names_job(spark, base, month, suppliers)
    return export_per_supplier(extract, names, f"{out}/export", f"{out}/manifest", files_per_report).select(
        "supplier_id", "report_name", "n_rows", "cost_with_vat"
    )


def reconcile(spark: SparkSession, base: str, out: str, month=S.DEFAULT_MONTH, suppliers=None) -> DataFrame:
    """Reconcile an export (its folders as they are now) with the source extract."""
    extract = extract_job(spark, base, month, suppliers)
    names = report_names_job(spark, base, month, suppliers)
    manifest = spark.read.parquet(f"{out}/manifest")
    return reconcile_export(extract, names, read_export(spark, f"{out}/export", manifest))


def export_reconciliation_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None, out=None) -> DataFrame:
    """Export the month, then read the files back and reconcile them."""
    out = out or new_run_dir(spark, "supplier_reconciliation")
    export_split_job(spark, base, month, suppliers, out)
    return reconcile(spark, base, out, month, suppliers)


def pivot_wide_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None, value="cost_with_vat") -> DataFrame:
    """The summary sheet in wide form: one column per week of the month."""
    return S.supplier_pivot_wide(extract_job(spark, base, month, suppliers), value)


def report_run_job(spark, base, month=S.DEFAULT_MONTH, suppliers=None, out=None) -> DataFrame:
    """The month's reports in one run: a folder per supplier with data and
    summary under ``out/reports``, then a check of what was written."""
    out = out or new_run_dir(spark, "supplier_reports")
    extract = extract_job(spark, base, month, suppliers)
    write_reports(extract, f"{out}/reports")
    return check_reports(extract, f"{out}/reports")


def report_resend_job(spark, base, out, month=S.DEFAULT_MONTH, suppliers=None) -> DataFrame:
    """After corrections, write only the reports under ``out/reports`` that
    the sales have outdated."""
    return resend_reports(extract_job(spark, base, month, suppliers), f"{out}/reports", new_run_dir(spark, "supplier_resend"))
