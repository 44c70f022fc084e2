"""Monthly supplier sales reports: the extract, per-supplier report names,
row profiles and the summary by product group and week.

The extract is one filtered scan (month and supplier predicates reach the
Parquet reader) and a join to the article dimension, broadcast only after a
bounded count; everything else is a partial aggregation per supplier, so a
supplier holding a large share of the rows is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.operators.joins import join_small

DEFAULT_MONTH = "202403"
NO_WEEK = "no week"  # column of the wide summary for rows without a week

EXTRACT_COLUMNS = (
    "calc_dt",
    "year_id",
    "month_id",
    "week_id",
    "branch",
    "city",
    "format",
    "group_l0",
    "group_l1",
    "group_l2",
    "group_l3",
    "vendor",
    "brand",
    "supplier_id",
    "supplier_code",
    "supplier_name",
    "art_name",
    "art_code",
    "is_promo",
    "quantity",
    "cost_with_vat",
    "cost_without_vat",
)


def month_rows(sales: DataFrame, month: str = DEFAULT_MONTH, suppliers: Sequence[int] | None = None) -> DataFrame:
    rows = sales.where(F.col("month_id") == F.lit(month))
    if suppliers is not None:
        rows = rows.where(F.col("supplier_id").isin(*[int(s) for s in suppliers]))
    return rows


def supplier_extract(
    sales: DataFrame,
    articles: DataFrame,
    month: str = DEFAULT_MONTH,
    suppliers: Sequence[int] | None = None,
) -> DataFrame:
    """Sales rows of one month and supplier list with the article's level-3
    group and brand; every input row is kept as is."""
    arts = articles.select("art_id", "group_l3", "brand")
    return join_small(month_rows(sales, month, suppliers), arts, "art_id", "left").select(*EXTRACT_COLUMNS)


def report_names(extract: DataFrame) -> DataFrame:
    """One report name per supplier: '<name> - <code>' from its smallest
    named (name, code) pair (a real code before a missing one), 'supplier
    <id>' when a part is missing, and the id appended when several suppliers
    share a name."""
    # Smallest (name, code) among named rows; for equal names a real code
    # sorts before a missing one.
    pair = F.min(
        F.when(
            F.col("supplier_name").isNotNull(),
            F.struct("supplier_name", F.col("supplier_code").isNull().alias("no_code"), "supplier_code"),
        )
    )
    firsts = extract.groupBy("supplier_id").agg(pair.alias("p")).select(
        "supplier_id", F.col("p.supplier_name").alias("supplier_name"), F.col("p.supplier_code").alias("supplier_code")
    )
    base = F.when(
        F.col("supplier_name").isNull() | F.col("supplier_code").isNull(),
        F.concat(F.lit("supplier "), F.col("supplier_id").cast("string")),
    ).otherwise(F.concat(F.col("supplier_name"), F.lit(" - "), F.col("supplier_code")))
    named = firsts.withColumn("base", base)
    shared = F.count(F.lit(1)).over(Window.partitionBy("base")) > 1
    return named.withColumn("collides", shared).select(
        "supplier_id",
        "supplier_name",
        "supplier_code",
        F.when(F.col("collides"), F.concat(F.col("base"), F.lit(" - "), F.col("supplier_id").cast("string")))
        .otherwise(F.col("base"))
        .alias("report_name"),
        "collides",
    )


def supplier_row_profile(extract: DataFrame) -> DataFrame:
    """Rows with a supplier name, and all rows, per supplier."""
    return extract.groupBy("supplier_id").agg(
        F.count("supplier_name").alias("n_rows"), F.count(F.lit(1)).alias("n_all")
    )


def smallest_suppliers(profile: DataFrame, k: int = 20) -> DataFrame:
    """The k suppliers with the fewest named rows (ties: smaller id), ranked.
    Planned as a top-k (per-partition sort and merge), not a global sort."""
    top = profile.orderBy("n_rows", "supplier_id").limit(k)
    return top.select(
        "supplier_id", "n_rows", F.row_number().over(Window.orderBy("n_rows", "supplier_id")).alias("rank")
    )


def supplier_pivot(extract: DataFrame) -> DataFrame:
    """Exact sums of quantity and costs and distinct articles per supplier,
    product group, week and promo flag."""
    return extract.groupBy("supplier_id", "group_l1", "week_id", "is_promo").agg(
        F.sum("quantity").alias("quantity"),
        F.sum("cost_with_vat").alias("cost_with_vat"),
        F.sum("cost_without_vat").alias("cost_without_vat"),
        F.count_distinct("art_code").alias("n_articles"),
    )


def supplier_pivot_wide(extract: DataFrame, value: str = "cost_with_vat") -> DataFrame:
    """The summary sheet in wide form: one column per week found, and one for
    rows without a week if there are any."""
    rows = extract.withColumn("week_id", F.coalesce("week_id", F.lit(NO_WEEK)))
    weeks = sorted(r[0] for r in rows.select("week_id").distinct().collect())
    return rows.groupBy("supplier_id", "group_l1", "is_promo").pivot("week_id", weeks).agg(F.sum(value))


# --- Reference SQL (DuckDB) ---------------------------------------------------

# Reference SQL (DuckDB) for the March 2024 extract of all suppliers.
SUPPLIER_EXTRACT_SQL = f"""
SELECT {", ".join("a." + c if c in ("group_l3", "brand") else "s." + c for c in EXTRACT_COLUMNS)}
FROM supplier_sales s LEFT JOIN articles a ON a.art_id = s.art_id
WHERE s.month_id = '{DEFAULT_MONTH}'
"""

# Reference SQL (DuckDB) for the report names.
SUPPLIER_REPORT_NAMES_SQL = f"""
WITH x AS ({SUPPLIER_EXTRACT_SQL}),
p AS (
  SELECT supplier_id, min({{'n': supplier_name, 'nc': supplier_code IS NULL, 'c': supplier_code}}) FILTER (WHERE supplier_name IS NOT NULL) AS p
  FROM x GROUP BY supplier_id
),
b AS (
  SELECT supplier_id, p.n AS supplier_name, p.c AS supplier_code,
    CASE WHEN p.n IS NULL OR p.c IS NULL THEN 'supplier ' || supplier_id ELSE p.n || ' - ' || p.c END AS base
  FROM p
)
SELECT supplier_id, supplier_name, supplier_code,
  CASE WHEN count(*) OVER (PARTITION BY base) > 1 THEN base || ' - ' || supplier_id ELSE base END AS report_name,
  count(*) OVER (PARTITION BY base) > 1 AS collides
FROM b
"""

# Reference SQL (DuckDB) for the row profile.
SUPPLIER_ROW_PROFILE_SQL = f"""
SELECT supplier_id, count(supplier_name) AS n_rows, count(*) AS n_all
FROM ({SUPPLIER_EXTRACT_SQL}) GROUP BY supplier_id
"""

# Reference SQL (DuckDB) for the twenty smallest suppliers.
SMALLEST_SUPPLIERS_SQL = f"""
SELECT supplier_id, n_rows, CAST(row_number() OVER (ORDER BY n_rows, supplier_id) AS INTEGER) AS rank
FROM ({SUPPLIER_ROW_PROFILE_SQL}) ORDER BY n_rows, supplier_id LIMIT 20
"""

# Reference SQL (DuckDB) for the summary by group and week.
SUPPLIER_PIVOT_SQL = f"""
SELECT supplier_id, group_l1, week_id, is_promo,
  sum(quantity)::DECIMAL(28,3) AS quantity, sum(cost_with_vat)::DECIMAL(28,3) AS cost_with_vat,
  sum(cost_without_vat)::DECIMAL(28,3) AS cost_without_vat, count(DISTINCT art_code) AS n_articles
FROM ({SUPPLIER_EXTRACT_SQL}) GROUP BY ALL
"""
