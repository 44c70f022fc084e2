"""Review labelling: the taxonomy mined from labelled reviews, prompt
material, and validation of model labels under three presets.

The taxonomy is an aggregate over labels, so its size is bounded by the
label vocabulary, not by the number of reviews. ``Taxonomy.collect`` brings
it to the driver behind an explicit size check and the validation rules
inline it as literal arrays, which keeps per-reply matching (including the
substring match of unknown tags) inside JVM expressions with no join. Beyond
a few thousand tags, replies are joined with the table of tags instead, with
the same results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.replies import parse_reply
from aislekit.functions.rules import first_match
from aislekit.functions.text import shorten
from aislekit.operators.joins import fits_broadcast

KINDS = ("category", "subcategory", "tag")

# --- Taxonomy ---------------------------------------------------------------


def label_occurrences(labelled: DataFrame, category_needs_text: bool = True) -> DataFrame:
    """(kind, label, review_id, pos) for every counted label occurrence."""
    cat_rows = labelled.where(F.col("category").isNotNull())
    if category_needs_text:
        cat_rows = cat_rows.where(F.col("text").isNotNull())
    cats = cat_rows.select(F.lit("category").alias("kind"), F.col("category").alias("label"), "review_id", F.lit(0).alias("pos"))
    subs = labelled.where(F.col("subcategory").isNotNull()).select(
        F.lit("subcategory").alias("kind"), F.col("subcategory").alias("label"), "review_id", F.lit(0).alias("pos")
    )
    tags = (
        labelled.select("review_id", F.posexplode("tags").alias("pos", "label"))
        .where(F.col("label").isNotNull() & (F.col("label") != ""))
        .select(F.lit("tag").alias("kind"), "label", "review_id", "pos")
    )
    return cats.unionByName(subs).unionByName(tags)


def rank_labels(occurrences: DataFrame) -> DataFrame:
    """Count per (kind, label) and rank within kind by count, then first appearance."""
    counts = occurrences.groupBy("kind", "label").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("review_id", "pos")).alias("first")
    )
    w = Window.partitionBy("kind").orderBy(F.desc("n"), F.col("first.review_id"), F.col("first.pos"))
    return counts.select(
        "kind",
        "label",
        "n",
        F.col("first.review_id").alias("first_seen"),
        F.row_number().over(w).alias("rank"),
    )


def taxonomy(labelled: DataFrame, category_needs_text: bool = True) -> DataFrame:
    """Ranked categories, subcategories and tags of labelled reviews."""
    return rank_labels(label_occurrences(labelled, category_needs_text))


def top_labels(tax: DataFrame, k_category: int | None = 5, k_subcategory: int | None = 15, k_tag: int | None = 30) -> DataFrame:
    """Taxonomy rows ranked within the k of their kind (all rows when k is None)."""
    ks = {"category": k_category, "subcategory": k_subcategory, "tag": k_tag}
    cond = reduce(
        lambda a, b: a | b,
        [(F.col("kind") == kind) & (F.lit(True) if k is None else (F.col("rank") <= k)) for kind, k in ks.items()],
    )
    return tax.where(cond)


def tag_vocabulary(tax: DataFrame, limit: int | None = None) -> DataFrame:
    """Known tags in code-point order with 1-based positions."""
    tags = tax.where(F.col("kind") == "tag").select(F.col("label").alias("tag"))
    ranked = tags.select(F.row_number().over(Window.orderBy("tag")).alias("pos"), "tag")
    return ranked.where(F.col("pos") <= limit) if limit is not None else ranked


def few_shot_examples(labelled: DataFrame, n: int = 3, width: int = 200) -> DataFrame:
    """The first ``n`` reviews (by id) of each category, shortened, as prompt
    examples. The row_number filter is planned as a group limit, so each
    task keeps only n rows per category before the shuffle."""
    rows = labelled.where(F.col("text").isNotNull() & F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy("review_id")
    return (
        rows.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= n)
        .select(
            "category",
            "pos",
            "review_id",
            shorten("text", width).alias("example"),
            F.coalesce("subcategory", F.lit("")).alias("subcategory"),
            F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        )
    )


@dataclass(frozen=True)
class Taxonomy:
    """Label lists in rank order, small enough to inline into expressions. A
    longer list of tags stays a table (``label, rank``) and is joined instead."""

    categories: tuple[str, ...]
    subcategories: tuple[str, ...]
    tags: tuple[str, ...]
    tag_table: DataFrame | None = None

    @classmethod
    def collect(cls, tax: DataFrame, max_labels: int = 50_000, inline_tags: int = 5_000) -> "Taxonomy":
        labels = tax.select("kind", "label", "rank")
        tag_table = labels.where("kind = 'tag'").select("label", "rank")
        if fits_broadcast(tag_table, inline_tags):
            tag_table = None
        else:
            labels = labels.where("kind <> 'tag'")
        rows = labels.limit(max_labels + 1).collect()
        if len(rows) > max_labels:
            raise ValueError(f"more than {max_labels} categories and subcategories; too many to inline")
        by_kind: dict[str, list[tuple[int, str]]] = {k: [] for k in KINDS}
        for r in rows:
            by_kind[r["kind"]].append((r["rank"], r["label"]))
        ordered = {k: tuple(label for _, label in sorted(v)) for k, v in by_kind.items()}
        return cls(ordered["category"], ordered["subcategory"], ordered["tag"], tag_table)

    @property
    def top_subcategory(self) -> str:
        return self.subcategories[0] if self.subcategories else ""

    @staticmethod
    def literal(values) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast("array<string>")


# --- Keyword repairs ----------------------------------------------------------

GENERAL = "Общие и прочие отзывы"
POSITIVE_GENERAL = "Положительный общий отзыв"
APP = "Проблемы в работе приложения"
DELIVERY = "Качество сервиса доставки"

# Category repair: first rule with a keyword inside the lower-cased label wins.
CATEGORY_RULES = (
    (("проблем", "ошибк", "сбой", "не работ"), APP),
    (("доставк", "курьер", "заказ"), DELIVERY),
    (("бонус", "акци", "скидк", "лояльност"), "Программа лояльности и акции"),
    (("поддержк", "помощ"), "Работа службы поддержки"),
)

# Subcategory repair per repaired category: (rules, default).
SUBCATEGORY_RULES = {
    APP: (
        (
            (("интерфейс", "ui", "ux", "неудобн"), "Проблемы с интерфейсом (UI/UX)"),
            (("авториз", "вход", "логин"), "Проблема с авторизацией/входом"),
            (("оплат", "платеж"), "Проблемы с оплатой"),
        ),
        "Технические сбои и ошибки",
    ),
    DELIVERY: (
        (
            (("качеств", "товар", "продукт"), "Проблемы с качеством товаров"),
            (("состав", "комплект", "забыли"), "Проблемы с составом заказа"),
            (("время", "опоздал", "долго"), "Длительное ожидание доставки"),
            (("позитив", "хорош", "отличн"), "Положительный отзыв о доставке"),
        ),
        "Отмена заказа",
    ),
    GENERAL: (
        (
            (("позитив", "хорош", "отличн", "спасиб"), POSITIVE_GENERAL),
            (("предложен", "улучшен", "добавьт"), "Предложения по улучшению"),
            (("конкурент", "сравнен"), "Сравнение с конкурентами"),
        ),
        "Негативный общий отзыв",
    ),
}

# Default tag when none is left: positive stems looked for in the category.
POSITIVE_STEMS = ("положительный", "отличн", "хорош")
POSITIVE_TAG = "позитив"
NEGATIVE_TAG = "негатив"
BASIC_DEFAULT_TAG = "общий"


def _has_any(text: Column, keywords) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(k) for k in keywords])


def keyword_rule(label: Column, rules, default: str) -> Column:
    low = F.lower(label)
    return first_match([(_has_any(low, kws), result) for kws, result in rules], default)


def repair_category(category: Column, tax: Taxonomy) -> Column:
    known = Taxonomy.literal(tax.categories)
    return F.when(F.array_contains(known, category), category).otherwise(keyword_rule(category, CATEGORY_RULES, GENERAL))


def subcategory_by_rules(subcategory: Column, category: Column, tax: Taxonomy) -> Column:
    cases = [(category == cat, keyword_rule(subcategory, rules, default)) for cat, (rules, default) in SUBCATEGORY_RULES.items()]
    expr = F.when(cases[0][0], cases[0][1])
    for cond, value in cases[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(F.lit(tax.top_subcategory))


def repair_subcategory(subcategory: Column, category: Column, tax: Taxonomy) -> Column:
    known = Taxonomy.literal(tax.subcategories)
    return F.when(F.array_contains(known, subcategory), subcategory).otherwise(
        subcategory_by_rules(subcategory, category, tax)
    )


def repair_tag(tag: Column, tax: Taxonomy) -> Column:
    """A known tag as is; else the best-ranked known tag that contains it or
    that it contains (ignoring case); else null. Empty tags give null."""
    known = Taxonomy.literal(tax.tags)
    low = F.lower(tag)
    similar = F.filter(known, lambda k: F.lower(k).contains(low) | low.contains(F.lower(k)))
    return (
        F.when(F.array_contains(known, tag), tag)
        .when(tag == "", F.lit(None).cast("string"))
        .otherwise(F.try_element_at(similar, F.lit(1)))
    )


# --- Tags of a large taxonomy -----------------------------------------------------

GRAM = 5  # characters by which tags meet


def _pieces(text: str) -> Column:
    """All distinct substrings of up to ``GRAM`` characters."""
    starts = lambda size: F.sequence(F.lit(1), F.length(text) - size + 1)
    of_size = lambda size: F.when(F.length(text) >= size, F.transform(starts(size), lambda i: F.substring(F.col(text), i, F.lit(size))))
    return F.array_distinct(F.flatten(F.array_compact(F.array(*[of_size(size) for size in range(1, GRAM + 1)]))))


def similar_tags(tags: DataFrame, known: DataFrame) -> DataFrame:
    """``tag, repaired`` for every distinct ``tag`` that ``repair_tag`` would
    replace by a known one (``label, rank``).

    If one tag holds another, it also holds the other's first characters. Those
    are the join key, so a tag meets only known ones that are likely to match.
    """
    a = tags.where("tag <> ''").distinct().withColumn("low", F.lower("tag"))
    b = known.withColumn("known_low", F.lower("label"))
    start = lambda text: F.substring(text, 1, GRAM).alias("piece")
    holds = a.select("*", F.explode(_pieces("low")).alias("piece")).join(b.select("*", start("known_low")), "piece").where(F.col("low").contains(F.col("known_low")))
    held = a.select("*", start("low")).join(b.select("*", F.explode(_pieces("known_low")).alias("piece")), "piece").where(F.col("known_low").contains(F.col("low")))
    return holds.unionByName(held).groupBy("tag").agg(F.min_by("label", "rank").alias("repaired"))


def with_known_tags(rows: DataFrame, known: DataFrame, repair: bool) -> DataFrame:
    """``rows`` with only known elements in their array ``tags``, in their
    order; unknown ones are repaired first if asked for."""
    elements = rows.withColumn("_row", F.monotonically_increasing_id()).select("*", F.posexplode_outer("tags").alias("_pos", "tag"))
    names = known.select(F.col("label").alias("tag"), F.col("label").alias("repaired"))
    if repair:
        unknown = rows.select(F.explode("tags").alias("tag")).distinct().join(names, "tag", "left_anti")
        names = names.unionByName(similar_tags(unknown, known))
    found = F.when(F.col("repaired").isNotNull(), F.struct("_pos", "repaired"))
    others = [F.first(c).alias(c) for c in rows.columns if c != "tags"]
    grouped = elements.join(names, "tag", "left").groupBy("_row").agg(*others, F.array_sort(F.collect_list(found)).alias("tags"))
    return grouped.withColumn("tags", F.col("tags.repaired")).select(*rows.columns)


# --- Presets --------------------------------------------------------------------

LABEL_COLUMNS = ("review_id", "attempt", "ok", "category", "subcategory", "tags")


def _finish(
    replies: DataFrame, parsed: Column, category: Column, subcategory: Column, tags: Column, tax: Taxonomy | None = None, repair: bool = False
) -> DataFrame:
    ok = F.col("_p.ok")
    rows = replies.withColumn("_p", parsed)
    if tax is not None and tax.tag_table is not None:
        rows = with_known_tags(rows.select("review_id", "attempt", "_p", F.col("_p.tags").alias("tags")), tax.tag_table, repair)
        rows = rows.withColumn("_p", F.col("_p").withField("tags", F.col("tags")))
    return rows.select(
        "review_id",
        "attempt",
        ok.alias("ok"),
        F.when(ok, category).alias("category"),
        F.when(ok, subcategory).alias("subcategory"),
        F.when(ok, tags).alias("tags"),
    )


def reply_parse(replies: DataFrame) -> DataFrame:
    """Labels as the advanced labeller reads them, before validation."""
    p = F.col("_p")
    return _finish(replies, parse_reply("reply", "objects"), p.category, p.subcategory, p.tags)


def _with_default(tags: Column, default: Column | str) -> Column:
    default = F.array(F.lit(default)) if isinstance(default, str) else F.array(default)
    return F.when(F.size(tags) == 0, default).otherwise(tags)


def repair_basic(replies: DataFrame, tax: Taxonomy) -> DataFrame:
    """Basic preset: outer span, labels untrimmed, unknown labels to fixed
    defaults, unknown tags dropped, default tag when none is left."""
    p = F.col("_p")
    cats, subs, tags = (Taxonomy.literal(x) for x in (tax.categories, tax.subcategories, tax.tags))
    category = F.when(F.array_contains(cats, p.category), p.category).otherwise(F.lit(GENERAL))
    subcategory = F.when(F.array_contains(subs, p.subcategory), p.subcategory).otherwise(
        F.when(category == GENERAL, F.lit(POSITIVE_GENERAL)).otherwise(F.lit(tax.top_subcategory))
    )
    kept = p.tags if tax.tag_table is not None else F.filter(p.tags, lambda t: F.array_contains(tags, t))
    parsed = parse_reply("reply", "outer", trim_labels=False, trim_tags=False)
    return _finish(replies, parsed, category, subcategory, _with_default(kept, BASIC_DEFAULT_TAG), tax)


def repair_notebook(replies: DataFrame, tax: Taxonomy, tag_cap: int = 4) -> DataFrame:
    """Notebook preset: outer span, trimmed labels, fixed defaults, known
    tags only (untrimmed), at most ``tag_cap``."""
    p = F.col("_p")
    cats, subs, tags = (Taxonomy.literal(x) for x in (tax.categories, tax.subcategories, tax.tags))
    category = F.when(F.array_contains(cats, p.category), p.category).otherwise(F.lit(GENERAL))
    subcategory = F.when(F.array_contains(subs, p.subcategory), p.subcategory).otherwise(F.lit(POSITIVE_GENERAL))
    kept = p.tags if tax.tag_table is not None else F.filter(p.tags, lambda t: F.array_contains(tags, t))
    parsed = parse_reply("reply", "outer", trim_labels=True, trim_tags=False)
    return _finish(replies, parsed, category, subcategory, _with_default(F.slice(kept, 1, tag_cap), BASIC_DEFAULT_TAG), tax)


def default_tag(category: Column) -> Column:
    return F.when(_has_any(F.lower(category), POSITIVE_STEMS), F.lit(POSITIVE_TAG)).otherwise(F.lit(NEGATIVE_TAG))


def repair_advanced(replies: DataFrame, tax: Taxonomy, tag_cap: int = 5) -> DataFrame:
    """Advanced preset: known labels kept, others repaired by keyword rules,
    tags matched to known tags, defaulted and capped."""
    p = F.col("_p")
    category = repair_category(p.category, tax)
    subcategory = repair_subcategory(p.subcategory, category, tax)
    tags = p.tags if tax.tag_table is not None else F.array_compact(F.transform(p.tags, lambda t: repair_tag(t, tax)))
    tags = F.slice(_with_default(tags, default_tag(category)), 1, tag_cap)
    return _finish(replies, parse_reply("reply", "objects"), category, subcategory, tags, tax, repair=True)


def category_repairs(parsed: DataFrame, tax: Taxonomy) -> DataFrame:
    """Distinct off-taxonomy categories of usable replies and their repair."""
    known = Taxonomy.literal(tax.categories)
    off = parsed.where(F.col("ok") & ~F.array_contains(known, F.col("category"))).select("category").distinct()
    return off.select("category", keyword_rule(F.col("category"), CATEGORY_RULES, GENERAL).alias("repaired"))


def subcategory_repairs(parsed: DataFrame, tax: Taxonomy) -> DataFrame:
    """Distinct off-taxonomy (subcategory, repaired category) pairs and their repair."""
    known = Taxonomy.literal(tax.subcategories)
    off = (
        parsed.where(F.col("ok") & ~F.array_contains(known, F.col("subcategory")))
        .select("subcategory", repair_category(F.col("category"), tax).alias("category"))
        .distinct()
    )
    return off.select("subcategory", "category", subcategory_by_rules(F.col("subcategory"), F.col("category"), tax).alias("repaired"))


# --- Statistics -----------------------------------------------------------------


def label_stats(labelled_rows: DataFrame) -> DataFrame:
    """Totals and ranked counts by category, subcategory and tag over
    labelled reviews; a repeated tag counts twice."""
    occ = (
        labelled_rows.select(F.lit("category").alias("kind"), F.col("category").alias("label"), "review_id", F.lit(0).alias("pos"))
        .unionByName(
            labelled_rows.select(F.lit("subcategory").alias("kind"), F.col("subcategory").alias("label"), "review_id", F.lit(0).alias("pos"))
        )
        .unionByName(
            labelled_rows.select(F.lit("tag").alias("kind"), "review_id", F.posexplode("tags").alias("pos", "label"))
            .select("kind", "label", "review_id", "pos")
        )
    )
    ranked = rank_labels(occ).select("kind", "label", "n", "rank")
    total = labelled_rows.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("total").alias("kind"), F.lit("").alias("label"), "n", F.lit(1).alias("rank")
    )
    return total.unionByName(ranked)


# --- Reference SQL (DuckDB) ---------------------------------------------------

_OCCURRENCES_SQL = """
SELECT 'category' AS kind, category AS label, review_id, 0 AS pos FROM labelled_reviews
WHERE text IS NOT NULL AND category IS NOT NULL
UNION ALL
SELECT 'subcategory', subcategory, review_id, 0 FROM labelled_reviews WHERE subcategory IS NOT NULL
UNION ALL
SELECT 'tag', z[1], review_id, z[2] FROM (
  SELECT review_id, unnest(list_zip(tags, range(0, len(tags)))) AS z FROM labelled_reviews WHERE tags IS NOT NULL
) WHERE z[1] IS NOT NULL AND z[1] <> ''
"""

# Reference SQL (DuckDB) for the ranked taxonomy.
TAXONOMY_SQL = f"""
SELECT kind, label, count(*) AS n, min(review_id) AS first_seen,
  row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, min((review_id, pos))) AS rank
FROM ({_OCCURRENCES_SQL}) GROUP BY kind, label
"""

# Reference SQL (DuckDB) for the labels offered in prompts (5, 15, 30).
TOP_LABELS_SQL = f"""
SELECT * FROM ({TAXONOMY_SQL})
WHERE (kind = 'category' AND rank <= 5) OR (kind = 'subcategory' AND rank <= 15) OR (kind = 'tag' AND rank <= 30)
"""

# Reference SQL (DuckDB) for the alphabetical tag vocabulary.
TAG_VOCABULARY_SQL = f"""
SELECT row_number() OVER (ORDER BY label) AS pos, label AS tag FROM ({TAXONOMY_SQL}) WHERE kind = 'tag'
"""

# Reference SQL (DuckDB) for three examples per category, 200 characters wide.
FEW_SHOT_EXAMPLES_SQL = """
SELECT category, pos, review_id,
  CASE WHEN length(text) > 200 THEN substring(text, 1, 200) || '...' ELSE text END AS example,
  coalesce(subcategory, '') AS subcategory, coalesce(tags, []) AS tags
FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY review_id) AS pos
  FROM labelled_reviews WHERE text IS NOT NULL AND category IS NOT NULL
) WHERE pos <= 3
"""
