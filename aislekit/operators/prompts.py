"""Labelling prompts: taxonomy context, examples and instructions around
each review.

The context is the same for every review and is built once from the
taxonomy and examples; each prompt is then a ``concat`` of
literals and the review text, evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.replies import CATEGORY_KEY, SUBCATEGORY_KEY, TAGS_KEY


def prompt_context(
    tax: DataFrame,
    examples: DataFrame,
    k_subcategory: int = 15,
    k_tag: int = 30,
    examples_per_category: int = 2,
) -> str:
    """Categories with counts and examples, frequent subcategories and tags."""
    wanted = (
        (F.col("kind") == "category")
        | ((F.col("kind") == "subcategory") & (F.col("rank") <= k_subcategory))
        | ((F.col("kind") == "tag") & (F.col("rank") <= k_tag))
    )
    rows = tax.where(wanted).select("kind", "label", "n", "rank").collect()
    ex_rows = examples.where(F.col("pos") <= examples_per_category).select("category", "pos", "example").collect()
    rows = sorted(rows, key=lambda r: (r["kind"], r["rank"]))
    ex_rows = sorted(ex_rows, key=lambda r: (r["category"], r["pos"]))
    by_kind: dict[str, list] = {"category": [], "subcategory": [], "tag": []}
    for r in rows:
        by_kind[r["kind"]].append(r)
    shots: dict[str, list[str]] = {}
    for r in ex_rows:
        shots.setdefault(r["category"], []).append(r["example"])
    lines = ["Категории (число размеченных отзывов):"]
    for r in by_kind["category"]:
        lines.append(f"- {r['label']} ({r['n']})")
        lines.extend(f"    пример: {e}" for e in shots.get(r["label"], []))
    lines.append("Частые подкатегории: " + "; ".join(r["label"] for r in by_kind["subcategory"][:k_subcategory]))
    lines.append("Частые теги: " + ", ".join(r["label"] for r in by_kind["tag"][:k_tag]))
    return "\n".join(lines)


def instructions() -> str:
    return (
        "Определи категорию, подкатегорию и теги отзыва клиента сервиса доставки. "
        "Выбирай из перечисленных значений. Ответь одним JSON-объектом с ключами "
        f'"{CATEGORY_KEY}", "{SUBCATEGORY_KEY}" и "{TAGS_KEY}" (список строк), без пояснений.'
    )


def label_prompts(reviews: DataFrame, context: str, text_col: str = "text", keep: Sequence[str] = ("review_id",)) -> DataFrame:
    """One prompt per review, beside the columns to ``keep``."""
    head = f"{context}\n\n{instructions()}\n\nОтзыв: "
    return reviews.select(
        *keep, F.concat(F.lit(head), F.col(text_col), F.lit("\nJSON:")).alias("prompt")
    )

