"""Review labelling jobs over a folder of tables.

The labelling run (``label_reviews``):

1. reads the dropped review lines and the labelled reviews (taxonomy);
2. persists the model replies (here: the recorded replies) before anything
   parses them, so a re-run task can never see a different reply;
3. validates every reply with the advanced preset and keeps, per review,
   the lowest usable attempt;
4. writes labelled reviews as JSON lines and failures to a second output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from aislekit.operators import category_model as CM
from aislekit.operators import labels as L
from aislekit.operators.inference import AttemptLog, ModelClient, ask_with_log
from aislekit.operators.prompts import label_prompts, prompt_context
from aislekit.operators.providers import PROVIDERS, request_body
from aislekit.session import new_run_dir
from aislekit.sources.reviews import review_lines_clean
from aislekit.sources.supplier_files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from aislekit.sources.tables import read_table

LABEL_REVIEW_COLUMNS = ("review_id", "text", "status", "category", "subcategory", "tags", "attempts", "error")


def _taxonomy(spark, base, category_needs_text=True) -> DataFrame:
    return L.taxonomy(read_table(spark, base, "labelled_reviews"), category_needs_text)


def collect_taxonomy(spark, base, category_needs_text=True) -> L.Taxonomy:
    return L.Taxonomy.collect(_taxonomy(spark, base, category_needs_text))


def taxonomy_job(spark: SparkSession, base: str) -> DataFrame:
    return _taxonomy(spark, base)


def top_labels_job(spark, base, k_category=5, k_subcategory=15, k_tag=30) -> DataFrame:
    return L.top_labels(_taxonomy(spark, base), k_category, k_subcategory, k_tag)


def tag_vocabulary_job(spark, base, limit=None) -> DataFrame:
    return L.tag_vocabulary(_taxonomy(spark, base), limit)


def few_shot_examples_job(spark, base, n=3, width=200) -> DataFrame:
    return L.few_shot_examples(read_table(spark, base, "labelled_reviews"), n, width)


def review_lines_clean_job(spark, base) -> DataFrame:
    return review_lines_clean(read_table(spark, base, "review_inbox"))


def _replies(spark, base) -> DataFrame:
    return read_table(spark, base, "model_replies")


def reply_parse_job(spark, base) -> DataFrame:
    return L.reply_parse(_replies(spark, base))


def category_repair_job(spark, base) -> DataFrame:
    return L.category_repairs(L.reply_parse(_replies(spark, base)), collect_taxonomy(spark, base))


def subcategory_repair_job(spark, base) -> DataFrame:
    return L.subcategory_repairs(L.reply_parse(_replies(spark, base)), collect_taxonomy(spark, base))


def label_repair_basic_job(spark, base) -> DataFrame:
    return L.repair_basic(_replies(spark, base), collect_taxonomy(spark, base, category_needs_text=False))


def label_repair_notebook_job(spark, base) -> DataFrame:
    return L.repair_notebook(_replies(spark, base), collect_taxonomy(spark, base))


def label_repair_advanced_job(spark, base) -> DataFrame:
    return L.repair_advanced(_replies(spark, base), collect_taxonomy(spark, base))


def persist_replies(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Write the model replies once and read them back."""
    replies.select("review_id", "attempt", "reply").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def label_from_replies(reviews: DataFrame, replies: DataFrame, tax: L.Taxonomy) -> DataFrame:
    """Labels per review from its replies: the lowest usable attempt wins."""
    checked = L.repair_advanced(replies, tax)
    per_review = checked.groupBy("review_id").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.min(F.when(F.col("ok"), F.struct("attempt", "category", "subcategory", "tags"))).alias("best"),
    )
    joined = reviews.select("review_id", "text").join(per_review, "review_id", "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0))
    labelled = F.col("best").isNotNull()
    return joined.select(
        "review_id",
        "text",
        F.when(labelled, F.lit("labelled")).otherwise(F.lit("failed")).alias("status"),
        F.col("best.category").alias("category"),
        F.col("best.subcategory").alias("subcategory"),
        F.col("best.tags").alias("tags"),
        attempts.alias("attempts"),
        F.when(labelled, F.lit(None).cast("string"))
        .when(attempts == 0, F.lit("no_reply"))
        .otherwise(F.lit("unparsable"))
        .alias("error"),
    )


def write_label_outputs(result: DataFrame, out: str) -> None:
    """Labelled reviews as JSON lines (text and labels); failures separately."""
    ok = result.where(F.col("status") == "labelled")
    ok.select("review_id", "text", "category", "subcategory", "tags").write.mode("overwrite").json(f"{out}/labelled")
    result.where(F.col("status") == "failed").select("review_id", "text", "attempts", "error").write.mode(
        "overwrite"
    ).json(f"{out}/failed")


def label_reviews(
    spark: SparkSession,
    inbox: DataFrame,
    replies: DataFrame,
    labelled: DataFrame,
    out: str,
) -> DataFrame:
    reviews = review_lines_clean(inbox)
    tax = L.Taxonomy.collect(L.taxonomy(labelled))
    stored = persist_replies(spark, replies, f"{out}/replies")
    result = label_from_replies(reviews, stored, tax)
    result.write.mode("overwrite").parquet(f"{out}/results")
    final = spark.read.parquet(f"{out}/results")
    write_label_outputs(final, out)
    return final.select(*LABEL_REVIEW_COLUMNS)


def label_reviews_job(spark, base, out=None) -> DataFrame:
    out = out or new_run_dir(spark, "label_reviews")
    return label_reviews(
        spark,
        read_table(spark, base, "review_inbox"),
        _replies(spark, base),
        read_table(spark, base, "labelled_reviews"),
        out,
    )


def label_with_model(
    reviews: DataFrame,
    labelled: DataFrame,
    client_factory: Callable[[], ModelClient],
    out: str,
    pass_columns: Sequence[str] = (),
    max_attempts: int = 3,
    task_rows: int = 500,
) -> DataFrame:
    """Label reviews (``review_id, text``, as the readers of review files give
    them) by asking a language model.

    Each review gets a prompt with the taxonomy and examples of the
    ``labelled`` reviews, and is asked until a reply is usable. Every call is
    kept in ``out/calls``: a run that was stopped is continued by running it
    again with the same ``out``, without asking for settled reviews again.
    Labelled reviews are written as JSON lines to ``out/labelled``, the others
    to ``out/failed``. ``client_factory`` builds the model's client once per
    task; ``pass_columns`` of ``reviews`` are handed to it with the prompts.
    """
    spark = reviews.sparkSession
    tax = L.taxonomy(labelled)
    reviews = reviews.withColumn("text_key", F.xxhash64("text"))
    log = AttemptLog(f"{out}/calls", reviews.schema["review_id"].dataType.simpleString())
    prompts = label_prompts(reviews, prompt_context(tax, L.few_shot_examples(labelled)), keep=("review_id", "text_key", *pass_columns))
    ask_with_log(prompts, client_factory, log, pass_columns, max_attempts, task_rows)

    calls = log.read(spark).join(reviews.select("review_id", "text_key").distinct(), ["review_id", "text_key"], "left_semi")
    result = label_from_replies(reviews, calls, L.Taxonomy.collect(tax))
    last_error = calls.groupBy("review_id").agg(F.max_by("error", "attempt").alias("call_error"))
    result = result.join(last_error, "review_id", "left")
    result = result.withColumn("error", F.when(F.col("status") == "failed", F.coalesce("call_error", "error"))).select(*LABEL_REVIEW_COLUMNS)
    result.write.mode("overwrite").parquet(f"{out}/results")
    final = spark.read.parquet(f"{out}/results")
    write_label_outputs(final, out)
    return final


def category_model_job(spark, base, out=None) -> DataFrame:
    """Learn categories from people's labels, then label the inbox with the
    saved model. Its held-out accuracy is written to ``out/accuracy``."""
    out = out or new_run_dir(spark, "review_category_model")
    accuracy = CM.fit_and_save(read_table(spark, base, "labelled_reviews"), f"{out}/model")
    spark.createDataFrame([accuracy]).write.mode("overwrite").json(f"{out}/accuracy")
    return CM.categorise(review_lines_clean_job(spark, base), f"{out}/model")


def label_stats_job(spark, base) -> DataFrame:
    result = label_reviews_job(spark, base)
    return L.label_stats(result.where(F.col("status") == "labelled"))


CSV_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("text", StringType()),
        StructField("category", StringType()),
        StructField("subcategory", StringType()),
        StructField("tags", StringType()),
    ]
)


def export_labelled_csv(spark: SparkSession, result: DataFrame, path: str) -> DataFrame:
    """Labelled reviews as UTF-8 CSV with tags joined by ', '; returns the
    rows read back from the written files."""
    rows = result.where(F.col("status") == "labelled").select(
        "review_id", "text", "category", "subcategory", F.array_join("tags", ", ").alias("tags")
    )
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return spark.read.schema(CSV_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def labelled_export_csv_job(spark, base, out=None) -> DataFrame:
    out = out or new_run_dir(spark, "labelled_export_csv")
    result = label_reviews_job(spark, base, f"{out}/labels")
    return export_labelled_csv(spark, result, f"{out}/csv")


def label_prompts_job(spark, base) -> DataFrame:
    labelled = read_table(spark, base, "labelled_reviews")
    context = prompt_context(L.taxonomy(labelled), L.few_shot_examples(labelled))
    return label_prompts(review_lines_clean_job(spark, base), context)


def provider_requests_job(spark, base, model=None, max_tokens=300) -> DataFrame:
    """A request body per review prompt and provider (five servers)."""
    prompts = label_prompts_job(spark, base)
    bodies = [
        F.struct(F.lit(name).alias("provider"), F.lit(p.path).alias("path"), request_body("prompt", name, model, max_tokens=max_tokens).alias("body"))
        for name, p in PROVIDERS.items()
    ]
    return prompts.select("review_id", F.explode(F.array(*bodies)).alias("r")).select("review_id", "r.*")
