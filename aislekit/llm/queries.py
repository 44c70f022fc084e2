"""The operators of this package applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm import contamination, exact_copies, fingerprints, language, licences, manifest, mixing, page_text, phrases, secrets, sharding, similar_sets
from aislekit.sources.tables import read_table

SHARDS = 40
DOMAIN_WEIGHTS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}


def _part(parts: int) -> Column:
    """A document's fold, from its id written as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def page_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_pages(read_table(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def language_job(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document; one fifth is held out from learning."""
    docs = read_table(spark, base, "documents")
    found = language.identify(docs, language.train(docs.where(_part(5) != 0)))
    return found.select("doc_id", (_part(5) == 0).alias("held_out"), "lang_pred", "score")


def shards_job(spark: SparkSession, base: str) -> DataFrame:
    """Shard and place of every document after a full shuffle."""
    sharded = sharding.shuffle_into_shards(read_table(spark, base, "documents"), SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return sharded.select("doc_id", sharding.row_bytes().alias("size"), checksum, F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def exact_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies.exact_copies(read_table(spark, base, "documents"))


def contaminated_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contamination.contaminated(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def mixing_job(spark: SparkSession, base: str) -> DataFrame:
    """How often to use each document for the target weights of the domains."""
    return mixing.mix(read_table(spark, base, "documents"), read_table(spark, base, "labels"), DOMAIN_WEIGHTS)


def _joined_labels(*columns: str) -> Column:
    names = F.concat(*[F.transform(c, lambda s: s["label"]) for c in columns])
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")


def licences_job(spark: SparkSession, base: str) -> DataFrame:
    """Licence names and licence texts in every document."""
    found = licences.scan_licences(read_table(spark, base, "documents"))
    starts = F.transform("phrases", lambda s: s["start"])
    score = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _joined_labels("phrases").alias("base_labels"),
        _joined_labels("phrases", "spans").alias("labels"),
        score.alias("score"),
    )


def similar_documents_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents linked by 85 % of their four-word shingles, with the smallest
    document id of each linked group."""
    return similar_sets.similar_documents(read_table(spark, base, "documents"), width=4, percent=85)


def secrets_job(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document, as ``kind:start:end`` lists."""
    found = secrets.find_secrets(read_table(spark, base, "documents"))
    base_kinds = ("assign", "access", "hex")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    own = F.filter("secrets", lambda s: s["kind"].isin(*base_kinds))
    return found.select("doc_id", *[count(k) for k in base_kinds], F.sha2(listed(own), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_copies_job(spark: SparkSession, base: str) -> DataFrame:
    """Documents linked by four-word fingerprints that differ in four bits at
    most, with the smallest document id of each linked group."""
    found = fingerprints.near_copies(read_table(spark, base, "documents"), width=4, most_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def manifest_job(spark: SparkSession, base: str) -> DataFrame:
    """A hash tree over all documents by language, and a drill: one document
    in seven gets another ``n_chars``, which checking it must reveal."""
    digest = lambda n_chars: manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.when(_part(7) == 0, digest(F.col("n_chars") + 1))
    leaves = read_table(spark, base, "documents").select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), changed.alias("changed"))
    tree = manifest.manifest(leaves, group="lang", key="doc_id")
    tree = tree.withColumn("folded_root", manifest.folded(F.coalesce("changed", "leaf"), F.col("path")))
    return tree.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def phrases_job(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of two and three words that stand out most in each language."""
    return phrases.collocations(read_table(spark, base, "documents"))
