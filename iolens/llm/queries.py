"""The corpus operators applied to whole tables: one (spark, data_dir) function per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iolens.llm.decontamination import benchmark_leaks
from iolens.llm.language import predict_language, train_language_model
from iolens.llm.main_text import extract_main_text
from iolens.llm.neardup import near_duplicates
from iolens.llm.packing import pack, token_pieces
from iolens.llm.quality import score_quality, train_quality_model
from iolens.llm.ranked_search import ranked_search
from iolens.llm.sampling import fold
from iolens.llm.secret_tags import find_secrets, train_secret_tagger
from iolens.llm.site_lines import drop_site_lines
from iolens.llm.toxicity import score_toxicity, train_toxicity_model


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2))
    return predict_language(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labels."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    learned = fold("doc_id", 3) != 1
    model = train_toxicity_model(docs.where(learned), labels.where(learned))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document; base_sha256 covers the fixed patterns' matches."""
    docs = _table(spark, data_dir, "documents")
    found = find_secrets(docs, train_secret_tagger(docs))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return benchmark_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces placed into training sequences of 2048 tokens."""
    return pack(token_pieces(_table(spark, data_dir, "documents")))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without labels."""
    docs = _table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, data_dir, "pages"))


def documents_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_site_lines(docs).withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
