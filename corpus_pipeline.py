"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on everything the stage before it kept.
Its result is written as Parquet and read again as the next stage's documents, so a lost
executor repeats at most one stage. All stages but the last return the columns of documents.

Texts go to Python in small batches, as a worker keeps much of the memory that its largest
batch took. The ids to drop are written first: Spark then knows how few they are, and needn't
shuffle the texts to leave them out.

Documents are dropped by doc_id: rows that share one are dropped together, and rows
without one are always kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from iolens.llm.decontamination import benchmark_leaks
from iolens.llm.neardup import near_duplicates
from iolens.llm.packing import pack, token_pieces
from iolens.llm.site_lines import drop_site_lines
from iolens.llm.toxicity import score_toxicity, train_toxicity_model
from iolens.session import checkpoint_dir, small_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on all toxicity labels rejects."""
    with small_batches(spark):
        model = train_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
        rejected = stored(score_toxicity(docs, model).where("predicted = 1").select("doc_id"))
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out the lines that a source repeats on many pages; every document stays."""
    changed = drop_site_lines(docs)
    sizes = {"n_chars": F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return changed.withColumns(sizes).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    dropped = stored(near_duplicates(docs).where("not kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    with small_batches(spark):
        leaks = stored(benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct())
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and place it, with its token ids, into sequences of 2048 tokens."""
    with small_batches(spark):
        return pack(token_pieces(docs, with_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences.

    Intermediate tables go to a new folder below the session's checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
