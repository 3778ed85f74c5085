"""From raw documents to training tokens, one written stage after the other.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the one before it
kept, and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.frames import sent_if_small, stored
from ledgerlens.llm.jobs import TRIAL_KEY, tokenizer_file, trained_toxicity
from ledgerlens.llm.leaks import find_leaks
from ledgerlens.llm.near_text import near_duplicates
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.pseudonyms import replace_personal_data
from ledgerlens.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not."""
    scored = score_toxicity(docs, trained_toxicity(spark, sf_dir))
    return scored.where("score < 0.5").drop("score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each group with 80 % of its five-word shingles in common."""
    copies = near_duplicates(docs).where("id <> component_id").select(F.col("id").alias("doc_id"))
    return docs.join(sent_if_small(stored(copies, "copies")), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaking = stored(leaks.select(F.col("doc").alias("doc_id")).distinct(), "leaking")
    return docs.join(sent_if_small(leaking), "doc_id", "left_anti").select(docs.columns)


def replace_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in the place of personal data."""
    return (replace_personal_data(docs, TRIAL_KEY).drop("replaced")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as token ids with an end id, and decode these to what a model reads in them."""
    # Python workers still hold memory from the stages before, so this one remembers fewer words.
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), remembered=50_000)
    return coded.drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", replace_personal),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
