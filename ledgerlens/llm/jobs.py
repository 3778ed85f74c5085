"""Jobs that apply the text operators to whole tables.

Each takes a session and the folder that holds the tables as ``<name>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.alignment import link_table
from ledgerlens.llm.leaks import find_leaks
from ledgerlens.llm.near_text import near_duplicates
from ledgerlens.llm.near_vectors import near_vectors
from ledgerlens.llm.page_text import Chain, extract_text, fit_extractor
from ledgerlens.llm.phrases import mine_phrases
from ledgerlens.llm.pieces import encode_pieces
from ledgerlens.llm.pseudonyms import replace_personal_data
from ledgerlens.llm.secret_scan import secret_table
from ledgerlens.llm.shards import shard_of, shard_table, text_bytes
from ledgerlens.llm.token_files import token_table
from ledgerlens.llm.toxicity import Weights, fit_toxicity, score_toxicity
from ledgerlens.llm.url_rules import judge_urls

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
SHARDS = 16
#: For trials only: anyone who knows the key can undo the pseudonyms.
TRIAL_KEY = b"ledgerlens"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document with the merge-type piece vocabulary, as counts and digests."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    coded = encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).drop("text")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "encoders_agree")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_read(spark, root, "pages").select("page_id", "url"), URL_RULES).drop("url")


def pseudonymised_documents(spark: SparkSession, root: str, key: bytes = TRIAL_KEY) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return replace_personal_data(_read(spark, root, "documents").select("doc_id", "text"), key)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shuffle all documents into shards by their id; where each stands, and its shard if one is added."""
    rows = shard_table(_read(spark, root, "documents"), SHARDS)
    return rows.select("doc_id", (text_bytes(F.col("text")) + 1).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"),
                       "shard", F.col("slot").cast("long").alias("slot"),
                       shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the alignment's score."""
    found = find_leaks(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "score")


def token_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and read each one's place and checksum back."""
    rows = token_table(_read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return rows.withColumnRenamed("key", "doc_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 80 % of their word pairs in common."""
    groups = near_duplicates(_read(spark, root, "documents"), shingle_words=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of the labelled documents that training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def trained_toxicity(spark: SparkSession, root: str) -> Weights:
    return fit_toxicity(_read(spark, root, "documents"), _read(spark, root, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, from a model trained on labelled ones that aren't held out."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, trained_toxicity(spark, root))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, root: str, model: Chain | None = None) -> DataFrame:
    """The article text of every page, from a model trained on the same pages unless one is given."""
    pages = _read(spark, root, "pages").select("page_id", "url", "html")
    return extract_text(pages, model or fit_extractor(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_alignments(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary align in every document."""
    rows = link_table(_read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    return rows.withColumnRenamed("key", "doc_id")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, over all documents."""
    return mine_phrases(_read(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds secrets: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secret_table(_read(spark, root, "documents"))

    def listed(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda x: x["kind"].isin(*kinds))

    base = "assign", "access", "hex"
    return found.select("doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base],
                        F.sha2(listed(of_kind(*base)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    groups = near_vectors(_read(spark, root, "embeddings"), cosine=0.93)
    return groups.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                         (F.col("id") == F.col("component_id")).alias("kept"))
