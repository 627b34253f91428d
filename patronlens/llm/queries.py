"""Queries that run the corpus operators on the tables in a directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    size,
)

from patronlens.llm.columns import null_to_empty, word_count
from patronlens.llm.encoders import vocabulary_path
from patronlens.llm.line_dedup import remove_duplicate_line_runs
from patronlens.llm.main_text import extract_main_text
from patronlens.llm.mixing import MixConfig, allocate_copies
from patronlens.llm.neighbours import build_index, search_index
from patronlens.llm.packing import pack_documents
from patronlens.llm.repetition import measure_repetition
from patronlens.llm.sharding import assign_shards, shard_for_key
from patronlens.llm.simhash import near_duplicate_groups
from patronlens.llm.token_counts import count_tokens, sentence_spans
from patronlens.sources.workspace import materialize

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_copies=3)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_TOKENS, END_ID = 4096, 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the approximate top ``k`` neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    return allocate_copies(doc_sizes, DEFAULT_MIX_CONFIG, col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def shard_layout(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Return each document's shard and slot, and its shard after resharding to ``shards + 1``."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(null_to_empty("text")).cast("bigint") + 16).alias("size"),
        crc32(null_to_empty("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(records, shards).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_for_key(col("doc_id"), shards + 1).alias("grown_shard"),
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filters."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return measure_repetition(documents).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return the pieces with their token ids and a CRC32 checksum of the ids."""
    tokenizer_path = vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(documents, tokenizer_path, END_ID, SEQUENCE_TOKENS)
    layout_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", *layout_cols, "ids"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing template content and boilerplate."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the deleted lines."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_duplicate_line_runs(documents)
    return deduplicated.withColumn("n_deleted", size("deleted_lines").cast("bigint"))


def sentence_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's total and per-sentence token counts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    token_counts = count_tokens(documents, sentence_spans(), tokenizer_path)
    return token_counts.drop("text").withColumnRenamed(
        "section_tokens", "sentence_tokens"
    )
