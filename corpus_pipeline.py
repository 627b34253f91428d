"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from patronlens.functions.expressions import unique_column_name
from patronlens.llm import queries
from patronlens.llm.columns import WORD_PATTERN
from patronlens.llm.line_dedup import remove_duplicate_line_runs
from patronlens.llm.mixing import mix_sources
from patronlens.llm.repetition import drop_repetitive
from patronlens.llm.simhash import drop_near_duplicates
from patronlens.session import build_session
from patronlens.sources import store
from patronlens.sources.workspace import resolve_output_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive and very short documents, including those with null or empty text."""
    return drop_repetitive(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later duplicates of line runs, and drop documents left with no words as a result."""
    deleted_col = unique_column_name("deleted_lines", docs)
    is_modified = size(deleted_col) > 0
    deduped_df = remove_duplicate_line_runs(docs, deleted=deleted_col).filter(
        ~is_modified | col("text").rlike(WORD_PATTERN)
    )
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_n_chars = when(
            is_modified, length("text").cast(n_chars_type)
        ).otherwise(col("n_chars"))
        deduped_df = deduped_df.withColumn("n_chars", updated_n_chars)
    return deduped_df.drop(deleted_col)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Copies keep the original id."""
    return mix_sources(docs, queries.DEFAULT_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including copies, and return the packed pieces with positions and ids."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None, resume: bool = False
) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet`` and return the packed pieces.

    Every stage's result is stored as Parquet under its name, and read again by the next. The folder
    is ``out_dir``, or else a new one in the shared space; a rerun adds a version to each table.

    With ``resume``, the last run into ``out_dir`` goes on behind the stages that it finished. Those
    are not checked against the documents, which must therefore be the same.
    """
    output_dir = resolve_output_dir(spark, out_dir, "corpus")
    paths = {name: f"{output_dir}/{name}" for name, _ in STAGES}
    docs = queries.read_table(spark, sf_dir, "documents")
    version = 0
    for name, stage in STAGES:
        # All tables share one version sequence, so a table older than its input is stale.
        latest_version = max(
            store.list_committed_versions(spark, paths[name]), default=0
        )
        if resume and latest_version > version:
            docs = store.read_table(spark, paths[name])
            version = latest_version
        else:
            version = store.get_next_version(spark, *paths.values())
            docs = store.write_table(stage(spark, docs, sf_dir), paths[name], version)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder for the table of each stage")
    parser.add_argument(
        "--resume", action="store_true", help="keep a stopped run's stages"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    run(spark, args.data_dir, args.output_dir, args.resume)
    for name, _ in STAGES:
        print(
            f"{name}: {store.read_table(spark, f'{args.output_dir}/{name}').count():,} rows"
        )


if __name__ == "__main__":
    main()
