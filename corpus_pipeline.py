"""Build packed training sequences from raw documents, filtering out toxic, low-quality and near-duplicate texts.

Each stage takes the output of the previous stage and `sf_dir`, the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm.quality import drop_low_quality
from landfall.llm.queries import corpus_lexicon, packed_pieces
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.toxicity import drop_toxic
from landfall.sources.tables import read_parquet_table
from landfall.workspace import materialize, ensure_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the corpus's labelled documents."""
    return drop_toxic(docs, corpus_lexicon(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail any quality rule. Null and empty texts count as too short."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a sequence of at most 2048 tokens."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in shared scratch space.

    The filters pass all columns through unchanged, nulls included, and an empty table stays empty at every stage.
    """
    docs = ensure_parallelism(read_parquet_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
