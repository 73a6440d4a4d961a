"""Predefined queries that each apply one corpus operator to a full table in `data_dir` and return per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from landfall.llm import quality, toxicity
from landfall.llm.bpe import load_bpe_codec, round_trip
from landfall.llm.columns import text_or_empty
from landfall.llm.embedding_dedup import CollisionSearch, embedding_components
from landfall.llm.ngram_model import score_documents
from landfall.llm.ngram_training import train_model
from landfall.llm.packing import pack_documents
from landfall.llm.sharding import assign_shards, shard_for_key
from landfall.llm.simhash import simhash_components
from landfall.llm.token_files import read_token_files, write_token_files
from landfall.llm.tokenizing import ID_BYTES, load_library_encoder, get_tokenizer_path
from landfall.llm.toxicity_training import learn_lexicon
from landfall.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListRule,
    classify_urls,
    mine_rules,
    url_tokens,
)
from landfall.sources.tables import read_parquet_table
from landfall.workspace import scratch_folder, ensure_parallelism

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SHARDS = 8
SEQUENCE_TOKENS = 2048
URL_RULES = (
    ListRule("net", "/", BLOCK),
    ListRule("example.net", "/en/", ALLOW),
    ListRule("example.com", "/de/", BLOCK),
    ListRule("org", "/fr/", ALLOW),
)
# Hostname keywords for commonly blocked site categories: advertising, gambling, drugs, adult content, piracy and spam.
UNWANTED_HOST_WORDS = "ads adserver bets betting casino poker pills viagra adult porn xxx torrent warez spam".split()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label embeddings with cosine similarity of at least 0.98, and flag one to keep per cluster."""
    return embedding_components(
        read_parquet_table(spark, data_dir, "embeddings"),
        CollisionSearch(threshold=0.98),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds, and with an add-one unigram baseline."""
    docs = _read_documents(spark, data_dir)
    held_out = _assign_fold(7) == 2
    model = train_model(docs.filter(~held_out), scratch_folder(spark, "model"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards by id, and report the shard each would get if a ninth were added."""
    content = text_or_empty("text").cast("binary")
    doc_stats = read_parquet_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(doc_stats, SHARDS).withColumn(
        "grown_shard", shard_for_key(col("doc_id"), SHARDS + 1)
    )


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir),
        load_bpe_codec(spark, get_tokenizer_path(BYTE_TOKENIZER)),
    ).select(
        "doc_id",
        (length("ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to binary files, then read them back and return each document's offset and checksum."""
    folder = scratch_folder(spark, "tokens")
    encoder = load_library_encoder(spark, get_tokenizer_path(WORD_TOKENIZER))
    write_token_files(
        read_parquet_table(spark, data_dir, "documents"), encoder, folder, end_id=2
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints over three-word shingles are within Hamming distance 3."""
    components = simhash_components(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and evaluate them against the quality rules."""
    evaluated = quality.evaluate_quality(
        read_parquet_table(spark, data_dir, "documents")
    )
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in quality.BASE_RULES])
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select(
        "doc_id", *count_cols, base_failed.alias("base_failed"), "kept"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, and return each packed chunk's position and checksum."""
    return packed_pieces(_read_documents(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a toxicity lexicon trained on 80% of the labels."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, data_dir), corpus_lexicon(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with the allow/block list, falling back to rules mined from all pages.

    Pages have no labels, so a page is labelled as blocked if the list blocks it or its host has an unwanted keyword.
    """
    pages = read_parquet_table(spark, data_dir, "pages").select("page_id", "url")
    is_unwanted = arrays_overlap(
        url_tokens(col("url")), lit([f"host:{word}" for word in UNWANTED_HOST_WORDS])
    )
    labelled = classify_urls(pages, URL_RULES).withColumn(
        "blocked", (col("verdict") == BLOCK) | is_unwanted
    )
    return classify_urls(pages, URL_RULES, mine_rules(labelled)).drop("url")


def corpus_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents, holding out 20% for evaluation."""
    labels = read_parquet_table(spark, data_dir, "labels").filter(_assign_fold(5) != 0)
    return learn_lexicon(_read_documents(spark, data_dir), labels)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each chunk with its byte-level `ids` and sequence position, using 0 as the end-of-document token."""
    encoder = load_library_encoder(
        docs.sparkSession, get_tokenizer_path(BYTE_TOKENIZER)
    )
    return pack_documents(docs, encoder, SEQUENCE_TOKENS, end_id=0)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_parquet_table(spark, data_dir, "documents").select("doc_id", "text"),
        "doc_id",
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
