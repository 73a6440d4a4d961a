"""Tests for the predefined queries and the corpus pipeline, using sample and synthetic tables."""

from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from landfall.llm import packing, queries, queries_sql
from landfall.llm.__main__ import main
from tests.comparing import assert_matches_sql, assert_rows
from tests.llm.corpus import LABEL_SCHEMA, EDGE_CASE_ROWS, documents, insulting, prose
from tests.llm.plain import (
    ReferenceKneserNeyModel,
    pairwise_hamming_distances,
    group_by_sequence,
    reference_connected_components,
    reference_simhash,
)


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(Path(data_dir) / "documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_quality_verdicts(spark, data_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, data_dir),
        queries_sql.QUALITY_VERDICTS,
        data_dir,
    )


def test_url_verdicts(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir).drop("mined_rule")
    list_verdicts_df = verdicts_df.withColumn(
        "verdict", when(col("rule").isNotNull(), col("verdict"))
    )
    assert_matches_sql(list_verdicts_df, queries_sql.LISTED_URL_RULES, data_dir)


def test_language_model_scores(spark, data_dir, texts):
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = (reference.row(*document) for document in texts.items())
    expected = [
        (row[0], row[0] in held_out_ids, *row[1:3], reference.words.total(), *row[3:])
        for row in rows
    ]
    assert_rows(queries.language_model_scores(spark, data_dir), expected)


def test_document_shards_via_cli(spark, data_dir, texts, tmp_path):
    main(["document_shards", data_dir, "--output", str(tmp_path / "shards")], spark)
    sharded_df = spark.read.parquet(str(tmp_path / "shards")).filter(
        "shard BETWEEN 0 AND 7 AND grown_shard IN (shard, 8)"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.select("doc_id", "size", "text_crc32", "law"), expected)


def test_bpe_digests_and_packed_sequences(spark, data_dir, texts, byte_tokenizer):
    ids = {
        doc_id: np.array(byte_tokenizer.encode(text).ids, "<u4")
        for doc_id, text in texts.items()
    }
    digests = [
        (
            n,
            len(ids[n]),
            sha256(ids[n]).hexdigest(),
            sha256(texts[n].encode()).hexdigest(),
        )
        for n in texts
    ]
    assert_rows(queries.bpe_digests(spark, data_dir), digests)

    pieces = queries.packed_sequences(spark, data_dir).collect()
    n_tokens = sum(len(tokens) + 1 for tokens in ids.values())
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len(group_by_sequence(pieces, 2048)) <= 1.03 * n_tokens / 2048


def test_token_file_index(spark, data_dir, texts, word_tokenizer):
    ids = [
        np.array([*word_tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for text in texts.values()
    ]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    assert_rows(
        queries.token_file_index(spark, data_dir),
        zip(texts, offsets, map(len, ids), map(crc32, ids)),
    )


def test_simhash_groups(spark, data_dir, texts):
    fingerprints = [reference_simhash(text) for text in texts.values()]
    component_ids = reference_connected_components(
        list(texts), pairwise_hamming_distances(fingerprints, fingerprints) <= 3
    )
    assert_rows(
        queries.simhash_groups(spark, data_dir),
        zip(texts, (f"{n % 2**64:016x}" for n in fingerprints), component_ids),
    )


def test_embedding_groups(spark, data_dir):
    table = pq.read_table(Path(data_dir) / "embeddings.parquet").to_pydict()
    vectors = np.array(table["embedding"])
    labels = np.array(table["label"])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    component_ids = reference_connected_components(
        table["vec_id"],
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels),
    )
    groups_df = queries.embedding_groups(spark, data_dir).select(
        "vec_id", "component_id"
    )
    assert_rows(groups_df, zip(table["vec_id"], component_ids))


def test_toxicity_scores_predict_held_out_labels(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    labelled_df = queries.toxicity_scores(spark, large_data_dir).join(
        spark.read.parquet(f"{large_data_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.01


def test_pipeline_drops_low_quality_duplicate_and_toxic_documents(spark, tmp_path):
    examples = [
        (100 + n, (insulting if n % 4 == 0 else prose)(100 + n, 100))
        for n in range(300)
    ]
    near_duplicates = [(500, prose(500, 3000)), (501, prose(500, 3000) + " more")]
    rows = [*EDGE_CASE_ROWS, *examples, *near_duplicates, (502, insulting(502, 700))]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n, _ in examples], LABEL_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_doc_ids = [9, 10, 2**62, None, 500, *(n for n, _ in examples if n % 4)]
    assert_rows(pieces_df.filter("piece = 0").select("doc_id"), zip(expected_doc_ids))
    group_by_sequence(pieces_df.collect(), 2048)


def test_final_pipeline_stage_preserves_tokens_in_sequences(
    spark, data_dir, byte_tokenizer
):
    text, (_, last_stage) = prose(1, 3000), corpus_pipeline.STAGES[-1]
    ids = np.array([*byte_tokenizer.encode(text).ids, 0], "<u4")
    sequences_df = packing.assemble_sequences(
        last_stage(spark, documents(spark, [(1, text)]), data_dir)
    )
    expected = [
        ids[max(0, end - 2048) : end].tobytes() for end in range(len(ids), 0, -2048)
    ]
    assert_rows(sequences_df.select("ids"), zip(expected))


def test_packed_sequences_computes_checksums_after_placement(
    spark, data_dir, monkeypatch
):
    place_pieces = packing.place_pieces
    # Simulate corruption of the token IDs during placement.
    monkeypatch.setattr(
        packing,
        "place_pieces",
        lambda *args: place_pieces(*args).withColumn("ids", lit(b"lost")),
    )
    assert_rows(
        queries.packed_sequences(spark, data_dir).select("ids_crc32").distinct(),
        [(crc32(b"lost"),)],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path, no_docs):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
