"""Tests for near-duplicate detection of texts and vectors, verified against brute-force pairwise comparison."""

import math
from random import Random

import numpy as np
import pytest

from landfall.llm.bk_tree import BkTree
from landfall.llm.blocks import assign_blocks
from landfall.llm.embedding_dedup import CollisionSearch, embedding_components
from landfall.llm.simhash import (
    build_lsh_masks,
    drop_near_duplicates,
    fingerprint_components,
    simhash_components,
)
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.llm.plain import (
    pairwise_hamming_distances,
    reference_connected_components,
    reference_simhash,
    signed,
)
from tests.samples import session_settings

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def generate_near_duplicate_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints, most within Hamming distance 5 of an earlier one and a third based on the first."""
    rng, fingerprints = Random(seed), [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(
            [
                fingerprints[0],
                rng.choice(fingerprints),
                rng.choice([fingerprints[-1], rng.getrandbits(64)]),
            ]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        )
    return list(map(signed, fingerprints))


@pytest.mark.parametrize("radius", [0, 3, 9])
def test_bk_tree_radius_search_matches_brute_force(radius):
    nodes = generate_near_duplicate_fingerprints(0, 400)
    queries = generate_near_duplicate_fingerprints(0, 600)[300:]
    matches = zip(*BkTree.build(np.array(nodes)).within(np.array(queries), radius))
    assert sorted(matches) == sorted(
        zip(*np.nonzero(pairwise_hamming_distances(queries, nodes) <= radius))
    )


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(0, 4), (10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_near_duplicates_match_on_an_lsh_mask_at_any_corpus_size(
    n_fingerprints, n_masks
):
    rng = Random(0)
    masks = build_lsh_masks(n_fingerprints, 3, 512)
    assert len(masks) == n_masks
    for flipped_bits in (
        sum(1 << bit for bit in rng.sample(range(64), 3)) for _ in range(2000)
    ):
        assert any(flipped_bits & mask == 0 for mask in masks)


def test_components_match_brute_force_when_skewed_shards_span_multiple_trees(spark):
    hashes = generate_near_duplicate_fingerprints(1, 900)
    ids = Random(2).sample(range(-1000, 1000), len(hashes))
    df = spark.createDataFrame(
        list(zip(ids, hashes)), "doc_id bigint, fingerprint bigint"
    )
    expected = zip(
        ids,
        hashes,
        reference_connected_components(
            ids, pairwise_hamming_distances(hashes, hashes) <= 3
        ),
    )
    assert_rows(fingerprint_components(df, 3, tree_nodes=32), expected)


def test_edge_case_texts_match_reference_simhash_and_are_deduplicated(spark):
    rows = [*EDGE_CASE_ROWS, (100, prose(1, 40_000).upper() + " and a few words more")]
    ids, hashes = zip(
        *(
            (doc_id, reference_simhash(text))
            for doc_id, text in rows
            if doc_id is not None
        )
    )
    component_ids = reference_connected_components(
        ids, pairwise_hamming_distances(hashes, hashes) <= 3
    )
    null_id_rows = [
        (None, reference_simhash(text), None) for doc_id, text in rows if doc_id is None
    ]
    docs_df = documents(spark, rows)
    assert_rows(
        simhash_components(docs_df), [*zip(ids, hashes, component_ids), *null_id_rows]
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        {row for row in rows if row[0] in (None, *component_ids)},
    )


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_only_oversized_buckets_are_split_into_bounded_blocks(spark, broadcast_limit):
    df = spark.range(30_000).selectExpr("id", "if(id < 10000, 0, id div 100) AS bucket")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        block_counts_df = (
            assign_blocks(df, ["bucket"], "id", 500).groupBy("bucket", "block").count()
        )
        sizes = [row["count"] for row in block_counts_df.collect()]
    assert (len(sizes), sum(sizes)) == (20 + 200, 30_000) and max(sizes) < 600


def test_empty_input_returns_no_rows(spark, no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
    assert (
        embedding_components(spark.createDataFrame([], VECTOR_SCHEMA)).collect() == []
    )


def test_embedding_components_match_brute_force_with_small_cells_and_blocks(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(150, 16))[np.maximum(rng.integers(-75, 150, 700), 0)]
    vectors = (
        centroids
        + rng.normal(size=centroids.shape) * rng.choice([0, 0.1, 0.15], (700, 1))
    ).astype(np.float32)
    ids = rng.permutation(700).tolist()
    labels = rng.integers(0, 2, 700)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = reference_connected_components(ids, adjacency)
    expected = zip(
        ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids,
        np.equal(ids, component_ids).tolist(),
    )
    df = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    assert_rows(embedding_components(df, CollisionSearch(block_rows=64)), expected)


def test_collision_search_keeps_pairs_at_threshold_and_rejects_unrelated_pairs():
    search = CollisionSearch()
    rng = np.random.default_rng(1)
    orthonormal_bases = np.linalg.qr(rng.normal(size=(1500, 64, 2))).Q
    vectors = orthonormal_bases[..., 0]
    near_duplicates = orthonormal_bases @ [0.98, math.sqrt(1 - 0.98**2)]
    is_match = (
        search.collisions(search.project(vectors), search.project(near_duplicates))
        >= search.needed_collisions
    )
    assert is_match.diagonal().all() and is_match.sum() < 1.05 * len(vectors)
    assert (
        (search.cells(vectors, 20) == search.cells(near_duplicates, 20))
        .any(axis=1)
        .all()
    )


@pytest.mark.parametrize("label_col", ["label", None])
def test_high_dimensional_vectors_match_with_string_labels_or_no_labels(
    spark, label_col
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 768))
    vectors[250:] = 3 * vectors[:50] + rng.normal(size=(50, 768)) * 0.5
    rows = [(vec_id, vector, "one") for vec_id, vector in enumerate(vectors.tolist())]
    df = spark.createDataFrame(
        rows, "vec_id int, embedding array<double>, label string"
    )
    result_df = embedding_components(
        df, CollisionSearch(block_rows=128), label_col=label_col
    )
    assert_rows(
        result_df,
        [
            (vec_id, int(vec_id % 250 < 50), vec_id % 250, vec_id < 250)
            for vec_id in range(300)
        ],
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 1),
        (23, [1.0, 2.0, 0.0], 0),
    ]
    duplicate_rows = [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e38, 2e38], 0),
        (32, [1e-40, 2e-40], 0),
    ]
    df = spark.createDataFrame(
        [*rows, *duplicate_rows, (None, [1.0, 2.0], 0)], VECTOR_SCHEMA
    )
    result_df = embedding_components(
        df.selectExpr("*", "1 AS vector", "2 AS digest", "3 AS kept")
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in [*rows, (None,)]]
    assert_rows(
        result_df,
        [
            *singletons,
            *((vec_id, 3, 30, vec_id == 30) for vec_id, *_ in duplicate_rows),
        ],
    )
