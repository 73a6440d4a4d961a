"""Near-duplicate text detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated first, then split into more bands than the maximum Hamming distance. Two fingerprints
within that distance differ in at most that many bands and match on the rest (Manku et al., 2007), so sharding on every
combination of matching bands misses no pair. Each shard is indexed as BK-trees of bounded size, and each tree is joined
to the shard's fingerprints. The search is exact.
"""

from collections.abc import Iterator
from itertools import combinations, count, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from landfall.functions.text import named
from landfall.llm.bk_tree import BkTree
from landfall.llm.blocks import assign_blocks, find_component_roots
from landfall.llm.columns import select_id_and_text
from landfall.operators.components import non_root_components
from landfall.operators.groups import with_lookup
from landfall.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TREE_NODES = 2048

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_TREE_SCHEMA = """
    shard bigint, block bigint, ids array<bigint>, fingerprints array<bigint>, parents array<int>, edges array<tinyint>
"""


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a signed 64-bit SimHash: the bits set in more than half of the XXH64 hashes of a text's word shingles.

    ASCII letters are lowercased, and words are delimited by ASCII whitespace. A text with fewer than `shingle_words`
    words is a single shingle, and a null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        bits = b"".join(
            _compute_simhash((text.as_py() or b"").lower().split(), shingle_words)
            for text in texts
        )
        return pa.array(np.frombuffer(bits, "<i8"))

    return simhash(text.cast("binary"))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, full-text `fingerprint` and `component_id` (its connected component's minimum id).

    Blank texts are matched like any others, and duplicate rows get the same result. Rows with a null id are excluded
    from matching and have a null component. Other columns are dropped, and empty input produces empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    fingerprints = texts.select(
        "doc_id", fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    return fingerprint_components(
        materialize(fingerprints, "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id per component, plus all rows with a null id. Columns are unchanged."""
    components = simhash_components(docs, shingle_words, max_distance, id_col, text_col)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        col("doc_id").alias(id_col)
    )
    deduplicated = docs.join(canonical_ids, [id_col], "left_semi").dropDuplicates(
        [id_col]
    )
    return deduplicated.select(*map(named, docs.columns)).union(
        docs.filter(named(id_col).isNull())
    )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, tree_nodes: int = TREE_NODES
) -> DataFrame:
    """Add `component_id` to (`doc_id`, `fingerprint`) rows, connecting those within Hamming distance `max_distance`."""
    if not 0 <= max_distance < 32:
        raise ValueError("the distance must be at least 0 and below 32 bits")
    canonical_ids = (
        fingerprints.dropna(subset="doc_id")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"))
    )
    nodes = materialize(canonical_ids, "classes")
    roots = non_root_components(
        _find_neighbour_links(
            _build_shard_trees(nodes, max_distance, tree_nodes), max_distance
        )
    )
    root_lookup = nodes.join(roots, "node", "left").select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    component_id = when(col("doc_id").isNotNull(), col("root")).alias("component_id")
    return with_lookup(fingerprints, root_lookup, ["fingerprint"], "doc_id").select(
        "doc_id", "fingerprint", component_id
    )


def build_lsh_masks(
    n_fingerprints: int, max_distance: int, shard_size: int
) -> list[int]:
    """Build bit masks wide enough for shards of `shard_size`. Any pair within `max_distance` matches on some mask."""
    for n_bands in count(max_distance + 1):
        boundaries = [64 * band // n_bands for band in range(n_bands + 1)]
        band_masks = [
            (1 << stop) - (1 << start) for start, stop in pairwise(boundaries)
        ]
        masks = [
            sum(subset) for subset in combinations(band_masks, n_bands - max_distance)
        ]
        if n_fingerprints <= shard_size << min(mask.bit_count() for mask in masks):
            return masks


def _compute_simhash(words: list[bytes], shingle_words: int) -> bytes:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    votes = np.zeros(64, np.int64)
    while (hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts = (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
    return np.packbits(votes > 0).tobytes()


def _build_shard_trees(
    nodes: DataFrame, max_distance: int, tree_nodes: int
) -> DataFrame:
    """Build and materialize BK-trees. A typical shard fills a quarter of a tree; skewed ones use as many as needed."""
    n_nodes = nodes.count()
    shard_size = max(1, tree_nodes // 4)
    masks = (
        np.array(build_lsh_masks(n_nodes, max_distance, shard_size), np.uint64)
        .view(np.int64)
        .tolist()
    )
    shards_per_mask = n_nodes // shard_size + 1
    shards = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(shards_per_mask))
        + mask_idx * shards_per_mask
        for mask_idx, mask in enumerate(masks)
    )
    sharded = assign_blocks(
        nodes.withColumn("shard", explode(array(*shards))),
        ["shard"],
        "fingerprint",
        tree_nodes,
    )

    def build_tree(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        tree = BkTree.build(group["fingerprint"].to_numpy())
        row = {
            "shard": key[0],
            "block": key[1],
            "ids": group["node"].to_numpy(),
            **tree._asdict(),
        }
        return pa.table({name: [value] for name, value in row.items()})

    return materialize(
        sharded.drop("blocks")
        .groupBy("shard", "block")
        .applyInArrow(build_tree, _TREE_SCHEMA),
        "trees",
    )


def _find_neighbour_links(trees: DataFrame, max_distance: int) -> DataFrame:
    """Query each tree for neighbours of its own fingerprints and of those in later trees of the same shard.

    The materialized trees have a known size, so Spark broadcasts them when they are small and shuffles them otherwise.
    """

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                query_ids, queries, node_ids, *tree_arrays = (
                    cell.values.to_numpy() for cell in row
                )
                query_idx, node_idx = BkTree(*tree_arrays).within(queries, max_distance)
                ids, inverse = np.unique(
                    np.concatenate([query_ids, node_ids]), return_inverse=True
                )
                roots = find_component_roots(
                    ids, inverse[query_idx], inverse[len(query_ids) + node_idx]
                )
                yield pa.record_batch(
                    {"node": ids[ids != roots], "least": roots[ids != roots]}
                )

    probe_block = explode(sequence(lit(0), "block")).alias("block")
    probes = trees.select(
        "shard",
        probe_block,
        col("ids").alias("query_ids"),
        col("fingerprints").alias("queries"),
    )
    joined = probes.join(trees, ["shard", "block"]).select(
        "query_ids", "queries", "ids", *BkTree._fields
    )
    return joined.mapInArrow(search_trees, "node bigint, least bigint")
