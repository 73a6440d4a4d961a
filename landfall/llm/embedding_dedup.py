"""Near-duplicate embedding detection using query-aware LSH with collision counting (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. A vector collides with those in
a window centred on it, and pairs with enough collisions are verified by cosine similarity. Counting is quadratic, so it
runs within bounded-size cells (LSH buckets); random hyperplanes partition each label's vectors into cells in several
independent passes. The number of passes and the collision threshold are both derived from the allowed false negative
rate. The passes shuffle only the one-byte projections; full vectors are sent only to tiles with a candidate to verify.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from landfall.functions.text import named
from landfall.llm.batches import to_bytes_and_offsets
from landfall.llm.blocks import assign_blocks, find_component_roots
from landfall.operators.components import non_root_components
from landfall.operators.groups import with_lookup
from landfall.workspace import materialize

# Window half-width, in standard deviations of the projected difference of two vectors exactly at the threshold.
_WINDOW_SIGMAS = 2.0
# Quantization scale. A unit vector's projection is standard normal, so an int8 covers +/-4 standard deviations.
_STEPS_PER_UNIT = 32
_VERIFY_BATCH_SIZE = 2**20
_CELL_KEYS = ("kind", "pass_no", "cell")
_TILE_KEYS = (*_CELL_KEYS, "low", "high")


@dataclass(frozen=True)
class CollisionSearch:
    """Parameters and per-task computations for a collision-counting similarity search.

    A pair with cosine similarity exactly at `threshold` is missed with probability at most `miss_rate`, and more
    similar pairs less often. Pairs below the threshold are never linked. Each task compares at most two blocks of
    about `block_rows` rows.
    """

    threshold: float = 0.98
    miss_rate: float = 1e-6
    projections: int = 32
    block_rows: int = 1536
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.miss_rate < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                "threshold and miss rate must lie between 0 and 1, and projections between 0 and 256"
            )

    @cached_property
    def needed_collisions(self) -> int:
        """The highest collision count that a pair at `threshold` fails to reach with probability <= `miss_rate / 2`."""
        p = math.erf(_WINDOW_SIGMAS / math.sqrt(2))
        n = self.projections
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(prob <= self.miss_rate / 2 for prob in binomial_cdf)

    def passes(self, n_planes: int) -> int:
        """Return the passes needed for a pair at `threshold` to share no cell with probability <= `miss_rate / 2`."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** n_planes
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-same_cell_prob))
            if n_planes
            else 1
        )

    def cells(self, vectors: np.ndarray, n_planes: int) -> np.ndarray:
        """Return each vector's cell id in each pass, with one sign bit per random hyperplane."""
        n_passes = self.passes(n_planes)
        normals = np.random.default_rng([self.seed, 0]).standard_normal(
            (vectors.shape[1], n_passes * n_planes)
        )
        return (vectors @ normals > 0).reshape(len(vectors), n_passes, n_planes) @ (
            1 << np.arange(n_planes)
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors, project them onto random directions and quantize the result to int8."""
        directions = np.random.default_rng([self.seed, 1]).standard_normal(
            (self.projections, vectors.shape[1])
        )
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (
            np.floor(unit_vectors @ directions.T * _STEPS_PER_UNIT)
            .clip(-128, 127)
            .astype(np.int8)
        )

    def collisions(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """For each (query, point) pair, count the projections in which the point falls within the query's window.

        The window is rounded up to whole quantization steps, so no collision of the exact projections is lost.
        """
        radius = math.ceil(
            _WINDOW_SIGMAS * math.sqrt(2 - 2 * self.threshold) * _STEPS_PER_UNIT
        )
        rank_dtype = np.min_scalar_type(len(points))
        counts = np.zeros((len(queries), len(points)), np.uint8)
        for centres, values in zip(queries.T.astype(np.int16), points.T):
            order = np.argsort(values)
            start, stop = np.searchsorted(
                values[order], [centres - radius, centres + radius + 1]
            ).astype(rank_dtype)
            # Ranks are unsigned, so those below the window wrap around and one comparison checks both bounds.
            in_window = (
                np.argsort(order).astype(rank_dtype) - start[:, None]
                < (stop - start)[:, None]
            )
            counts += in_window.view(np.uint8)
        return counts

    def candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's pairs that have enough collisions and shared no cell in earlier passes."""
        projected = to_bytes_and_offsets(tile["projected"].combine_chunks())[0]
        blocks = tile["block"].to_numpy()
        projected = projected.view(np.int8).reshape(len(tile), self.projections)
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        queries = np.flatnonzero(blocks == low)
        points = np.flatnonzero(blocks == high)
        is_candidate = (
            self.collisions(projected[queries], projected[points])
            >= self.needed_collisions
        )
        left, right = np.nonzero(
            np.triu(is_candidate, 1) if low == high else is_candidate
        )
        left, right = queries[left], points[right]
        for earlier_cells in _to_matrix(tile["earlier_cells"]).T:
            is_new = earlier_cells[left] != earlier_cells[right]
            left, right = left[is_new], right[is_new]
        return left, right

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates and return each linked `node` with its local link count and component root."""
        vectors = _to_matrix(tile["vector"]).astype(np.float64)
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        left, right = self.candidates(tile)
        is_link = (
            _dot_products(vectors, left, right) / (norms[left] * norms[right])
            >= self.threshold
        )
        left, right = left[is_link], right[is_link]
        n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        result = {
            "node": nodes,
            "n_links": n_links.astype(np.int64),
            "least": find_component_roots(nodes, left, right),
        }
        return pa.table(result).filter(n_links > 0)


def embedding_components(
    vectors: DataFrame,
    search: CollisionSearch = CollisionSearch(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's `vec_id`, `n_links` (links to other rows), `component_id` (the minimum reachable id) and `kept`.

    Vectors are compared in double precision, and only if they have the same dimension and, when `label_col` is set, the
    same label. A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a null or
    non-finite element. Rows with a null id also have a null component and are kept. Duplicate rows link to each other
    like any identical vectors, which are deduplicated before the search. Other columns are dropped, and empty input
    produces empty output.
    """
    hashed = vectors.select(
        named(id_col).cast("bigint").alias("vec_id"),
        named(vector_col).alias("vector"),
        (named(label_col) if label_col else lit(0)).alias("label"),
    ).withColumn("digest", _vector_digest_or_null())
    group_key = struct("label", size("vector").alias("dimensions")).alias("kind")
    nodes = _bucket_distinct_vectors(
        hashed.dropna(subset="digest").select("vec_id", "digest", group_key, "vector"),
        search,
    )
    links = materialize(_search_tiles(nodes, search), "links")

    node_stats = (
        nodes.select("digest", "node", "copies")
        .join(
            links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
        )
        .join(non_root_components(links.select("node", "least")), "node", "left")
    )
    component_id = coalesce("root", "node", "vec_id")
    return with_lookup(
        hashed.select("vec_id", "digest"), node_stats, ["digest"], "vec_id"
    ).select(
        "vec_id",
        (zeroifnull("n_links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _vector_digest_or_null() -> Column:
    """Return a 128-bit hash of the row's label and vector, or null if the row is not eligible for matching."""
    norm_sq = aggregate(
        col("vector").cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x
    )
    is_valid = (
        col("vec_id").isNotNull()
        & col("label").isNotNull()
        & (norm_sq > 0)
        & (norm_sq < math.inf)
    )
    return when(
        is_valid,
        F.array(*(xxhash64(lit(salt), "label", "vector") for salt in range(2))),
    )


def _bucket_distinct_vectors(df: DataFrame, search: CollisionSearch) -> DataFrame:
    """Deduplicate the vectors and materialize them with their `projected` and `cells` columns.

    The number of hyperplanes for each `kind` (label and dimension) targets a cell size of half a block.
    """

    @arrow_udf("cells array<bigint>, projected binary")
    def bucket_and_project(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vectors, n_planes in batches:
            shapes = np.stack(
                [vectors.value_lengths().to_numpy(), n_planes.to_numpy()], axis=1
            )
            cells = np.empty(len(vectors), object)
            projected = np.empty((len(vectors), search.projections), np.int8)
            for shape in np.unique(shapes, axis=0):
                indices = np.flatnonzero((shapes == shape).all(axis=1))
                matrix = _to_matrix(vectors.take(indices)).astype(np.float64)
                cells[indices] = np.fromiter(
                    search.cells(matrix, int(shape[1])), object, len(indices)
                )
                projected[indices] = search.project(matrix)
            fields = pa.array(cells, pa.list_(pa.int64())), pa.array(
                map(bytes, projected), pa.binary()
            )
            yield pa.StructArray.from_arrays(fields, ["cells", "projected"])

    by_vector = df.groupBy("digest", "kind", "vector")
    nodes = by_vector.agg(F.min("vec_id").alias("node"), count(lit(1)).alias("copies"))
    sizes = materialize(
        df.groupBy("kind").agg(count_distinct("digest").alias("size")), "kinds"
    )
    n_planes = greatest(ceil(log2(2 * col("size") / search.block_rows)), lit(0))
    bucketed = with_lookup(nodes, sizes, ["kind"], "digest").withColumn(
        "place", bucket_and_project("vector", n_planes)
    )
    return materialize(bucketed.select(*nodes.columns, "place.*"), "classes")


def _search_tiles(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Find the links in every cell. Large cells are split into blocks, and each block or block pair is one task's tile.

    Each tile is first filtered to the rows in candidate pairs, which are then joined to their vectors and regrouped.
    """
    earlier_cells = F.slice("cells", 1, col("pass_no")).alias("earlier_cells")
    exploded = nodes.select("*", posexplode("cells").alias("pass_no", "cell"))
    blocks = assign_blocks(
        exploded.select(*_CELL_KEYS, "digest", "projected", earlier_cells),
        _CELL_KEYS,
        "digest",
        search.block_rows,
    )
    tiles = blocks.withColumn(
        "other", explode(sequence(lit(0), col("blocks") - 1))
    ).select(
        *_CELL_KEYS,
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
        *("block", "digest", "projected", "earlier_cells"),
    )
    schema = tiles.select(*_TILE_KEYS, "block", "digest").schema

    def filter_candidates(tile: pa.Table) -> pa.Table:
        n_pairs = np.bincount(
            np.concatenate(search.candidates(tile)), minlength=len(tile)
        )
        return tile.select(schema.names).filter(n_pairs > 0)

    def find_links(tile: pa.Table) -> pa.Table:
        return search.links(tile)

    candidates = (
        tiles.groupBy(*_TILE_KEYS)
        .applyInArrow(filter_candidates, schema)
        .join(nodes.drop("kind"), "digest")
    )
    filtered_tiles = candidates.select(
        *_TILE_KEYS, "block", "node", "copies", "vector", "projected", earlier_cells
    )
    return filtered_tiles.groupBy(*_TILE_KEYS).applyInArrow(
        find_links, "node bigint, n_links bigint, least bigint"
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    array = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return array.flatten().to_numpy().reshape(len(array), -1)


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_batches = len(left) * vectors.shape[1] // _VERIFY_BATCH_SIZE + 1
    batches = zip(np.array_split(left, n_batches), np.array_split(right, n_batches))
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[lhs], vectors[rhs]) for lhs, rhs in batches]
    )
