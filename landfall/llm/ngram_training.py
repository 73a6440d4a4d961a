"""Distributed n-gram counting that builds the tables of an `NgramModel` from a corpus.

The first pass counts words and assigns ids, frequent words first. The second counts the highest-order n-grams in each
task and shuffles them by their last two words, so each shard can also compute lower-order continuation counts locally.
A final shuffle aggregates each context's partial counts across shards. Tasks write the files directly, and only a few
totals are collected to the driver.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    floor,
    lit,
    log2,
    shiftright,
    shiftrightunsigned,
    struct,
    zeroifnull,
)

from landfall.llm import packets
from landfall.llm.batches import slice_batches
from landfall.llm.columns import text_or_empty
from landfall.llm.hash_arrays import HashArray, HashTable, hash_rows
from landfall.llm.ngram_model import MODEL_FILE, NgramModel, Tokens, get_ngram_shards
from landfall.operators.groups import with_running_total
from landfall.sources import files
from landfall.sources.task_folder import TaskFolder
from landfall.workspace import materialize, scratch_scope

ORDER = 3
SHARD_ROWS = 1_000_000

# Discounts for counts 1, 2 and 3+, used when the corpus is too small or too irregular to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Frequency spectrum (counts of counts) for each n-gram length. Discount estimation needs the counts up to 4.
_SPECTRUM = "spectrum"
_LARGE_COUNT = 5


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = ORDER,
    text_col: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> NgramModel:
    """Count all n-grams of up to `order` words in each document's full text, and write the model to a new folder.

    Null or empty text contributes an end token, and duplicate rows are counted each time. A model trained on empty
    input assigns probability 1 to every text. Each task holds one shard, with one shard per `shard_rows` tokens.
    """
    spark = docs.sparkSession
    if order < 2:
        raise ValueError("a Kneser-Ney model needs an order of at least 2")
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    texts = docs.select(text_or_empty(text_col).alias("text"))
    with scratch_scope():
        model = _write_word_table(
            texts, NgramModel(TaskFolder.of(spark, folder), order, 0, 0, shard_rows)
        )
    spectrum = _write_ngram_tables(texts, model)

    histograms = [
        {row["count"]: row.n_grams for row in spectrum if row.length == n}
        for n in range(1, order + 1)
    ]
    n_singletons = histograms[0].get(1, 0)
    n_doubletons = histograms[0].get(2, 0)
    total = sum(row.total for row in spectrum if row.length == 1)
    empty_context = (
        total,
        n_singletons,
        n_doubletons,
        model.n_words - n_singletons - n_doubletons,
    )
    model = replace(
        model,
        discounts=[estimate_discounts(counts) for counts in histograms],
        empty_context=empty_context,
    )
    metadata = {name: value for name, value in vars(model).items() if name != "folder"}
    files.create_text(spark, files.join(folder, MODEL_FILE), json.dumps(metadata))
    return model


def estimate_discounts(histogram: Mapping[int, int]) -> list[float]:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from a histogram of n-gram counts."""
    if all(histogram.get(count) for count in (1, 2, 3, 4)):
        ratio = histogram[1] / (histogram[1] + 2 * histogram[2])
        discounts = [
            count - (count + 1) * ratio * histogram[count + 1] / histogram[count]
            for count in (1, 2, 3)
        ]
        if min(discounts) > 0:
            return [0.0, *discounts]
    return [0.0, *_FALLBACK_DISCOUNTS]


def _write_word_table(texts: DataFrame, initial_model: NgramModel) -> NgramModel:
    """Write the word table and return the model with its token count and vocabulary size set."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            tokens = Tokens.of(batch["text"])
            counts = np.bincount(tokens.codes)
            yield pa.record_batch(
                {"key": tokens.keys.view(np.int64), "count": counts}
            ).filter(counts > 0)

    partial_counts = texts.mapInArrow(count_words, "key bigint, count bigint").groupBy(
        "key"
    )
    word_counts = materialize(
        partial_counts.agg(F.sum("count").alias("count")), "words"
    )
    n_tokens, n_words = word_counts.agg(
        zeroifnull(F.sum("count")), F.count("key")
    ).first()
    model = replace(initial_model, n_tokens=n_tokens, n_words=n_words)
    table = model.table("words")

    def write_shard(shard: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        keys, ranks, counts = (
            rows[name].drop_null().to_numpy() for name in ("key", "rank", "count")
        )
        table.store(
            shard[0].as_py(),
            HashArray.build(
                keys.view(np.uint64), np.stack([ranks + 1, counts]), np.uint64
            ),
        )
        return pa.table({"shard": shard})

    # Ids only need to be in approximate frequency order, so the many words that share a count are split across chunks.
    chunked = word_counts.withColumn(
        "chunk", struct(-floor(log2("count")), shiftright("key", 54))
    )
    ranked = with_running_total(chunked, [], "chunk", ["key"], lit(1), "rank")
    sharded = ranked.select(
        (shiftrightunsigned("key", 8) % table.shards).alias("shard"),
        "key",
        "rank",
        "count",
    )
    all_shards = sharded.unionByName(
        texts.sparkSession.range(table.shards).toDF("shard"), allowMissingColumns=True
    )
    all_shards.groupBy("shard").applyInArrow(write_shard, "shard bigint").count()
    return model


def _write_ngram_tables(texts: DataFrame, model: NgramModel) -> list[Row]:
    """Write the n-gram and context tables, and return the frequency spectrum."""
    max_order_table = model.table("grams", model.order)
    aggregated_tables = {
        table.name: (table, length) for table, length in _get_aggregated_tables(model)
    }

    def count_max_order_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_table = model.table("words")
        for batch in slice_batches(batches, "text"):
            yield _pack_by_shard(
                max_order_table,
                *_count_windows(model, word_table, Tokens.of(batch["text"])),
            )

    def write_ngrams(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = key[1].as_py()
        ids, counts = packets.merge(batches, model.order, 1)
        for length in range(model.order, 1, -1):
            model.table("grams", length).store(
                shard, HashArray.build(hash_rows(ids), counts)
            )
            bins, totals = _compute_spectrum(length, counts[0])
            yield packets.pack(_SPECTRUM, np.full(bins.shape[1], shard), bins, totals)
            context_stats = counts[0], counts[0] == 1, counts[0] == 2, counts[0] > 2
            yield _pack_by_shard(
                model.table("contexts", length - 1),
                *packets.aggregate_counts(ids[:-1], context_stats),
            )
            ids, counts = packets.aggregate_counts(ids[1:])
        yield _pack_by_shard(model.table("grams"), ids, counts)

    def write_aggregates(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        name, shard = key[0].as_py(), key[1].as_py()
        if name == _SPECTRUM:
            yield _spectrum_to_batch(*packets.merge(batches, 2, 2))
            return
        table, length = aggregated_tables[name]
        ids, counts = packets.merge(batches, length, table.width)
        table.store(shard, HashArray.build(hash_rows(ids), counts))
        if name == model.table("grams").name:
            yield _spectrum_to_batch(*_compute_spectrum(1, counts[0]))

    packets_df = texts.mapInArrow(count_max_order_ngrams, packets.PACKET_SCHEMA)
    partial_counts = _group_by_shard(packets_df, [max_order_table]).applyInArrow(
        write_ngrams, packets.PACKET_SCHEMA
    )
    spectrum = _group_by_shard(
        partial_counts, [table for table, _ in aggregated_tables.values()]
    ).applyInArrow(
        write_aggregates, "length bigint, count bigint, n_grams bigint, total bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("n_grams", "total"))
    return spectrum.groupBy("length", "count").agg(*sums).collect()


def _get_aggregated_tables(model: NgramModel) -> list[tuple[HashTable, int]]:
    """Return (table, entry length) for each table whose counts are aggregated across n-gram shards."""
    return [
        (model.table("grams"), 1),
        *((model.table("contexts", n), n) for n in range(1, model.order)),
    ]


def _group_by_shard(df: DataFrame, tables: list[HashTable]):
    """Group packets by table and shard, adding an empty packet per shard so that every shard file is written."""
    for table in tables:
        df = df.union(
            df.sparkSession.range(table.shards).select(
                lit(table.name), "id", lit(0), lit(b"")
            )
        )
    return df.groupBy("table", "shard")


def _count_windows(
    model: NgramModel, word_table: HashTable, tokens: Tokens
) -> tuple[np.ndarray, np.ndarray]:
    return packets.aggregate_counts(
        tokens.windows(model.word_ids(word_table, tokens)[0], model.order)
    )


def _pack_by_shard(
    table: HashTable, ids: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return packets.pack(table.name, get_ngram_shards(table, ids), ids, counts)


def _compute_spectrum(length: int, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (length, count) bins, capped at `_LARGE_COUNT`, and each bin's number of n-grams and total count."""
    clipped_counts = counts.clip(max=_LARGE_COUNT)
    totals = np.array(
        [np.bincount(clipped_counts), np.bincount(clipped_counts, counts)], np.int64
    )
    return (
        np.stack([np.full(totals.shape[1], length), np.arange(totals.shape[1])]),
        totals,
    )


def _spectrum_to_batch(bins: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [*bins.astype(np.int64), *totals], names=["length", "count", "n_grams", "total"]
    )
