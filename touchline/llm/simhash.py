"""Near-duplicate document detection using SimHash and exact, tiled Hamming distance comparisons."""

from collections.abc import Iterator
from itertools import repeat
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from touchline.llm.components import connected_components, compute_star_edges
from touchline.llm.frames import join_salted, map_texts, make_unique_column_name
from touchline.runtime import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 3
TILE_ROWS = 2048

_SEED = 42
_TILES_PER_SHARD = 16
_VOTES_PER_BATCH = 2**16 - 1
_ROWS_PER_BATCH = 64


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _VOTES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting duplicates. Text is split
    on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        return np.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            np.int64,
        )

    return map_texts(compute_fingerprints, text, "bigint")


def _build_tiles(fingerprints: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Group fingerprints by shard and population count into tiles of up to roughly ``tile_rows`` fingerprints.

    Two fingerprints within the radius must match on at least one of ``radius + 1`` disjoint bit bands. A shard holds
    the fingerprints that share a band's low bits, so comparing tiles only within a shard misses no edges. The number
    of bits in the shard key grows with the number of fingerprints.
    """
    band_bits = 64 // (radius + 1)
    target_shards = fingerprints.count() / (_TILES_PER_SHARD * tile_rows)
    shard_bits = min(band_bits, ceil(log2(max(target_shards, 2 * (radius + 1)))))
    shard_keys = [
        shiftrightunsigned("fingerprint", band * band_bits).bitwiseAND(
            2**shard_bits - 1
        )
        + (band << shard_bits)
        for band in range(radius + 1)
    ]
    sharded = fingerprints.select(
        "fingerprint",
        bit_count("fingerprint").alias("population"),
        explode(array(*shard_keys)).alias("shard"),
    )
    tile_counts = sharded.groupBy("shard", "population").agg(
        F.ceil(count("*") / tile_rows).alias("tiles")
    )
    tile_id = pmod(xxhash64("fingerprint"), "tiles").alias("tile")
    tile_groups = sharded.join(tile_counts, ["shard", "population"]).groupBy(
        "shard", "population", tile_id
    )
    return materialize(tile_groups.agg(collect_list("fingerprint").alias("members")))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left, right in zip(batch["visitors"], batch["members"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            is_within_radius = np.empty((len(left), len(right)), bool)
            for start in range(0, len(left), _ROWS_PER_BATCH):
                rows = slice(start, start + _ROWS_PER_BATCH)
                is_within_radius[rows] = (
                    np.bitwise_count((left[rows, None] ^ right).view(np.uint64))
                    <= radius
                )
            rows, columns = np.divmod(np.flatnonzero(is_within_radius), len(right))
            edges.append(compute_star_edges(left[rows], right[columns]))
        yield pa.record_batch(dict(zip("ab", np.concatenate(edges, axis=1))))


def build_similarity_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Build edges (``a``, ``b``) that connect all distinct ``fingerprint`` values within Hamming distance ``radius``.

    Tile pairs whose population counts differ by more than the radius cannot contain an edge and are never generated.
    All other candidate pairs are compared exhaustively, and each emits a spanning forest instead of all its edges.
    """
    if not 0 <= radius < 64:
        raise ValueError("The radius must be between 0 and 63 bits.")
    tiles = _build_tiles(fingerprints, radius, tile_rows)
    candidate_popcounts = explode(sequence("population", col("population") + radius))
    probe_tiles = tiles.select(
        "shard",
        struct("population", "tile").alias("home"),
        col("members").alias("visitors"),
        candidate_popcounts.alias("population"),
    )
    max_tile_ids = tiles.groupBy("shard", "population").agg(F.max("tile").alias("last"))
    candidates = probe_tiles.join(max_tile_ids, ["shard", "population"]).withColumn(
        "tile", explode(sequence(lit(0), "last"))
    )
    tile_pairs = candidates.where(col("home") <= struct("population", "tile")).join(
        tiles, ["shard", "population", "tile"]
    )
    return tile_pairs.select("visitors", "members").mapInArrow(
        lambda batches: _compare_tiles(batches, radius), "a long, b long"
    )


def _find_duplicate_components(
    df: DataFrame, id_column: str, radius: int, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` materialized, and a mapping from fingerprint to its component's minimum ``id_column`` (``first``)."""
    df = materialize(df)
    distinct_fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    )
    components = connected_components(
        build_similarity_edges(
            distinct_fingerprints.select("fingerprint"), radius, tile_rows
        )
    )
    with_roots = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    min_ids = with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return df, with_roots.drop("first").join(min_ids, "root").select(
        "fingerprint", "first"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the document's connected component.

    Blank texts share fingerprint 0 and are matched like any other text. Every row is returned, including duplicates.
    ``component_id`` is null only if all ids in the component are null.
    """
    fingerprints = documents.select(
        col("doc_id").cast("bigint"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints, components = _find_duplicate_components(
        fingerprints, "doc_id", radius, tile_rows
    )
    with_components = join_salted(
        fingerprints, components, "fingerprint", "doc_id", "inner"
    )
    return with_components.select(
        "doc_id", "fingerprint", col("first").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Null ids sort last, and ties are broken by the text's hash. If several rows share both id and hash, an arbitrary
    one is kept.
    """
    join_key = make_unique_column_name(documents, "identity")
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    ).alias(join_key)
    fingerprints = documents.select(
        row_key, simhash("text", shingle_words).alias("fingerprint")
    )
    _, components = _find_duplicate_components(
        fingerprints, join_key, radius, tile_rows
    )
    # A string key needs no cast in the join, so the join can reuse the shuffle from dropDuplicates.
    keys_to_keep = components.select(
        col("first").cast("string").alias(join_key)
    ).distinct()
    deduplicated = documents.withColumn(
        join_key, row_key.cast("string")
    ).dropDuplicates([join_key])
    return deduplicated.join(keys_to_keep, join_key, "left_semi").drop(join_key)
