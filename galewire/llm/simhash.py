"""Detect near-duplicate documents using SimHash (Charikar, 2002) and pivot-based pruning.

A pivot table holds each fingerprint's Hamming distances to 32 reference fingerprints. By the triangle
inequality, the largest difference in pivot distances is a lower bound on a pair's Hamming distance (Micó,
Oncina and Vidal, 1994). This prunes nearly all pairs, and the remaining candidates are verified.

Pivots alone would leave a constant fraction of all pairs to compare, so fingerprints are first bucketed
by blocks of bits. Every near-duplicate pair shares at least one bucket, so there are no false negatives.
Each task emits a spanning forest of its matches rather than every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    count_if,
    expr,
    lower,
    lpad,
    min_by,
    struct,
)

from galewire.llm.batches import split_batches, mix64
from galewire.llm.frames import wrap_row, read_table, prepare_text_for_udf, unwrap_row
from galewire.operators.components import connected_components
from galewire.operators.sizing import MeasuredFrame, checkpoint, measure
from galewire.operators.skew import broadcast_or_salted_join, salted_join

_SEED = 42
_PIVOTS = mix64(np.arange(32))
_VOTE_BATCH_SIZE = 2**16 - 1
_USUAL_BUCKET = 128
_SEARCHED_AT_ONCE = 2**16


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), signed=True)


def simhash(column: str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint by bitwise majority vote over the XXH64 hashes of its shingles.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count each time.
    Text shorter than a shingle is treated as one shingle, and null or blank text hashes to 0.
    """

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            yield pa.array(
                [_simhash(text, shingle_words) for text in texts.to_pylist()],
                pa.int64(),
            )

    return compute_fingerprints(prepare_text_for_udf(column).cast("binary"))


def _block_masks(num_fingerprints: int, max_bits: int) -> list[int]:
    """Build bit masks so any near-duplicate pair matches under at least one. Larger inputs get more, wider masks."""
    valid_block_counts = (
        n
        for n in count(1)
        if num_fingerprints <= _USUAL_BUCKET * 2 ** (64 * n / (max_bits + n))
    )
    blocks_per_mask = next(valid_block_counts)
    blocks = [
        sum(1 << bit for bit in range(start, 64, max_bits + blocks_per_mask))
        for start in range(max_bits + blocks_per_mask)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_candidate_buckets(
    distinct: MeasuredFrame, max_bits: int, tile_size: int
) -> DataFrame:
    """Assign fingerprints to buckets, splitting skewed buckets into tiles with one comparison group per tile pair."""
    keys = (
        f"xxhash64({mask}L, fingerprint & {mask}L)"
        for mask in _block_masks(distinct.rows, max_bits)
    )
    bucketed = distinct.frame.selectExpr(
        "fingerprint", f"explode(array({', '.join(keys)})) AS bucket"
    )
    skewed_buckets = (
        bucketed.groupBy("bucket")
        .agg(ceil(F.count("*") / tile_size).alias("tiles"))
        .filter("tiles > 1")
    )
    tiled = broadcast_or_salted_join(bucketed, skewed_buckets, "bucket", "left").fillna(
        {"tiles": 1}
    )
    own_tile = "pmod(xxhash64(fingerprint), tiles) AS own"
    other_tile = "explode(sequence(0, tiles - 1)) AS other"
    tile_pairs = tiled.selectExpr("*", own_tile, other_tile).filter(
        "own != other OR tiles = 1"
    )
    return tile_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS meeting",
        "fingerprint",
    )


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root[:] = root[root]


def _spanning_edges(rows: pa.Table, max_bits: int) -> pa.RecordBatch:
    """Return edges from fingerprints to their component roots within each comparison group (``meeting``)."""
    group_ids = rows["meeting"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    pivot_dists = np.bitwise_count(fingerprints[:, None] ^ _PIVOTS).view(np.int8)
    order = np.lexsort((pivot_dists[:, 0], group_ids))
    group_ids = group_ids[order]
    fingerprints = fingerprints[order]
    pivot_dists = pivot_dists[order]
    root = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for offset in count(1):
        # Rows are sorted by distance to the first pivot, so a row is done once that pivot prunes its next candidate.
        active = active[active + offset < len(fingerprints)]
        in_range = pivot_dists[active + offset, 0] - pivot_dists[active, 0] <= max_bits
        active = active[in_range & (group_ids[active + offset] == group_ids[active])]
        if not len(active):
            break
        unmerged = active[root[active] != root[active + offset]]
        candidates = unmerged[
            np.abs(pivot_dists[unmerged] - pivot_dists[unmerged + offset]).max(axis=1)
            <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_bits
        ]
        _union_components(root, matches, matches + offset)
    non_roots = np.flatnonzero(root != np.arange(len(fingerprints)))
    return pa.record_batch(
        {
            "src": fingerprints[non_roots].view(np.int64),
            "dst": fingerprints[root[non_roots]].view(np.int64),
        }
    )


def _find_similarity_edges(
    distinct: MeasuredFrame, max_bits: int, tile_size: int
) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            group_ids = batch["meeting"].to_numpy()
            if sum(map(len, buffered)) >= _SEARCHED_AT_ONCE and (
                split_idx := np.searchsorted(group_ids, group_ids[-1])
            ):
                yield _spanning_edges(
                    pa.Table.from_batches([*buffered, batch[:split_idx]]), max_bits
                )
                buffered, batch = [], batch[split_idx:]
            buffered.append(batch)
        if buffered:
            yield _spanning_edges(pa.Table.from_batches(buffered), max_bits)

    partitioned = (
        _assign_candidate_buckets(distinct, max_bits, tile_size)
        .repartition("meeting")
        .sortWithinPartitions("meeting", "fingerprint")
    )
    return partitioned.mapInArrow(find_partition_edges, "src long, dst long")


def group_fingerprints(
    fingerprints: DataFrame, max_bits: int = 4, tile_size: int = 512
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's canonical row, returned as ``first``.

    Groups are connected components of fingerprints within Hamming distance ``max_bits``. The canonical row has
    the smallest ``doc_id`` (nulls last), then the smallest fingerprint. Fingerprints are deduplicated first.
    """
    sort_key = expr("(doc_id IS NULL AS unnamed, doc_id, fingerprint)")
    distinct = measure(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    )
    edges = checkpoint(_find_similarity_edges(distinct, max_bits, tile_size))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = checkpoint(
        broadcast_or_salted_join(distinct.frame, components, "fingerprint")
    )
    canonical_rows = members.groupBy("component").agg(F.min(sort_key).alias("first"))
    canonical_lookup = broadcast_or_salted_join(
        members, canonical_rows, "component"
    ).select("fingerprint", "first")
    return broadcast_or_salted_join(
        distinct.frame, canonical_lookup, "fingerprint", "left"
    ).select("fingerprint", coalesce("first", sort_key).alias("first"))


def _group_documents(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    fingerprints = checkpoint(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return salted_join(
        fingerprints,
        checkpoint(group_fingerprints(fingerprints, max_bits)),
        "fingerprint",
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` (its group's smallest id).

    Null and blank texts share a fingerprint and are matched like any others. Duplicate rows are preserved,
    and sharing an id does not put rows in the same group. A group whose ids are all null has a null
    ``component_id``. Other columns are ignored.
    """
    return _group_documents(docs, shingle_words, max_bits).selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by smallest fingerprint, then text.
    Only ids with rows to drop are joined to the texts, which avoids shuffling the texts when those ids are few.
    """
    key = struct("doc_id").alias("key")
    flagged = _group_documents(docs, shingle_words, max_bits).select(
        key,
        "fingerprint",
        expr("doc_id <=> first.doc_id AND fingerprint = first.fingerprint AS wins"),
    )
    id_stats = flagged.groupBy("key").agg(
        F.count("*").alias("rows"), bool_or("wins").alias("contested")
    )
    duplicate_ids = measure(
        id_stats.filter("rows > 1 OR NOT contested").drop("rows"),
        contested=count_if("contested"),
    )
    deduplicated = broadcast_or_salted_join(
        wrap_row(docs, key), duplicate_ids, "key", "anti"
    ).select("row")
    if duplicate_ids.figures["contested"]:
        # These ids have multiple rows, at least one of them canonical, so disambiguate by fingerprint.
        ambiguous_ids = duplicate_ids.viewed_as(duplicate_ids.frame.filter("contested"))
        canonical_keys = (
            broadcast_or_salted_join(
                flagged.filter("wins"), ambiguous_ids, "key", "semi"
            )
            .select("key", "fingerprint")
            .distinct()
        )
        candidates = broadcast_or_salted_join(
            wrap_row(docs, key, prepare_text_for_udf("text").alias("text")),
            ambiguous_ids,
            "key",
            "semi",
        )
        candidates = candidates.withColumn(
            "fingerprint", simhash("text", shingle_words)
        )
        candidates = broadcast_or_salted_join(
            checkpoint(candidates), canonical_keys, ["key", "fingerprint"], "semi"
        )
        deduplicated = deduplicated.union(
            candidates.groupBy("fingerprint")
            .agg(min_by("row", "text").alias("row"))
            .select("row")
        )
    return unwrap_row(deduplicated)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))
