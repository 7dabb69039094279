"""Pack tokenized documents into training sequences with little padding.

Documents are split only where they exceed the sequence length. The histogram of piece lengths is passed to
the linear program in :mod:`galewire.llm.cutting_stock`, whose rounded patterns define a numbered slot for
every piece. Pieces of the same length are ranked across the cluster and joined to their slots by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    repeat,
    struct,
    unhex,
    when,
)

from galewire.llm.batches import (
    byte_lengths,
    cut,
    sizes_to_offsets,
    positions_within_runs,
    slices_by_size,
)
from galewire.llm.byte_pairs import (
    DEFAULT_VOCABULARY,
    ENCODE_BATCH_BYTES,
    BytePairEncoder,
)
from galewire.llm.cutting_stock import plan_patterns
from galewire.llm.frames import (
    wrap_row,
    read_table,
    prepare_text_for_udf,
    unwrap_row,
    vocabulary_path,
)
from galewire.operators.ranking import with_group_row_number
from galewire.operators.sizing import checkpoint

_ID_BYTES = 4


def token_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 0,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    A piece has its ``doc_id``, ``start``, ``length``, the document's ``doc_tokens`` and its ``ids`` as
    little-endian 32-bit integers. A null or empty text yields only the EOS token. Every row is treated as
    a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    tokenizer_definition = Path(
        vocabulary or vocabulary_path(DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(tokenizer_definition, special=True)
        for batch in batches:
            for row_slice in slices_by_size(
                byte_lengths(batch["text"]), ENCODE_BATCH_BYTES
            ):
                encoded = encoder.encode(batch["text"][row_slice])
                offsets = encoded.offsets.to_numpy()
                ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id).astype(
                    "<u4"
                )
                doc_tokens = np.diff(offsets).astype(np.int64) + 1
                piece_counts = -(-doc_tokens // capacity)
                doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
                start = positions_within_runs(piece_counts) * capacity
                length = np.minimum(doc_tokens[doc_idx] - start, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "start": start,
                        "length": length,
                        "doc_tokens": doc_tokens[doc_idx],
                        "ids": cut(
                            ids.view(np.uint8), sizes_to_offsets(length) * _ID_BYTES
                        ),
                    }
                )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        prepare_text_for_udf("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def _generate_slots(patterns: Counter) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and the first slot's sequence and offset for each length in each pattern."""
    last_rank, first_sequence = Counter(), 0
    for pattern, count in sorted(patterns.items(), reverse=True):
        offset = 0
        for length, copies in Counter(pattern).items():
            yield length, last_rank[length] + 1, last_rank[
                length
            ] + copies * count, copies, first_sequence, offset
            last_rank[length] += copies * count
            offset += copies * length
        first_sequence += count


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled from offset 0 without gaps. Pieces of the same length are ranked
    by document and start; duplicates each get their own slot. Existing columns with the output names are
    overwritten, and others are preserved. A null or out-of-range length raises ``ValueError``.
    """
    checkpointed = checkpoint(wrap_row(pieces, "doc_id", "start", "length"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(checkpointed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces don't have a length from 1 to {capacity}."
        )
    # The linear program has one pattern per length and rounding adds few, so the capacity bounds this table's size.
    slots = pieces.sparkSession.createDataFrame(
        list(_generate_slots(plan_patterns(histogram, capacity))),
        "size long, first_rank long, last_rank long, copies long, first_sequence long, first_offset long",
    )
    ranked = with_group_row_number(checkpointed, "length", ["doc_id", "start"], "rank")
    assigned = ranked.join(
        broadcast(slots),
        expr("length = size AND rank BETWEEN first_rank AND last_rank"),
    )
    return unwrap_row(
        assigned,
        sequence_id=expr("first_sequence + (rank - first_rank) DIV copies"),
        offset=expr("first_offset + (rank - first_rank) % copies * length"),
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its padded ``ids`` and the ``piece_lengths`` for attention masks."""
    pieces = array_sort(collect_list(struct("offset", "length", "ids"))).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(
        pieces, F.sum("length").alias("tokens")
    )
    pad_length = expr(f"int(if(bit_count(tokens) = 1, 0, {capacity} - tokens))")
    padding = unhex(repeat(lit(pad_id.to_bytes(_ID_BYTES, "little").hex()), pad_length))
    content = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return sequences.select(
        "sequence_id",
        concat(content, padding).alias("ids"),
        col("pieces.length").alias("piece_lengths"),
    )


def packing_manifest(docs: DataFrame, capacity: int = 1024) -> DataFrame:
    """Return each piece's sequence and offset, with a checksum replacing its token ids to avoid shuffling them."""
    pieces = token_pieces(docs, capacity)
    return pack(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        ),
        capacity,
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into sequences of 1,024 tokens."""
    return packing_manifest(read_table(spark, data_dir, "documents"))
