"""Shingle sets and prefix signatures for the distinct texts in a corpus.

Sorting a set's shingles requires their global document frequencies, a table larger than the corpus
itself. Texts are therefore hash-partitioned into blocks of bounded size. Each block's partial counts
are shuffled to shingle buckets for aggregation, and only the totals for shingles that occur in more
than one text are shuffled back.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh3_128_digest
from zstandard import ZstdCompressor, ZstdDecompressor

from eventlake.llm.batches import (
    apply_batch_udf,
    hashed_words,
    pack_groups,
    lookup_indices,
    repeat_per_element,
    flatten_list_column,
    encode_utf8,
    values,
)
from eventlake.llm.columns import ColumnOrName
from eventlake.llm.prefixes import PrefixScheme

_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_LOW_32_BITS_MASK = 2**32 - 1
# Number of digests cached per task to avoid repeatedly shuffling heavily duplicated texts.
_DEDUP_CACHE_SIZE = 500_000


def fingerprint_text(text: ColumnOrName) -> Column:
    """Return the ``digest`` and ``n_words`` of a text after normalizing ASCII case and whitespace."""

    def compute_fingerprint(content: bytes) -> tuple[bytes, int]:
        words = content.lower().split()
        return xxh3_128_digest(b" ".join(words)), len(words)

    return apply_batch_udf(
        compute_fingerprint, "digest binary, n_words long", encode_utf8(text)
    )


def build_shingle_sets(
    docs: DataFrame,
    text: ColumnOrName,
    width: int,
    scheme: PrefixScheme,
    num_blocks: int,
) -> DataFrame:
    """Return one row per distinct non-blank text, with its ``digest``, ``node`` ID and set ``size``.

    ``tokens`` holds the hashes of shingles shared with other texts, and ``signature`` and ``reach``
    come from ``scheme``. All three are empty if too few shingles are shared to meet the threshold.
    """
    processor = _BlockProcessor(width, scheme, num_blocks)
    texts = (
        docs.select(encode_utf8(text))
        .mapInArrow(_deduplicate_texts, "digest binary, words binary")
        .withColumn("block", pmod(xxhash64("digest"), lit(num_blocks)))
    )
    shared_counts = (
        texts.groupBy("block")
        .applyInArrow(
            lambda block: processor.count(block),
            "bucket long, keys array<int>, counts array<int>, block long",
        )
        .groupBy("bucket")
        .applyInArrow(
            _find_shared_keys, "block long, slots array<long>, counts array<long>"
        )
    )
    return (
        texts.groupBy("block")
        .cogroup(shared_counts.groupBy("block"))
        .applyInArrow(
            lambda block, counts: processor.sign(block, counts),
            "digest binary, node long, size long, "
            "tokens array<long>, signature array<long>, reach array<long>",
        )
    )


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct hashes of all ``width``-word shingles. Shorter texts yield one shingle."""
    num_shingles = max(len(word_hashes) - width, 0) + 1
    shingles = word_hashes[:num_shingles].copy()
    for offset in range(1, min(width, len(word_hashes))):
        shingles *= _HASH_MULTIPLIER
        shingles += word_hashes[offset : offset + num_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _deduplicate_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = ZstdCompressor(level=1)
    seen_digests = set()
    for batch in batches:
        digests, compressed_texts = [], []
        for content in values(batch.column(0)):
            normalized = b" ".join(content.lower().split())
            if (
                normalized
                and (digest := xxh3_128_digest(normalized)) not in seen_digests
            ):
                seen_digests.add(digest)
                digests.append(digest)
                compressed_texts.append(bytearray(compressor.compress(normalized)))
        if len(seen_digests) > _DEDUP_CACHE_SIZE:
            seen_digests.clear()
        if digests:
            yield pa.record_batch({"digest": digests, "words": compressed_texts})


def _find_shared_keys(counted: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return the totals above one, grouped by source block."""
    keys = flatten_list_column(counted, "keys")
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, flatten_list_column(counted, "counts")).astype(
        np.int64
    )[inverse]
    is_shared = totals > 1
    slots = (
        counted["bucket"][0].as_py() << 32
        | keys[is_shared].astype(np.int64) & _LOW_32_BITS_MASK
    )
    source_blocks = repeat_per_element(counted, "block", along="keys")[is_shared]
    return pack_groups("block", source_blocks, slots=slots, counts=totals[is_shared])


@dataclass(frozen=True)
class _BlockProcessor:
    width: int
    scheme: PrefixScheme
    buckets: int

    def count(self, texts: pa.Table) -> pa.Table:
        slots, counts = np.unique(self._slots(self._sets(texts)), return_counts=True)
        keys = slots.astype(np.int32)
        counts = counts.astype(np.int32)
        bucket_counts = pack_groups("bucket", slots >> 32, keys=keys, counts=counts)
        return bucket_counts.append_column(
            "block", pa.repeat(texts["block"][0], len(bucket_counts))
        )

    def sign(self, texts: pa.Table, shared_counts: pa.Table) -> pa.Table:
        sets = self._sets(texts)
        sizes = [len(shingles) for shingles in sets.values()]
        slot_indices = lookup_indices(
            flatten_list_column(shared_counts, "slots"), self._slots(sets)
        )
        frequencies = np.append(flatten_list_column(shared_counts, "counts"), 1)[
            slot_indices
        ]

        signature_rows = []
        for shingles, counts in zip(
            sets.values(), np.split(frequencies, np.cumsum(sizes))
        ):
            size, is_shared = len(shingles), counts > 1
            tokens = shingles[is_shared]
            if len(tokens) < self.scheme.least_overlap(size):
                signature_rows.append(([], [], []))
            else:
                signature_rows.append(
                    (tokens, *self.scheme.sign(tokens, counts[is_shared], size))
                )
        node_ids = texts["block"][0].as_py() << 32 | np.arange(len(sets))
        array_cols = [
            pa.array(col, pa.list_(pa.int64())) for col in zip(*signature_rows)
        ]
        column_names = ["digest", "node", "size", "tokens", "signature", "reach"]
        return pa.table([list(sets), node_ids, sizes, *array_cols], column_names)

    def _sets(self, texts: pa.Table) -> dict[bytes, np.ndarray]:
        """Build the block's shingle sets, sorted by digest so node IDs are stable across retries."""
        decompress = ZstdDecompressor().decompress
        texts_by_digest = dict(
            zip(texts["digest"].to_pylist(), texts["words"].to_pylist())
        )
        digests = sorted(texts_by_digest)
        hashes, counts = hashed_words(
            [decompress(texts_by_digest[digest]) for digest in digests]
        )
        hashed_texts = zip(digests, np.split(hashes, np.cumsum(counts)))
        return {
            digest: _shingle_hashes(word_hashes, self.width)
            for digest, word_hashes in hashed_texts
        }

    def _slots(self, sets: dict[bytes, np.ndarray]) -> np.ndarray:
        """Map each shingle to a counter slot: a bucket ID and a 32-bit key within that bucket.

        At most about one shingle in 500 collides with another, which inflates its frequency. This
        does not affect correctness, since any ordering works as long as all sets use the same one.
        """
        shingles = np.concatenate(list(sets.values()))
        return (shingles >> 32) % self.buckets << 32 | shingles & _LOW_32_BITS_MASK
