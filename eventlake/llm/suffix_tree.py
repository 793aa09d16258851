"""A probabilistic suffix tree over words: a language model with variable-length contexts.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). The root is a unigram model
of the training vocabulary. A longer context becomes a state if it is frequent and its next-word
distribution diverges enough from that of its suffix. A state discounts its frequent next words and
backs off to its suffix with the remaining probability mass. Each word is scored in the longest
state that matches the preceding words. Counts and states grow with the corpus, so they are all
stored as DataFrames.

Text is split on whitespace and ASCII letters are lowercased. Words and n-grams are identified by
64-bit hashes. Every text, including a null or empty one, ends with an extra boundary token.
Duplicate rows are counted each time they occur.
"""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import sha256
from itertools import chain
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    rand,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from eventlake.llm.batches import (
    to_binary_array,
    block_size,
    from_binary_column,
    hashed_words,
    encode_utf8,
    values,
)
from eventlake.llm.columns import ColumnOrName, column
from eventlake.operators.skew import (
    MAX_SHARES,
    SAMPLES_PER_SHARE,
    SHARES_PER_TASK,
    skew_join,
)
from eventlake.runtime import materialize, materialize_job

# Estimated bytes per token, used to size the chunks of text that tasks process.
_TOKEN_BYTES = 6

# Chunks are hashed in batches of this many tokens so that the arrays fit in the CPU cache.
_CACHED_TOKENS = 32_000

# Key of the boundary token at the start and end of each text.
_BOUNDARY = 0

# An n-gram's key is its prefix's key rotated left by this many bits, XOR its last word's key.
_ROTATION = 21

# Up to this many n-grams of each length are sent to every task; the rest are joined. This does
# not affect scores.
_COMMON_SEQUENCES = 1_000_000

# Shuffles use two bytes for a text's index within its chunk and to encode the most common words.
_UINT16 = np.dtype(np.uint16)
_UINT16_MAX = np.iinfo(_UINT16).max

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. ``vocabulary`` holds the ``key`` and ``count`` of every training token.

    Each row of ``weights`` identifies an n-gram by ``length`` and ``key``. Every occurrence of the
    n-gram adds ``weight`` to the root score. If ``is_state`` is true, this is the state's backoff
    weight; otherwise it replaces the backoff probability with the state's own for the last word.
    ``count`` is the n-gram's frequency in the training texts.
    """

    vocabulary: DataFrame
    train_tokens: int
    pseudo_count: float
    root_total: float
    weights: DataFrame

    def score(
        self,
        docs: DataFrame,
        *,
        doc_id: ColumnOrName = "doc_id",
        text: ColumnOrName = "text",
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training) and two scores per row.

        ``score`` is the text's log10 probability; ``root_score`` is the same using only unigrams.
        ``docs`` is scanned again for each n-gram length, so it must be deterministic.
        """
        texts = docs.select(
            column(doc_id).alias("doc_id"), encode_utf8(text).alias("text")
        )
        with _shuffle_cleanup_enabled(docs.sparkSession):
            return materialize_job(docs.sparkSession, lambda: self._scores(texts))

    def _scores(self, docs: DataFrame) -> DataFrame:
        digest = unhex(sha2("text", 256)).alias("digest")
        doc_digests = materialize(
            docs.select("doc_id", digest, _estimate_token_count_column())
        )
        texts = docs.select("text")
        num_tokens = _total_size(doc_digests)
        terms_by_length = self._terms()
        hot_ngrams = _find_hot_sequences(
            texts, list(terms_by_length), block_size(num_tokens) / SHARES_PER_TASK
        )

        partial_sums = []
        for length, terms_df in terms_by_length.items():
            hot_keys = hot_ngrams.where(col("length") == length).select("key")
            common_table = _common_terms(
                terms_df, hot_keys, self.train_tokens / _COMMON_SEQUENCES
            )
            sums = _sum_terms_by_text(
                texts,
                terms_df.drop("count"),
                common_table,
                length,
                num_tokens + terms_df.count(),
            )
            partial_sums.append(materialize(sums))

        # Each sum comes from a single pass and is identical across duplicates of a text.
        sums = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_sums
        )
        sums = sums.groupBy("digest").agg(
            *(F.max(name).alias(name) for name in sums.columns[1:])
        )
        root_score = col("n_tokens") * log10(self.pseudo_count / self.root_total) + col(
            "worth"
        )
        return skew_join(doc_digests, sums, ["digest"], "left").select(
            "doc_id",
            "n_tokens",
            col("seen").cast("long").alias("n_known"),
            root_score.alias("root_score"),
            sum(
                (col(f"weight_{length}") for length in terms_by_length), root_score
            ).alias("score"),
        )

    def _terms(self) -> dict[int, DataFrame]:
        """Map each n-gram length to a DataFrame of ``key``, ``count`` and additive score terms."""
        lengths = {
            1,
            *(row.length for row in self.weights.select("length").distinct().collect()),
        }
        terms_by_length = {
            length: self.weights.where(col("length") == length).select(
                "key", "count", col("weight").alias(f"weight_{length}")
            )
            for length in sorted(lengths)
        }
        unigram_weight = F.log10(col("count") / self.pseudo_count + 1)
        unigrams = self.vocabulary.withColumns(
            {"seen": lit(1.0), "worth": unigram_weight}
        )
        return terms_by_length | {
            1: unigrams.unionByName(terms_by_length[1], allowMissingColumns=True)
        }


def fit_suffix_tree(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    max_context: int = 3,
    min_count: int = 3,
    discount: float = 0.75,
    pseudo_count: float = 0.1,
) -> SuffixTree:
    """Fit the model on all texts using exact counts, with one pass per context length.

    An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size.
    The root adds ``pseudo_count`` to the count of every word and of the unknown word. With no
    training texts, the unknown word gets all the probability mass and every score is 0.
    """
    spark = docs.sparkSession
    texts = docs.select(encode_utf8(text).alias("text"))
    with _shuffle_cleanup_enabled(spark):
        vocabulary = materialize(
            _count_words(
                texts, _total_size(texts.select(_estimate_token_count_column()))
            )
        )
    num_tokens, vocab_size = vocabulary.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    root_total = num_tokens + pseudo_count * (vocab_size + 1)
    bic_penalty = log(max(num_tokens, 2)) / 2
    common_words = vocabulary.where(
        col("count") >= num_tokens / _COMMON_SEQUENCES
    ).toArrow()
    word_dictionary = common_words.sort_by([("count", "descending")])["key"].to_numpy()[
        :_UINT16_MAX
    ]

    def build_level(length: int, lower_order: DataFrame) -> DataFrame:
        """Return the frequent n-grams of one length and the contexts retained as states."""
        frequent_ngrams = materialize(
            _frequent_sequences(texts, length, min_count, num_tokens, word_dictionary)
        )
        ngram_probs = materialize(
            _with_probabilities(frequent_ngrams, lower_order, discount, num_tokens)
        )
        states = materialize(_prune_contexts(ngram_probs, bic_penalty))
        ngrams = skew_join(
            ngram_probs, states.drop("total"), ["context"], "left"
        ).selectExpr(
            f"{length} AS length",
            "key",
            "false AS is_state",
            "log10(own / inherited / backoff) AS weight",
            "count",
            "suffix",
            "if(backoff IS NULL, inherited, own) AS chance",
        )
        state_exprs = (
            f"{length - 1}",
            "context",
            "true",
            "log10(backoff)",
            "total",
            "NULL",
            "NULL",
        )
        return ngrams.union(states.selectExpr(*state_exprs))

    def build_weights() -> DataFrame:
        root_prob = (col("count") + pseudo_count) / root_total
        frequent_words = vocabulary.where(col("count") >= min_count)
        lower_order = frequent_words.withColumns(
            {"suffix": lit(0).cast("long"), "chance": root_prob}
        )
        weights = spark.range(0).selectExpr(
            "0 length", "id key", "true is_state", "0D weight", "id count"
        )
        for length in range(2, max_context + 2):
            level_df = materialize_job(spark, partial(build_level, length, lower_order))
            lower_order = level_df.where("NOT is_state")
            weights = weights.union(
                level_df.where("weight IS NOT NULL").select(weights.columns)
            )
        return weights

    with _shuffle_cleanup_enabled(spark):
        weights = materialize_job(spark, build_weights)
    return SuffixTree(vocabulary, num_tokens, pseudo_count, root_total, weights)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup between passes, unless the session already configures it."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def _with_probabilities(
    frequent_ngrams: DataFrame, lower_order: DataFrame, discount: float, num_tokens: int
) -> DataFrame:
    """Add ``context`` and the discounted (``own``) and lower-order (``inherited``) probability."""
    hot_ngrams = lower_order.where(col("count") >= num_tokens / MAX_SHARES)

    def join_lower_order(rows: DataFrame, join_key: str, **columns: str) -> DataFrame:
        # The counts identify join keys that may be skewed. Broadcast those, and shuffle the
        # matching n-grams by their own keys to spread them across partitions.
        def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
            exprs = (f"{old} AS {prefix}_{new}" for new, old in columns.items())
            return df.selectExpr(f"key AS {prefix}", *exprs)

        shuffle_key = when(col("hot").isNull(), col(join_key)).otherwise(col("key"))
        return (
            rows.join(
                broadcast(select_prefixed(hot_ngrams, "hot")),
                col(join_key) == col("hot"),
                "left",
            )
            .join(
                select_prefixed(lower_order, "cold"), shuffle_key == col("cold"), "left"
            )
            .selectExpr(
                *rows.columns,
                *(f"coalesce(hot_{name}, cold_{name}) {name}" for name in columns),
            )
        )

    ngrams = frequent_ngrams.withColumn(
        "context", expr(_rotate_left_sql("key ^ word", 64 - _ROTATION))
    )
    with_context = (
        join_lower_order(ngrams, "context", total="count", suffix="suffix")
        .withColumn("suffix", expr(f"{_rotate_left_sql('suffix', _ROTATION)} ^ word"))
        .drop("word")
    )
    discounted_prob = (col("count") - discount) / col("total")
    return join_lower_order(with_context, "suffix", inherited="chance").withColumn(
        "own", discounted_prob
    )


def _rotate_left_sql(key: str, bits: int) -> str:
    return f"(shiftleft({key}, {bits}) | shiftrightunsigned({key}, {64 - bits}))"


def _prune_contexts(ngrams: DataFrame, price: float) -> DataFrame:
    """Keep a context if its count times its Kullback-Leibler divergence from its suffix exceeds
    a penalty of ``price`` per frequent next word (the Bayesian information criterion).
    """
    remaining_mass = greatest(1 - F.sum("inherited"), lit(float(np.finfo(float).eps)))
    backoff = (1 - F.sum("own")) / remaining_mass
    backoff_count = F.max("total") - F.sum("count")
    divergence = expr("sum(count * ln(own / inherited))") + backoff_count * F.log(
        backoff
    )
    return (
        ngrams.groupBy("context")
        .agg(
            F.max("total").alias("total"),
            backoff.alias("backoff"),
            (divergence > price * F.count("*")).alias("retained"),
        )
        .where("retained")
        .drop("retained")
    )


def _count_words(texts: DataFrame, num_tokens: int) -> DataFrame:
    """Return the ``key`` and ``count`` of every distinct token."""
    chunk_size, num_buckets = _plan_token_partitions(texts, num_tokens)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_token_chunks(batches, chunk_size):
            keys, counts = np.unique(chunk.tokens[chunk.predicted], return_counts=True)
            offsets = _group_offsets(_bucket(keys, num_buckets), num_buckets)
            yield _pack_by_bucket(offsets, keys=keys, counts=counts.astype(np.int32))

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys = from_binary_column(partial_counts, "keys", np.int64)
        keys, _, counts = _count_by_key(
            keys, from_binary_column(partial_counts, "counts", np.int32)
        )
        return pa.table({"key": keys, "count": counts})

    return (
        texts.mapInArrow(count_partition, "bucket long, keys binary, counts binary")
        .groupBy("bucket")
        .applyInArrow(merge_counts, "key long, count long")
    )


def _frequent_sequences(
    texts: DataFrame,
    length: int,
    min_count: int,
    num_tokens: int,
    word_dictionary: np.ndarray,
) -> DataFrame:
    """Return the ``key``, last ``word`` and ``count`` of the frequent n-grams of one length.

    The last word is shuffled as its 1-based index in ``word_dictionary``, or as 0 and its full key.
    """
    chunk_size, num_buckets = _plan_token_partitions(texts, num_tokens)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(word_dictionary)
        for chunk in _iter_token_chunks(batches, chunk_size):
            is_ngram_end, keys = chunk.sequences(length)
            keys, positions, counts = _count_by_key(keys[is_ngram_end])
            words = chunk.tokens[is_ngram_end][positions]
            codes = (index.get_indexer(words) + 1).astype(_UINT16)
            offsets = _group_offsets(_bucket(keys, num_buckets), num_buckets)
            rare_indices = np.flatnonzero(codes == 0)
            batch = _pack_by_bucket(
                offsets, keys=keys, counts=counts.astype(np.int32), codes=codes
            )
            yield batch.append_column(
                "rare",
                to_binary_array(
                    words[rare_indices], np.searchsorted(rare_indices, offsets)
                ),
            )

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        keys = from_binary_column(partial_counts, "keys", np.int64)
        codes = from_binary_column(partial_counts, "codes", _UINT16)
        words = np.append(0, word_dictionary)[codes]
        words[codes == 0] = from_binary_column(partial_counts, "rare", np.int64)
        keys, positions, counts = _count_by_key(
            keys, from_binary_column(partial_counts, "counts", np.int32)
        )
        frequent = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "key": keys[frequent],
                "word": words[positions[frequent]],
                "count": counts[frequent],
            }
        )

    packed_schema = "bucket long, keys binary, counts binary, codes binary, rare binary"
    return (
        texts.mapInArrow(count_partition, packed_schema)
        .groupBy("bucket")
        .applyInArrow(merge_counts, "key long, word long, count long")
    )


def _common_terms(terms_df: DataFrame, hot_keys: DataFrame, count: float) -> pa.Table:
    """Collect terms for keys seen at least ``count`` times and all hot keys, even unmatched ones."""
    return (
        terms_df.join(
            broadcast(hot_keys.withColumn("is_hot", lit(True))), "key", "left"
        )
        .where(col("is_hot") | (col("count") >= count))
        .drop("is_hot", "count")
        .unionByName(hot_keys, allowMissingColumns=True)
        .toArrow()
    )


def _sum_terms_by_text(
    texts: DataFrame,
    terms_df: DataFrame,
    common_table: pa.Table,
    length: int,
    num_tokens: int,
) -> DataFrame:
    """Return each text's ``digest``, ``n_tokens`` and term sums over its n-grams of one length.

    ``terms_df`` has a ``key`` followed by the term columns. Each chunk looks up keys locally in
    ``common_table`` and sends lookup requests for the rest to the buckets of ``terms_df``. Its
    partial sums (the ``ledger`` column) are attached to one request and later merged with all the
    responses, so the texts themselves are never persisted or shuffled.
    """
    chunk_size, num_buckets = _plan_token_partitions(texts, num_tokens)
    term_cols = terms_df.columns[1:]
    partial_dtype = np.dtype(
        [("digest", "V32"), ("n_tokens", "i8"), ("sums", "f8", (len(term_cols),))]
    )
    common_keys, common_terms = _sum_terms_by_key(common_table, term_cols)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(common_keys)
        terms = [np.append(term, 0) for term in common_terms.T]
        first_chunk_id = TaskContext.get().partitionId() << 32
        for chunk_id, chunk in enumerate(
            _iter_token_chunks(batches, chunk_size), first_chunk_id
        ):
            is_ngram_end, keys = chunk.sequences(length)
            term_indices = index.get_indexer(keys)
            term_indices[~is_ngram_end] = -1

            partials = np.empty(len(chunk.texts), partial_dtype)
            partials["digest"] = [sha256(text).digest() for text in chunk.texts]
            partials["n_tokens"] = chunk.n_tokens
            partials["sums"] = np.column_stack(
                [chunk.sums(term[term_indices]) for term in terms]
            )
            partial_offsets = _group_offsets(
                np.random.default_rng(chunk_id).integers(num_buckets, size=1),
                num_buckets,
            )

            misses = np.flatnonzero(is_ngram_end & (term_indices < 0))
            bucket_ids = _bucket(keys, num_buckets)[misses]
            order = np.argsort(bucket_ids, kind="stable")
            misses = misses[order]
            offsets = _group_offsets(bucket_ids[order], num_buckets)
            yield (
                _pack_by_bucket(offsets, keys=keys[misses], rows=chunk.rows()[misses])
                .append_column("chunk", pa.array(np.full(num_buckets, chunk_id)))
                .append_column(
                    "ledger", to_binary_array(partials, partial_offsets * len(partials))
                )
            )

    def look_up_terms(requests: pa.Table, bucket_terms: pa.Table) -> pa.Table:
        keys, terms = _sum_terms_by_key(bucket_terms, term_cols)
        term_indices = pd.Index(keys).get_indexer(
            from_binary_column(requests, "keys", np.int64)
        )
        hits = np.flatnonzero(term_indices >= 0)
        request_sizes = (
            pc.binary_length(requests["rows"]).to_numpy() // _UINT16.itemsize
        )
        request_ids = np.repeat(
            np.arange(len(requests), dtype=np.int32), request_sizes
        )[hits]
        rows = from_binary_column(requests, "rows", _UINT16)[hits]
        starts = np.flatnonzero(_run_start_mask(request_ids) | _run_start_mask(rows))
        sums = np.add.reduceat(terms[term_indices[hits]], starts)
        offsets = _group_offsets(request_ids[starts], len(requests))
        return (
            requests.select(["chunk", "ledger"])
            .append_column("rows", to_binary_array(rows[starts], offsets))
            .append_column("sums", to_binary_array(sums, offsets))
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        partials = from_binary_column(responses, "ledger", partial_dtype)
        rows = from_binary_column(responses, "rows", _UINT16)
        sums = from_binary_column(responses, "sums", partial_dtype["sums"])
        sums = partials["sums"] + _sum_terms_by_row(rows, sums, len(partials))
        digests = to_binary_array(partials["digest"], np.arange(len(partials) + 1))
        return pa.table(
            [digests, partials["n_tokens"], *sums.T], ["digest", "n_tokens", *term_cols]
        )

    # Sort so that texts keep their indices if a task is retried after some lookups have completed.
    requests_df = texts.sortWithinPartitions("text").mapInArrow(
        build_requests,
        "bucket long, keys binary, rows binary, chunk long, ledger binary",
    )
    bucket = expr(f"shiftright((shiftright(key, 32) + {2**31}) * {num_buckets}, 32)")
    output_schema = ", ".join(
        ["digest binary", "n_tokens long", *(f"{name} double" for name in term_cols)]
    )
    return (
        requests_df.groupBy("bucket")
        .cogroup(terms_df.withColumn("bucket", bucket).groupBy("bucket"))
        .applyInArrow(
            look_up_terms, "chunk long, ledger binary, rows binary, sums binary"
        )
        .groupBy("chunk")
        .applyInArrow(merge_responses, output_schema)
    )


def _find_hot_sequences(
    texts: DataFrame, lengths: Sequence[int], size: float
) -> DataFrame:
    """Return the ``length`` and ``key`` of n-grams estimated to occur at least ``size`` times.

    Sampling only affects how work is distributed. Texts are sampled in proportion to their size,
    then about one n-gram is sampled from each, so most texts never need to be tokenized.
    """
    sample_rate = min(SAMPLES_PER_SHARE / size, 1.0)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for chunk in _iter_token_chunks(batches, _CACHED_TOKENS):
            sample_probs = np.array(
                [
                    max(1 / _estimate_token_count(text), sample_rate)
                    for text in chunk.texts
                ]
            )
            is_sampled = rng.random(len(chunk.tokens)) < sample_probs[chunk.rows()]
            for length in lengths:
                is_ngram_end, keys = chunk.sequences(length)
                keys = keys[is_sampled & is_ngram_end]
                yield pa.record_batch(
                    {"length": np.full(len(keys), length, np.int32), "key": keys}
                )

    return materialize(
        texts.where(rand(0) < _estimate_token_count_column() * sample_rate)
        .mapInArrow(sample_ngrams, "length int, key long")
        .groupBy("length", "key")
        .count()
        .where(col("count") >= SAMPLES_PER_SHARE)
        .orderBy(desc("count"))
        .limit(MAX_SHARES)
        .drop("count")
    )


def _estimate_token_count(text: bytes) -> int:
    """Estimate a text's token count from its length in bytes."""
    return len(text) // _TOKEN_BYTES + 2


def _estimate_token_count_column() -> Column:
    """Return ``_estimate_token_count`` as an expression on the ``text`` column."""
    return expr(f"octet_length(text) div {_TOKEN_BYTES} + 2").alias("size")


def _total_size(rows: DataFrame) -> int:
    return rows.agg(zeroifnull(F.sum("size"))).first()[0]


def _plan_token_partitions(texts: DataFrame, num_tokens: int) -> tuple[int, int]:
    """Return the chunk size in tokens and the number of shuffle buckets."""
    chunk_size = block_size(num_tokens)
    return chunk_size, max(
        ceil(num_tokens / chunk_size),
        texts.sparkSession.sparkContext.defaultParallelism,
    )


def _bucket(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Assign keys to equal-width range buckets, so sorted keys are already grouped by bucket."""
    return (((keys >> 32) + 2**31) * num_buckets >> 32).astype(
        np.min_scalar_type(num_buckets)
    )


def _group_offsets(group_ids: np.ndarray, count: int) -> np.ndarray:
    """Return the start offsets of ``count`` groups in sorted ``group_ids``, plus the end offset."""
    return np.searchsorted(group_ids, np.arange(count + 1))


def _pack_by_bucket(offsets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, with its slice of each column packed as binary."""
    packed_columns = {
        name: to_binary_array(items, offsets) for name, items in columns.items()
    }
    return pa.record_batch({"bucket": np.arange(len(offsets) - 1), **packed_columns})


def _run_start_mask(items: np.ndarray) -> np.ndarray:
    """Return a mask marking the first item in each run of equal values."""
    return np.append(True, items[1:] != items[:-1])[: len(items)]


def _count_by_key(
    keys: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, an input index for each, and the sum of ``counts`` per key.

    If ``counts`` is omitted, each occurrence counts as 1.
    """
    # Sorting keys with their indices packed into the low bits is faster than argsort, which then
    # only has to reorder the few keys that differ in those bits alone.
    index_mask = 2 ** len(keys).bit_length() - 1
    order = keys & ~index_mask
    order |= np.arange(len(keys))
    order.sort()
    order &= index_mask
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        exact_order = np.argsort(keys, kind="stable")
        keys = keys[exact_order]
        order = order[exact_order]
    cumulative_counts = np.flatnonzero(np.append(_run_start_mask(keys), True))
    run_starts = cumulative_counts[:-1]
    if counts is not None:
        cumulative_counts = np.append(0, np.cumsum(counts[order], dtype=np.int64))[
            cumulative_counts
        ]
    return keys[run_starts], order[run_starts], np.diff(cumulative_counts)


def _sum_terms_by_key(
    table: pa.Table, term_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and a matrix of ``term_cols`` sums with one row per key."""
    keys, rows = np.unique(table["key"].to_numpy(), return_inverse=True)
    terms = np.column_stack([table[name].fill_null(0).to_numpy() for name in term_cols])
    return keys, _sum_terms_by_row(rows, terms, len(keys))


def _sum_terms_by_row(rows: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    """Sum ``terms`` into ``count`` output rows, grouped by the indices in ``rows``."""
    return np.stack(
        [np.bincount(rows, term, count) for term in terms.T], axis=1, dtype=float
    )


class _TokenChunk:
    """Concatenated tokens of a batch of texts. All but each text's start boundary are predicted."""

    def __init__(self, texts: list[bytes]) -> None:
        hashed_batches = map(hashed_words, _batch_texts(texts, _CACHED_TOKENS))
        words, counts = map(np.concatenate, zip(*hashed_batches))
        ends = np.cumsum(counts)
        self.texts, self.n_tokens = texts, counts + 1
        self.tokens = np.insert(words, np.append(ends - counts, ends), _BOUNDARY)
        self.starts = ends - counts + 2 * np.arange(len(texts))
        self.predicted = np.ones(len(self.tokens), bool)
        self.predicted[self.starts] = False

    def rows(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.texts), dtype=_UINT16), self.n_tokens + 1)

    def sequences(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return, per token, whether it ends a ``length``-gram in its text and the n-gram's key."""
        words = self.tokens.view(np.uint64)
        keys = words.copy()
        is_ngram_end = self.predicted.copy()
        for lag in range(1, length):
            bits = lag * _ROTATION % 64
            keys[lag:] ^= words[:-lag] << bits
            keys[lag:] ^= words[:-lag] >> (64 - bits)
        for lag in range(1, length - 1):
            is_ngram_end[lag:] &= self.predicted[:-lag]
        return is_ngram_end, keys.view(np.int64)

    def sums(self, token_values: np.ndarray) -> np.ndarray:
        """Sum ``token_values`` for each text."""
        return np.add.reduceat(token_values, self.starts)


def _iter_token_chunks(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[_TokenChunk]:
    texts = chain.from_iterable(values(batch["text"]) for batch in batches)
    return map(_TokenChunk, _batch_texts(texts, chunk_size))


def _batch_texts(texts: Iterable[bytes], target_tokens: int) -> Iterator[list[bytes]]:
    """Yield batches of whole texts with roughly ``target_tokens`` tokens per batch."""
    batch, batch_tokens = [], 0
    for text in texts:
        batch.append(text)
        batch_tokens += _estimate_token_count(text)
        if batch_tokens >= target_tokens or len(batch) == _UINT16_MAX:
            yield batch
            batch, batch_tokens = [], 0
    if batch:
        yield batch
