"""Detect benchmark contamination in training text by winnowing, using only built-in functions.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting"
(2003). A window's fingerprint is the minimum hash of its k-grams. Adjacent windows usually share a
fingerprint, so a text has about a third as many fingerprints as words, while identical windows
always have the same one. Words are compared only where fingerprints match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from eventlake.llm.columns import (
    WORD_PATTERN,
    ColumnOrName,
    column,
    let,
    lower_ascii,
    null_to_empty,
    window_at,
    window_starts,
    tokenize,
)
from eventlake.operators.skew import LookupTable
from eventlake.runtime import materialize, materialize_job

# Texts are winnowed in chunks of about this many words to limit the size of each matched row.
CHUNK_WORDS = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    window: int = 10,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and overlap with the items in ``benchmark``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of letters and digits,
    with A-Z lowercased and all non-ASCII characters treated as letters. A word is contaminated if
    it is part of an exact match with ``window`` consecutive words of an item, or with an entire
    shorter item. ``n_hit`` counts those words, ``spans`` lists their contiguous ranges (0-based
    ``first_word`` and ``last_word``), and ``item_ids`` lists the distinct matching items, sorted.

    Null text on either side has no words and matches nothing. Duplicate items count once. Items
    with a null ID still match but aren't listed. An empty benchmark produces no matches.
    """
    if window < 1:
        raise ValueError("window must be positive")
    join_key = struct(
        column(doc_id).alias("doc_id"), xxhash64(null_to_empty(text)).alias("content")
    )
    keyed_df = docs.select(join_key.alias("key"), null_to_empty(text).alias("text"))
    overlaps_df = materialize_job(
        docs.sparkSession, lambda: _find_overlap_spans(keyed_df, benchmark, window)
    )

    def null_to_empty_array(name: str) -> Column:
        return coalesce(name, array().cast(overlaps_df.schema[name].dataType)).alias(
            name
        )

    n_words = regexp_count("text", lit(r"[0-9A-Za-z[^\x00-\x7F]]+")).cast("long")
    word_counts_df = keyed_df.select("key", n_words.alias("n_words"))
    return word_counts_df.join(overlaps_df, "key", "left").select(
        "key.doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        null_to_empty_array("spans"),
        null_to_empty_array("item_ids"),
    )


def winnow(words: Column, span: int) -> Column:
    """Fingerprint every sliding window of ``span`` words. ``words`` must be cheap to evaluate.

    Each element holds a ``fingerprint`` and the ``first`` and ``last`` start index of the
    consecutive windows that share it.
    """
    gram_size = span // 2 + 1
    grams_per_window = span - gram_size + 1

    def sliding_min(hashes: Column) -> Column:
        if grams_per_window == 1:
            return hashes
        return transform(
            window_starts(hashes, grams_per_window),
            lambda start: least(*window_at(hashes, start, grams_per_window)),
        )

    def run_length_encode(min_hashes: Column) -> Column:
        def build_run(run_starts: Column, first: Column, index: Column) -> Column:
            last = coalesce(get(run_starts, index + 1), size(min_hashes)) - 1
            return struct(
                min_hashes[first].alias("fingerprint"),
                first.alias("first"),
                last.alias("last"),
            )

        change_points = F.filter(
            window_starts(min_hashes, 1),
            lambda pos: ~min_hashes[pos].eqNullSafe(get(min_hashes, pos - 1)),
        )
        return let(
            change_points,
            lambda starts: transform(starts, lambda pos, i: build_run(starts, pos, i)),
        )

    hashes = transform(
        window_starts(words, gram_size),
        lambda start: xxhash64(*window_at(words, start, gram_size)),
    )
    return let(let(hashes, sliding_min), run_length_encode)


def _find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> DataFrame:
    """Return ``key``, ``n_hit``, ``spans`` and ``item_ids`` for each contaminated document.

    Many items may share a passage, such as task instructions. Each window therefore references its
    items by a single hash of their IDs, so a document joins to each item set only once, regardless
    of how many of its windows match.
    """
    windows_df = materialize(_build_benchmark_windows(benchmark, window))
    candidates_df = materialize(_find_candidate_windows(docs, windows_df, window))
    item_set_hash = bit_xor(xxhash64("item_id")).alias("item_set")
    phrase_lookup = LookupTable(
        windows_df.groupBy("phrase", "length").agg(item_set_hash), ["phrase"]
    )
    hit_positions = expr(
        "flatten(transform(found, w -> sequence(w.start, w.start + w.length - 1)))"
    )
    hits_df = materialize(
        phrase_lookup.join(candidates_df)
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("found"),
            collect_set("item_set").alias("item_sets"),
        )
        .withColumn("hit", sort_array(array_distinct(hit_positions)))
        .select(
            "key",
            size("hit").cast("long").alias("n_hit"),
            let(col("hit"), _positions_to_spans).alias("spans"),
            "item_sets",
        )
    )
    set_members_df = phrase_lookup.join(windows_df.select("phrase", "item_id")).select(
        "item_set", "item_id"
    )
    item_ids_df = (
        LookupTable(set_members_df.distinct(), ["item_set"])
        .join(hits_df.select("key", explode("item_sets").alias("item_set")))
        .groupBy("key")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    return hits_df.drop("item_sets").join(item_ids_df, "key")


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint of their first ``span`` words.

    For short items, ``span`` is ``window`` halved until it fits. This limits the number of span
    sizes that documents have to be winnowed for.
    """

    def extract_windows(words: Column) -> Column:
        length = least(size(words), lit(window))
        return transform(
            window_starts(words, length),
            lambda start: _extract_phrase(words, start, length, window),
        )

    words = split("phrase", " ")
    spans = [window >> shift for shift in range(window.bit_length())]

    def build_signature(span: int) -> Column:
        fingerprint = let(words, lambda tokens: winnow(tokens, span))[0]["fingerprint"]
        signature = struct(lit(span).alias("span"), fingerprint.alias("fingerprint"))
        return when(col("length") >= span, signature)

    return (
        benchmark.select(
            "item_id",
            explode(let(_normalize_and_tokenize("text"), extract_windows)).alias(
                "phrase"
            ),
        )
        .filter("phrase != ''")
        .distinct()
        .withColumn("length", size(words))
        .withColumn("signed", coalesce(*map(build_signature, spans)))
        .select("item_id", "phrase", "length", "signed.*")
    )


def _find_candidate_windows(
    docs: DataFrame, windows_df: DataFrame, window: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``phrase`` for each window matching a benchmark fingerprint.

    If the benchmark fingerprints can be broadcast, hits are expanded in the same scan and no text
    is shuffled. Otherwise fingerprints are shuffled without their words, and hits are joined back
    to the documents.
    """
    spans = [row.span for row in windows_df.select("span").distinct().collect()] or [
        window
    ]
    fingerprint_lookup = LookupTable(
        windows_df.select("fingerprint", "length").distinct(), ["fingerprint"]
    )
    hit = struct("first", "last", "length")

    def winnow_all_spans(words: Column) -> Column:
        return concat(*(winnow(words, span) for span in spans))

    if fingerprint_lookup.is_small:
        chunks_df = _pieces(docs, window).withColumn(
            "runs", winnow_all_spans(col("words"))
        )
        # With plain ``inline``, Spark would winnow a second time just to filter out empty arrays.
        return (
            fingerprint_lookup.join(
                chunks_df.select("key", "offset", "words", inline_outer("runs"))
            )
            .select(
                "key", "offset", inline(_expand_hits(col("words"), array(hit), window))
            )
            .select("key", (col("offset") + col("start")).alias("start"), "phrase")
        )
    # The join scans for skewed keys first, so materialize the fingerprints to avoid recomputation.
    fingerprints_df = materialize(
        docs.select(
            "key", inline(let(_normalize_and_tokenize("text"), winnow_all_spans))
        )
    )
    hits_df = (
        fingerprint_lookup.join(fingerprints_df)
        .groupBy("key")
        .agg(collect_set(hit).alias("hits"))
    )
    expanded_hits = let(
        _normalize_and_tokenize("text"),
        lambda words: _expand_hits(words, col("hits"), window),
    )
    return LookupTable(hits_df, ["key"]).join(docs).select("key", inline(expanded_hits))


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    """Split each text into (``offset``, ``words``) chunks that overlap so no window is missed."""

    def split_into_chunks(words: Column) -> Column:
        last_index = size(words) - 1

        def build_chunk(offset: Column) -> Column:
            indices = sequence(
                offset, least(offset + (CHUNK_WORDS + window - 2), last_index)
            )
            chunk_words = transform(indices, lambda i: words[i])
            return struct(offset.alias("offset"), chunk_words.alias("words"))

        return transform(
            when(last_index >= 0, sequence(lit(0), last_index, lit(CHUNK_WORDS))),
            build_chunk,
        )

    return docs.select(
        "key", inline(let(_normalize_and_tokenize("text"), split_into_chunks))
    )


def _expand_hits(words: Column, hits: Column, window: int) -> Column:
    """Expand each hit into the full windows that produced its fingerprint."""

    def expand_hit(hit: Column) -> Column:
        return transform(
            sequence(hit["first"], hit["last"]),
            lambda start: struct(
                start.alias("start"),
                _extract_phrase(words, start, hit["length"], window).alias("phrase"),
            ),
        )

    return flatten(transform(hits, expand_hit))


def _positions_to_spans(positions: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: struct(a.alias("first_word"), b.alias("last_word")),
    )


def _extract_phrase(
    words: Column, start: Column, length: Column, window: int
) -> Column:
    window_words = window_at(words, start, window)
    return concat_ws(
        " ", *(when(length > i, word) for i, word in enumerate(window_words))
    )


def _normalize_and_tokenize(text: str) -> Column:
    return tokenize(lower_ascii(null_to_empty(text)), WORD_PATTERN)
