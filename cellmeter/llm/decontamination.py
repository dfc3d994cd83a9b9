"""Find benchmark passages in documents with a prefix-filtered set similarity join, using only DataFrame functions.

Each window of a benchmark item is a set of positional shingles. A passage that is missing at most m of them
must contain one of any m + 1, so only a window's m + 1 rarest shingles (its prefix) are joined to the
corpus (Chaudhuri et al., 2006; Xiao et al., 2008). Candidate windows must fit within the document and are
then verified against the actual words, so hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import (
    ascii_lower,
    row_key,
    text_or_empty,
    with_lookup,
    anti_join_on_key,
)
from cellmeter.operators.ranking import top_rows
from cellmeter.session import MIB
from cellmeter.storage import materialize, materialize_with_metrics

# Words are runs of ASCII letters, digits and non-ASCII characters. Separators are listed individually because
# Java regexes use a lookup table for single characters but test ranges sequentially, which is much slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document is contaminated if matches cover at least 1 / WORDS_PER_HIT of its words.
WORDS_PER_HIT = 20
# Maximum number of hash slots used to prefilter the corpus, regardless of benchmark size.
PREFILTER_SLOTS = 1 << 22
# Windows are broadcast up to this measured size; above it, a shuffle join is used.
BROADCAST_BYTES = 32 * MIB
_WORD_OVERHEAD_BYTES = 24


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{_SEPARATORS}]+"), "")


def _normalised_words() -> Column:
    return _split_words(ascii_lower(text_or_empty()))


def _shingle_hash(width: int) -> Column:
    """Hash `width` consecutive elements of `words`, starting at index `place`."""
    return F.xxhash64(
        *[F.get("words", F.col("place") + offset) for offset in range(width)]
    )


def _prefilter_slot() -> Column:
    return F.pmod("shingle", F.lit(PREFILTER_SLOTS)).alias("slot")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _normalised_words().alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts)).withColumn(
        "words", F.slice("words", "start", window_words)
    )
    window_id = F.unhex(F.sha2(F.array_join("words", " "), 256))
    return windows.select("item_id", "words", window_id.alias("window_id")).distinct()


def _explode_window_shingles(
    item_windows: DataFrame, widths: list[int], min_containment: float
) -> DataFrame:
    """Return one row per shingle of each distinct window, with the number of allowed mismatches as `may_miss`."""
    windows = item_windows.select("window_id", "words").distinct()
    n_shingles = F.size("words") - F.col("width") + 1
    return (
        windows.withColumn("width", F.least(F.size("words"), F.lit(max(widths))))
        .withColumn(
            "may_miss",
            n_shingles
            - F.ceil(n_shingles * F.lit(min_containment).cast("decimal(10, 9)")),
        )
        .withColumn("place", F.explode(F.sequence(F.lit(0), n_shingles - 1)))
        .withColumn(
            "shingle",
            F.coalesce(
                *[
                    F.when(F.col("width") == width, _shingle_hash(width))
                    for width in widths
                ]
            ),
        )
    )


def _prefilter_corpus_shingles(
    documents: DataFrame, widths: list[int], query_shingles: DataFrame
) -> DataFrame:
    """Return the corpus shingles that share a hash slot with `query_shingles`, without shuffling the corpus."""
    texts = documents.select(row_key().alias("key"), _normalised_words().alias("words"))
    # posexplode_outer stops Spark from splitting each text a second time just to check for an empty array.
    positions = texts.select(
        "key", "words", F.posexplode_outer("words").alias("place", "word")
    )
    hashes = [_shingle_hash(width) for width in widths]
    shingles = positions.withColumn(
        "shingle", F.explode_outer(F.array(*hashes)) if len(hashes) > 1 else hashes[0]
    )
    return shingles.select("*", _prefilter_slot()).join(
        F.broadcast(query_shingles.select(_prefilter_slot()).distinct()), "slot"
    )


def _select_prefix_shingles(
    shingles: DataFrame, documents: DataFrame, widths: list[int], window_words: int
) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, counted per hash slot to bound the shuffle size."""
    slot_counts = (
        _prefilter_corpus_shingles(documents, widths, shingles).groupBy("slot").count()
    )
    with_counts = shingles.select("*", _prefilter_slot()).join(
        slot_counts, "slot", "left"
    )
    by_rarity = [F.asc_nulls_first("count"), "shingle", "place"]
    ranked = top_rows(with_counts, ["window_id"], by_rarity, window_words, "rarity")
    return ranked.filter(
        (F.col("rarity") <= F.col("may_miss") + 1) & F.col("count").isNotNull()
    ).selectExpr(
        "shingle",
        "window_id",
        "words AS window",
        "place AS offset",
        "width",
        "may_miss",
    )


def _find_window_matches(
    corpus_shingles: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Join corpus shingles to window prefixes, and return the `start` and `end` of each verified match."""
    context_start = F.greatest(F.col("place") - window_words + 1, F.lit(0))
    with_context = corpus_shingles.select(
        "key",
        "shingle",
        "place",
        F.size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("nearby"),
    )
    candidates = (
        with_context.join(prefixes, "shingle")
        .withColumn("start", F.col("place") - F.col("offset"))
        .withColumn("end", F.col("start") + F.size("window"))
    )

    def is_mismatch(_: Column, index: Column) -> Column:
        passage_words = F.slice(
            "nearby", F.col("start") - context_start + index + 1, "width"
        )
        return (index + F.col("width") <= F.size("window")) & (
            passage_words != F.slice("window", index + 1, "width")
        )

    in_bounds = (F.col("start") >= 0) & (F.col("end") <= F.col("n_words"))
    is_match = F.when(
        in_bounds, F.size(F.filter("window", is_mismatch)) <= F.col("may_miss")
    )
    return candidates.filter(is_match).select(
        "key", "n_words", "window_id", "start", "end"
    )


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc.end, span.end)
        return F.struct(
            (acc.words + end - F.greatest(acc.end, span.start)).alias("words"),
            end.alias("end"),
        )

    initial = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(spans), initial, merge_span).words


def _find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_containment: float,
    broadcast_bytes: int,
) -> DataFrame:
    """Return `key`, `n_words`, `n_hit` and `item_ids` for each document that matches a benchmark window."""
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    item_windows, metrics = materialize_with_metrics(
        _build_benchmark_windows(benchmark, window_words),
        size=F.sum(
            F.octet_length(F.array_join("words", ""))
            + _WORD_OVERHEAD_BYTES * F.size("words")
        ),
        shortest=F.min(F.size("words")),
    )
    widths = list(
        range(
            min(metrics["shortest"] or SHINGLE_WORDS, SHINGLE_WORDS), SHINGLE_WORDS + 1
        )
    )
    shingles = _explode_window_shingles(item_windows, widths, min_containment)
    prefixes = materialize(
        _select_prefix_shingles(shingles, documents, widths, window_words)
    )
    corpus_shingles = _prefilter_corpus_shingles(documents, widths, prefixes)
    items = item_windows.select("window_id", "item_id")
    if (metrics["size"] or 0) * (
        1 + window_words * (1 - min_containment)
    ) <= broadcast_bytes:
        prefixes = F.broadcast(prefixes)
        items = F.broadcast(items)
    hits = (
        _find_window_matches(corpus_shingles, prefixes, window_words)
        .groupBy("key", "n_words")
        .agg(
            _count_covered_words(F.collect_set(F.struct("start", "end")))
            .cast("long")
            .alias("n_hit"),
            F.collect_set("window_id").alias("window_ids"),
        )
    )
    # Join each window to its benchmark items once per document, regardless of how often it matches.
    item_hits = hits.select(
        "key", "n_words", "n_hit", F.explode("window_ids").alias("window_id")
    ).join(items, "window_id")
    return item_hits.groupBy("key", "n_words", "n_hit").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted matching `item_ids` and a `contaminated` flag to each row.

    `benchmark` has `item_id` and `text` columns. A window is `window_words` consecutive words of an item, with
    A-Z lowercased; a shorter item forms a single window. A window matches a passage of the same length that
    has at least `min_containment` of its shingles at the same positions, so the default is an exact match.
    `n_hit` counts the words covered by matches, counting overlaps once. A document is contaminated if
    matches cover at least 1 / `words_per_hit` of its words.

    Null and empty texts have no words: such documents are clean and such items match nothing. An item with
    a null id counts towards `n_hit` but is omitted from `item_ids`. Duplicate items count once, and duplicate
    documents get the same result. Existing columns with the same name as an output column are overwritten.
    """
    overlaps = materialize(
        _find_benchmark_overlaps(
            documents, benchmark, window_words, min_containment, broadcast_bytes
        )
    )
    with_word_counts = documents.withColumn(
        "n_words", F.size(_split_words(text_or_empty())).cast("long")
    )
    return with_lookup(
        with_word_counts,
        row_key(),
        overlaps,
        lambda overlap: {
            "n_hit": F.coalesce(overlap.n_hit, F.lit(0)),
            "item_ids": F.coalesce(overlap.item_ids, F.array()),
            "contaminated": F.coalesce(
                overlap.n_hit * words_per_hit >= overlap.n_words, F.lit(False)
            ),
        },
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_containment: float = 1.0,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows that `with_contamination` would flag, leaving the columns unchanged."""
    overlaps = _find_benchmark_overlaps(
        documents, benchmark, window_words, min_containment, BROADCAST_BYTES
    )
    contaminated = overlaps.filter(
        F.col("n_hit") * words_per_hit >= F.col("n_words")
    ).select("key")
    return anti_join_on_key(documents, row_key(), materialize(contaminated))
