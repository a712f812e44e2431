"""Find benchmark passages in a corpus with a prefix-filtered set join.

Each window of a benchmark item is a set of positional word shingles, ordered by ascending corpus
frequency. A text that contains the whole window must contain its rarest shingle, so only that
length-one prefix is joined (Chaudhuri, Ganti and Kaushik, 2006). The shingle's position locates
the candidate window, which is bounds-checked and then verified word for word.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
    zip_with,
)

from rainledger.llm import bitmaps, documents
from rainledger.llm.documents import DOCUMENT_KEY
from rainledger.operators.hot_keys import skew_safe_join
from rainledger.session import materialize

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words
    of an item, or the whole item if it is shorter; matching ignores ASCII case. A document word is a
    hit if it falls inside any window match. ``hit_spans`` holds the runs of hits (zero-based ``start``,
    exclusive ``end``), and ``item_ids`` holds the sorted ids of the matched items.

    Null and empty texts have no words in either input. Rows that share an ``item_id`` are one item.
    An item with a null id produces hits but is not listed. Duplicate rows get identical results. An
    empty benchmark matches nothing. Result columns replace input columns of the same name.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = materialize(
        _find_window_matches(docs, windows, window_words, shingle_words),
        "benchmark-occurrences",
    )
    match_ranges = matches.groupBy(DOCUMENT_KEY).agg(
        collect_list(sequence("start", col("end") - 1)).alias("runs")
    )
    hit_positions = match_ranges.select(
        DOCUMENT_KEY, sort_array(array_distinct(flatten("runs"))).alias("hit")
    )
    spans = hit_positions.select(
        DOCUMENT_KEY,
        size("hit").cast("long").alias("n_hit"),
        _positions_to_spans(col("hit")).alias("hit_spans"),
    )

    matched_windows = (
        matches.select(DOCUMENT_KEY, "phrase").distinct().join(windows, "phrase")
    )
    matched_items = matched_windows.groupBy(DOCUMENT_KEY).agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )

    with_word_counts = docs.withColumn("n_words", _word_count())
    joined = documents.join_results(
        with_word_counts, spans.join(matched_items, DOCUMENT_KEY)
    )
    result_columns = {
        "n_hit": coalesce("n_hit", lit(0)),
        "hit_spans": coalesce("hit_spans", array()),
        "item_ids": coalesce("item_ids", array()),
        "contaminated": isnotnull("n_hit"),
    }
    return documents.move_columns_to_end(
        joined.withColumns(result_columns), "n_words", *result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return the rows that :func:`find_contamination` does not flag, unchanged."""
    matches = _find_window_matches(
        docs,
        _build_benchmark_windows(benchmark, window_words),
        window_words,
        shingle_words,
    )
    return documents.exclude_documents(
        docs, materialize(matches.select(DOCUMENT_KEY).distinct(), "contaminated")
    )


def _tokenize() -> Column:
    """Split the text into words. One pass lowercases and maps separators to spaces, so Spark needs no regex."""
    spaces = " " * len(_SEPARATORS)
    normalized = translate(
        documents.text(),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return array_remove(split(normalized, " "), "")


def _word_count() -> Column:
    # Java regex tests a class of individual characters in one step, but tests ranges one at a time.
    separator = (
        "[" + "".join(rf"\x{ord(character):02x}" for character in _SEPARATORS) + "]+"
    )
    return size(array_remove(split(documents.text(), separator), "")).cast("long")


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows per item, each as a space-separated ``phrase``."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    phrase = array_join(F.slice("words", col("start"), window_words), " ")
    windows = items.withColumn("start", explode(starts)).select(
        "item_id", phrase.alias("phrase")
    )
    return materialize(windows.distinct(), "benchmark-windows")


def _find_window_matches(
    docs: DataFrame, windows: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the document key, ``start``, ``end`` and ``phrase`` of every window occurrence in ``docs``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    phrases = windows.select("phrase").distinct()
    benchmark_shingles = materialize(
        _window_shingles(phrases, shingle_words), "benchmark-shingles"
    )
    widths = sorted(
        row.width for row in benchmark_shingles.select("width").distinct().collect()
    ) or [shingle_words]
    doc_shingles = _document_shingles(docs, widths)

    frequencies = (
        _bitmap_prefilter(doc_shingles, benchmark_shingles).groupBy("shingle").count()
    )
    sort_key = struct(coalesce("count", lit(0)), "shingle", "offset", "length")
    rarest = (
        skew_safe_join(benchmark_shingles, frequencies, ["shingle"], "left")
        .groupBy("phrase")
        .agg(F.min(sort_key).alias("first"))
    )
    # Deduplicate windows with the same prefix shingle, offset and length to limit join fan-out.
    prefixes = materialize(
        rarest.select("first.shingle", "first.offset", "first.length").distinct(),
        "prefixes",
    )

    position = col("position")
    start = col("start")
    length = col("length")
    context_start = greatest(position - window_words + 1, lit(0))
    probes = _bitmap_prefilter(doc_shingles, prefixes).select(
        DOCUMENT_KEY,
        "shingle",
        "position",
        size("words").alias("n_words"),
        F.slice("words", context_start + 1, 2 * window_words - 1).alias("context"),
    )
    aligned = probes.join(prefixes, "shingle").withColumn(
        "start", position - col("offset")
    )
    in_bounds = aligned.filter((start >= 0) & (start + length <= col("n_words")))
    phrase = array_join(F.slice("context", start - context_start + 1, length), " ")
    candidates = in_bounds.select(
        DOCUMENT_KEY, "start", (start + length).alias("end"), phrase.alias("phrase")
    )
    return skew_safe_join(candidates, phrases, ["phrase"])


def _hash_shingle(width: int, position: Column) -> Column:
    """Hash ``width`` words starting at ``position``. A collision only adds a candidate to verify."""
    return xxhash64(*[get("words", position + offset) for offset in range(width)])


def _window_shingles(phrases: DataFrame, shingle_words: int) -> DataFrame:
    """Return the shingles of each window, with their ``offset`` and ``width`` and the window's ``length``."""
    tokenized = phrases.withColumn("words", split("phrase", " ")).withColumn(
        "length", size("words")
    )
    with_width = tokenized.withColumn("width", least("length", lit(shingle_words)))
    exploded = with_width.withColumn(
        "offset", explode(sequence(lit(0), col("length") - col("width")))
    )
    # Out-of-range words are null and xxhash64 skips nulls, so a short window hashes as a shorter shingle.
    return exploded.withColumn(
        "shingle", _hash_shingle(shingle_words, col("offset"))
    ).drop("words")


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width. Callers filter these rows before any shuffle."""
    tokenized = docs.select(documents.key(), _tokenize().alias("words"))
    exploded = tokenized.withColumn(
        "position", explode(sequence(lit(0), greatest(size("words") - 1, lit(0))))
    )
    shingles = [_hash_shingle(width, col("position")) for width in widths]
    return exploded.withColumn(
        "shingle", explode(array(*shingles)) if len(shingles) > 1 else shingles[0]
    )


def _bitmap_prefilter(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` is in ``lookup_df``, plus a few false positives from bitmap collisions."""
    bitmap_row, bit_mask = bitmaps.cell(col("shingle"))
    joined = df.withColumn("bitmap_row", bitmap_row).join(
        bitmaps.broadcast_bitmap(lookup_df, col("shingle")), "bitmap_row"
    )
    return joined.filter(col("bits").bitwiseAND(bit_mask) != 0).drop(
        "bitmap_row", "bits"
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    run_starts = F.filter(
        positions, lambda pos, index: ~get(positions, index - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, index: ~get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
