"""Benchmark contamination detection using a prefix-filtered set similarity join in pure Spark SQL.

Each item is split into sliding windows of words, and each window is a set of positional shingles.
One substituted word affects at most as many shingles as there are words in a shingle. So with the
shingles sorted by ascending corpus frequency, any match must contain one of the first few: the
*prefix*. Only the prefix is joined to the corpus. Each joined shingle gives a candidate position
for the window, which is verified word by word if it lies within the document's bounds.

The corpus is never shuffled. The windows are broadcast in batches based on their measured size. If
the benchmark does not fit in one batch, each additional batch costs two more corpus scans.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.columns import unique_column_name
from pedalflow.llm.bloom import split_by_bloom_filter
from pedalflow.llm.words import ascii_lower, count_words, word_list
from pedalflow.operators.skew import salted_join
from pedalflow.storage.workspace import materialize, materialize_with_metrics

# ASCII characters other than letters and digits. Everything else is part of a word.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SHINGLE_WORDS = 2
_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark items against documents.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. It matches
    where a document has the same words, with at most ``changed_words`` substitutions. Each window's
    tolerance is capped so that at least one shingle stays intact wherever the substitutions fall.
    """

    window_words: int = 10
    changed_words: int = 0
    lot_bytes: int = 64 << 20

    def __post_init__(self):
        if self.window_words < 1 or self.changed_words < 0 or self.lot_bytes < 1:
            raise ValueError(f"out of range: {self}")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find overlaps between documents and a benchmark table of ``item_id, text``.

    Returns ``key_col, n_words, spans, item_ids`` for every row. ``spans`` are the maximal ranges of
    matched words, as zero-based ``start, end`` offsets with the end exclusive. ``item_ids`` are the
    distinct matching items, sorted. Case (of A-Z) and ASCII punctuation are ignored.

    Null text in a document or item is treated as empty. An item with a null id produces spans but
    is not listed, and a duplicate item is listed once. Each row is matched on its own text, even if
    its id is null or duplicated. Other columns are ignored. An empty benchmark produces no matches.
    """
    windows, matches = _find_occurrences(docs, benchmark, config, key_col, text_col)
    phrase_items = windows.select(_phrase_key().alias("phrase"), "item_id")
    items_by_doc = (
        salted_join(matches, phrase_items, ["phrase"], "doc")
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    contamination = _merge_spans(matches).join(items_by_doc, "doc")
    word_counts = docs.select(
        _document_key(key_col, text_col).alias("doc"),
        count_words(text_col, _SEPARATORS).alias("n_words"),
    )
    return word_counts.join(contamination, "doc", "left").select(
        F.col("doc.id").alias(key_col),
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match, preserving all columns."""
    _, matches = _find_occurrences(docs, benchmark, config, key_col, text_col)
    contaminated = materialize(matches.select("doc").distinct())
    doc_key = _document_key(key_col, text_col)
    join_col = unique_column_name("tainted", docs)
    candidates, clean = split_by_bloom_filter(docs, doc_key, contaminated)
    return clean.union(
        candidates.join(
            contaminated.toDF(join_col), doc_key == F.col(join_col), "left_anti"
        )
    )


def _document_key(key_col: str, text_col: str) -> Column:
    """Build a join key whose text hash disambiguates duplicate ids. As a struct it is null-safe."""
    return F.struct(F.col(key_col).alias("id"), F.xxhash64(text_col).alias("stamp"))


def _words(text_col: str) -> Column:
    return word_list(ascii_lower(text_col), _SEPARATORS)


def _phrase_key() -> Column:
    return F.unhex(F.md5(F.array_join("wanted", " ")))


def _shingle_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash ``width`` words from ``start``. Nulls past the end of a shorter window are skipped."""
    return F.xxhash64(*(F.get(words_col, start + i) for i in range(width)))


def _find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig,
    key_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the benchmark windows and their matches as ``doc, phrase, start, end`` rows."""
    row_bytes = (
        F.octet_length(F.array_join("wanted", "")) + F.size("wanted") * _BYTES_PER_WORD
    )
    windows, metrics = materialize_with_metrics(
        _build_windows(benchmark, config.window_words),
        size=F.sum(row_bytes),
        narrowest=F.least(F.min(F.size("wanted")), F.lit(_SHINGLE_WORDS)),
    )
    prefix_length = config.changed_words * _SHINGLE_WORDS + 1
    num_batches = ceil((metrics["size"] or 1) * prefix_length / config.lot_bytes)

    widths = range(metrics["narrowest"], _SHINGLE_WORDS + 1)
    shingles = F.array(
        *(_shingle_hash("words", F.col("at"), width) for width in widths)
    )
    corpus = (
        docs.select(
            _document_key(key_col, text_col).alias("doc"),
            _words(text_col).alias("words"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), F.size("words"))).alias("at"))
        .select("*", F.explode(shingles).alias("shingle"))
    )
    batch_matches = []
    for batch in range(num_batches):
        phrases = windows.select("wanted").filter(
            F.pmod(F.xxhash64("wanted"), F.lit(num_batches)) == batch
        )
        prefixes = materialize(
            _select_prefix_shingles(phrases.distinct(), corpus, config)
        )
        batch_matches.append(materialize(_verify_candidates(corpus, prefixes, config)))
    return windows, reduce(DataFrame.union, batch_matches)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice("words", start, window_words))
    return items.select("item_id", F.explode(windows).alias("wanted")).distinct()


def _select_prefix_shingles(
    phrases: DataFrame, corpus: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select each window's rarest shingles and their offsets, enough that any match contains one."""
    last_offset = F.greatest(F.size("wanted") - _SHINGLE_WORDS, F.lit(0))
    tolerance = F.least(
        F.lit(config.changed_words), F.floor(last_offset / _SHINGLE_WORDS)
    )
    shingles = phrases.select(
        "wanted",
        tolerance.alias("tolerance"),
        F.explode(F.sequence(F.lit(0), last_offset)).alias("offset"),
    ).withColumn("shingle", _shingle_hash("wanted", F.col("offset"), _SHINGLE_WORDS))
    frequencies = (
        corpus.join(
            F.broadcast(shingles.select("shingle").distinct()), "shingle", "left_semi"
        )
        .groupBy("shingle")
        .count()
    )
    rarest_first = Window.partitionBy("wanted").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        shingles.join(materialize(frequencies), "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .filter(F.col("rarity") <= F.col("tolerance") * _SHINGLE_WORDS + 1)
        .select("shingle", "offset", "tolerance", "wanted")
    )


def _verify_candidates(
    corpus: DataFrame, prefixes: DataFrame, config: OverlapConfig
) -> DataFrame:
    start = F.col("at") - F.col("offset")
    end = start + F.size("wanted")
    # Unroll the comparison: a higher-order function would break whole-stage codegen, and every
    # shingle row would then carry a copy of its document into the join.
    mismatches = reduce(
        add,
        (
            F.when(F.get("words", start + i) != F.get("wanted", i), 1).otherwise(0)
            for i in range(config.window_words)
        ),
    )
    return (
        corpus.join(F.broadcast(prefixes), "shingle")
        .filter(
            (start >= 0) & (end <= F.size("words")) & (mismatches <= F.col("tolerance"))
        )
        .select(
            "doc", _phrase_key().alias("phrase"), start.alias("start"), end.alias("end")
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.select("doc", "start", "end")
        .distinct()
        .withColumn("opens", F.when(F.col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )
