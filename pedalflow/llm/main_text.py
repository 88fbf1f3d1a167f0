"""Extract the main text of web pages by removing boilerplate repeated across each host.

A host's pages are concatenated into one stream of word and markup tokens. For each word, a suffix
array over the stream gives the number of distinct pages that share a long substring containing it.
Blocks covered by such repeats are the host's template. The rest form spans of unique text.

Repetition cannot detect boilerplate that varies by page, such as reader comments, and gives no
signal for single-page hosts. Markup heuristics therefore narrow the remaining spans to the article.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pedalflow.llm.articles import select_article_blocks
from pedalflow.llm.batches import (
    limit_batch_bytes,
    map_groups,
    iter_text_chunks,
    batches_to_rows,
)
from pedalflow.llm.html_blocks import Block, split_blocks
from pedalflow.llm.packed_keys import pack, assign_key_ranges, unpack
from pedalflow.llm.suffix_array import max_page_frequency
from pedalflow.llm.urls import url_host
from pedalflow.llm.words import Words, mix64
from pedalflow.operators.skew import Salts, top_keys_by_weight, skew_safe_lookup
from pedalflow.storage.workspace import materialize, materialize_and_cleanup

_PAGE_OVERHEAD_BYTES = 256
_PAGE_COUNT_HASH = (
    0  # sentinel hash for the empty substring, used to count a host's pages
)
# Substring hashes are larger than the text itself, so each pass shuffles only a subset.
_NUM_PASSES = 3
_COMPRESSION_LEVEL = 7
_PARSED_SCHEMA = "host string, content binary, size long, blocks binary"
_STORED_SCHEMA = (
    "host string, slice long, slices long, content binary, size long, blocks binary"
)
_COUNTS_SCHEMA = "host string, slice long, part long, hashes binary, pages binary"
_CROSS_SLICE_COUNTS_SCHEMA = "host string, slice long, first_hash long, pages binary"
_RESULT_SCHEMA = "text string, n_blocks long, n_repeated long"
_SLICE_KEYS = ["host", "slice"]


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_repeat: int = 8,
    slice_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``key, url, text, n_blocks, n_repeated`` for every input row.

    ``text`` is the article's blocks in page order, joined by newlines. Blocks are kept or dropped
    whole. ``n_blocks`` is the page's block count, and ``n_repeated`` is the number of blocks
    covered by repeated substrings of at least ``min_repeat`` tokens.

    A host with more than ``slice_bytes`` of HTML is hash-partitioned into slices of that size, each
    with its own suffix array. Slicing only bounds memory: counts are summed across slices, so every
    page is compared against its whole host. Pages are parsed first and shuffled as compressed
    blocks. Each slice is stored once, compressed as a unit, and cogrouped with its page rows to
    extract their text.

    Null or empty HTML, or a page with only boilerplate, yields empty text. Pages without a host are
    grouped as one host. Duplicate pages are counted once, but each gets an output row. Ids may be
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    spark = pages.sparkSession
    limit_batch_bytes(spark)
    pages_with_host = pages.select(
        F.struct(key, url).alias("page"),
        url_host(url).alias("host"),
        F.col(html).alias("html"),
    )
    page_field = StructField(
        "page", pages_with_host.schema["page"].dataType.toNullable()
    )

    def with_page_field(ddl: str) -> StructType:
        return StructType([page_field, *StructType.fromDDL(ddl)])

    def build_slices() -> DataFrame:
        parsed = pages_with_host.mapInArrow(
            _parse_pages, with_page_field(_PARSED_SCHEMA)
        )
        hashed = parsed.withColumn("draw", F.xxhash64("content"))
        sliced = assign_host_slices(hashed, pages_with_host, slice_bytes)
        # Only a slice's blocks must be co-located. Salt the page rows, as duplicates can skew them.
        salted = sliced.withColumn(
            "apart", F.expr("IF(blocks IS NULL, xxhash64(page), 0)")
        )
        salted = salted.withColumn("page", F.expr("IF(blocks IS NULL, page, NULL)"))
        return map_groups(
            salted,
            [*_SLICE_KEYS, "apart"],
            _pack_slice,
            with_page_field(_STORED_SCHEMA),
        )

    stored = materialize_and_cleanup(spark, build_slices)
    slices = stored.filter("content IS NULL").select(*_SLICE_KEYS, "slices", "blocks")
    page_rows = stored.filter("content IS NOT NULL").select(
        *_SLICE_KEYS, "page", "content", "size"
    )

    def count_across_slices(wave: int) -> DataFrame:
        count_substrings = partial(_count_slice_substrings, min_repeat, wave)
        counts = slices.filter("slices > 1").mapInArrow(
            count_substrings, _COUNTS_SCHEMA
        )
        return map_groups(
            counts,
            ["host", "part"],
            _sum_cross_slice_counts,
            _CROSS_SLICE_COUNTS_SCHEMA,
        )

    slice_data = slices.drop("slices")
    for pass_index in range(_NUM_PASSES):
        cross_slice_counts = materialize_and_cleanup(
            spark, partial(count_across_slices, pass_index)
        )
        slice_data = slice_data.unionByName(
            cross_slice_counts, allowMissingColumns=True
        )

    # Salt slices with many duplicate pages to spread their rows across several tasks.
    num_salts = F.ceil(F.sum(F.least("size", F.lit(slice_bytes))) / (2 * slice_bytes))
    salts = Salts.of_heaviest(
        page_rows.groupBy(_SLICE_KEYS).agg(num_salts.alias("salt")), _SLICE_KEYS, "salt"
    )
    combined = salts.deal(page_rows, "page").unionByName(
        salts.copy(slice_data), allowMissingColumns=True
    )
    extract_articles = partial(_extract_slice_articles, min_repeat)
    extracted = map_groups(
        combined,
        [*_SLICE_KEYS, "salt"],
        extract_articles,
        with_page_field(_RESULT_SCHEMA),
    )
    return extracted.select("page.*", *extracted.columns[1:])


def assign_host_slices(
    rows: DataFrame, pages: DataFrame, slice_bytes: int
) -> DataFrame:
    """Replace the ``draw`` hash with a ``slice`` index and the host's number of ``slices``.

    The slice count is based on the host's total ``html`` size. The largest hosts are looked up in
    a size-bounded broadcast, so their rows are never shuffled to a single task.
    """
    host_bytes = F.sum(
        F.coalesce(F.octet_length("html"), F.lit(0)) + _PAGE_OVERHEAD_BYTES
    )
    hosts = pages.groupBy("host").agg(F.ceil(host_bytes / slice_bytes).alias("slices"))
    large_hosts = materialize(hosts.filter("slices > 1"))
    joined = skew_safe_lookup(
        rows, large_hosts, ["host"], top_keys_by_weight(large_hosts, ["host"], "slices")
    )
    return (
        joined.fillna({"slices": 1})
        .withColumn("slice", F.pmod("draw", "slices"))
        .drop("draw")
    )


class _Stream(NamedTuple):
    """Concatenated word and markup tokens of distinct pages, each ending in a unique sentinel."""

    vocabulary: pa.Array
    tokens: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, pages: list[list[Block]]) -> "_Stream":
        # Blocks never contain a newline, so it distinguishes markup and sentinel tokens from words.
        streams = [
            " ".join(
                [*(f"\n<{block.path} {block.text}" for block in page), f"\n{index}"]
            )
            for index, page in enumerate(pages)
        ]
        token_lists = pc.split_pattern(pa.array(streams, pa.large_string()), " ")
        encoded = pc.dictionary_encode(token_lists.flatten())
        page_indices = pc.list_parent_indices(token_lists).to_numpy()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), page_indices)

    def starts_with(self, prefix: str) -> np.ndarray:
        return pc.starts_with(self.vocabulary, prefix).to_numpy(zero_copy_only=False)[
            self.tokens
        ]

    def substrings(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each within-page substring's start offset and a hash consistent across tasks."""
        token_hashes = Words(*self, np.bincount(self.pages)).vocabulary_hashes()[
            self.tokens
        ]
        starts = np.flatnonzero(self.pages[length:] == self.pages[:-length])
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(length):
            hashes = mix64(hashes + token_hashes[starts + offset])
        return starts, hashes.view(np.int64)


def _compute_repeat_ratios(
    stream: _Stream, page_frequency: np.ndarray, num_host_pages: int
) -> np.ndarray:
    """Return, per block, the mean fraction of the host's other pages that repeat each word.

    The ratio is 0 unless repeats cover most of the block's words.
    """
    is_word = ~stream.starts_with("\n")
    block_starts = np.flatnonzero(stream.starts_with("\n<"))
    n_words, n_covered, n_repeats = (
        np.add.reduceat(values * is_word, block_starts, dtype=np.int64)
        for values in (1, page_frequency > 1, page_frequency - 1)
    )
    return np.where(
        2 * n_covered > n_words, n_repeats / n_words / max(1, num_host_pages - 1), 0
    )


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per page, plus one ``blocks`` row per distinct host and content in the task."""
    compress = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compress
    seen = set()
    for batch in batches:
        for rows, chunk in iter_text_chunks(batch["html"]):
            row_indices, content_hashes, packed = [], [], []
            for row_index, (host, page) in enumerate(zip(batch["host"][rows], chunk)):
                line = _serialize_blocks(split_blocks(page.as_py()))
                content_hash = _content_hash(line)
                is_new = (host.as_py(), content_hash) not in seen
                seen.add((host.as_py(), content_hash))
                packed += [None, compress(line)] if is_new else [None]
                row_indices += [row_index] * (1 + is_new)
                content_hashes += [content_hash] * (1 + is_new)
            sizes = (
                pc.binary_length(chunk).to_numpy().astype(np.int64)
                + _PAGE_OVERHEAD_BYTES
            )
            page_keys = batch[rows].select(["page", "host"]).take(row_indices)
            columns = [
                pa.array(content_hashes),
                pa.array(sizes[row_indices]),
                pa.array(packed, pa.binary()),
            ]
            names = [*page_keys.schema.names, "content", "size", "blocks"]
            yield pa.record_batch([*page_keys.columns, *columns], names)


def _pack_slice(rows: list[tuple]) -> Iterator[tuple]:
    """Pass page rows through and pack the blocks into one row, with a line per distinct page."""
    slice_fields = rows[0].host, rows[0].slice, rows[0].slices
    yield from (
        (row.page, *slice_fields, row.content, row.size, None)
        for row in rows
        if not row.blocks
    )
    if blocks_by_hash := {row.content: row.blocks for row in rows if row.blocks}:
        lines = b"\n".join(map(zstandard.decompress, blocks_by_hash.values()))
        yield None, *slice_fields, None, None, zstandard.compress(
            lines, _COMPRESSION_LEVEL
        )


def _decompress_lines(compressed: bytes) -> list[bytes]:
    return zstandard.decompress(compressed).split(b"\n")


def _serialize_blocks(blocks: list[Block]) -> bytes:
    return json.dumps(
        list(zip(*blocks)), ensure_ascii=False, separators=(",", ":")
    ).encode()


def _deserialize_blocks(line: bytes) -> list[Block]:
    return list(map(Block._make, zip(*json.loads(line))))


def _content_hash(line: bytes) -> bytes:
    return hashlib.sha256(line).digest()[:16]


def _count_slice_substrings(
    min_repeat: int, wave: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's substring hashes and page counts for one pass, packed by partition."""
    for row in batches_to_rows(batches):
        stream = _Stream.of(
            list(map(_deserialize_blocks, _decompress_lines(row.blocks)))
        )
        starts, hashes = stream.substrings(min_repeat)
        all_pages = np.arange(stream.pages[-1] + 1)
        hashes = np.append(hashes, np.full_like(all_pages, _PAGE_COUNT_HASH))
        page_indices = np.append(stream.pages[starts], all_pages)
        in_pass = assign_key_ranges(hashes, _NUM_PASSES) == wave
        hashes, substring_ids = np.unique(hashes[in_pass], return_inverse=True)
        occurrences = np.sort(substring_ids << 32 | page_indices[in_pass])
        page_counts = np.bincount(
            occurrences[np.diff(occurrences, prepend=-1) != 0] >> 32
        )
        parts = pack(hashes, row.slices, hashes, page_counts)
        if columns := list(
            map(pa.array, zip(*((row.host, row.slice, *part) for part in parts)))
        ):
            yield pa.record_batch(columns, [*_SLICE_KEYS, "part", "hashes", "pages"])


def _sum_cross_slice_counts(rows: list[tuple]) -> Iterator[tuple]:
    """For each slice, count the pages in other slices that contain each of its substrings.

    Slices with no matches are omitted. Counts follow the order of the slice's own hashes, so only
    the first hash is returned with them.
    """
    hashes = unpack(row.hashes for row in rows)
    page_counts = unpack(row.pages for row in rows)
    _, substring_ids = np.unique(hashes, return_inverse=True)
    cross_slice_counts = (
        np.bincount(substring_ids, page_counts).astype(np.int64)[substring_ids]
        - page_counts
    )
    offsets = np.cumsum([len(row.hashes) // hashes.itemsize for row in rows])
    for row, slice_hashes, counts in zip(
        rows, np.split(hashes, offsets), np.split(cross_slice_counts, offsets)
    ):
        if counts.any():
            yield row.host, row.slice, int(slice_hashes[0]), zstandard.compress(
                counts.tobytes()
            )


def _extract_slice_articles(min_repeat: int, rows: list[tuple]) -> Iterator[tuple]:
    """Extract each page's article using its slice's blocks and the cross-slice page counts."""
    page_rows = [row for row in rows if row.content is not None]
    if not page_rows:
        return
    count_rows = [row for row in rows if row.pages is not None]
    [lines] = (_decompress_lines(row.blocks) for row in rows if row.blocks is not None)
    pages = list(map(_deserialize_blocks, lines))
    stream, num_host_pages = _Stream.of(pages), len(pages)
    cross_slice_counts = np.zeros(len(stream.tokens), np.int64)
    if count_rows:
        starts, hashes = stream.substrings(min_repeat)
        hashes, substring_ids = np.unique(
            np.append(hashes, _PAGE_COUNT_HASH), return_inverse=True
        )
        counts_by_hash = np.zeros_like(hashes)
        for row in count_rows:
            counts = unpack([zstandard.decompress(row.pages)])
            counts_by_hash[np.searchsorted(hashes, row.first_hash) :][
                : len(counts)
            ] = counts
        cross_slice_counts[starts] = counts_by_hash[substring_ids[:-1]]
        num_host_pages += counts_by_hash[substring_ids[-1]]
    page_frequency = max_page_frequency(
        stream.tokens, stream.pages, min_repeat, cross_slice_counts
    )
    offsets = np.cumsum([len(page) for page in pages])
    ratios_by_page = np.split(
        _compute_repeat_ratios(stream, page_frequency, num_host_pages), offsets
    )
    results = {}
    for line, blocks, ratios in zip(lines, pages, ratios_by_page):
        text = "\n".join(
            block.text
            for block in select_article_blocks(blocks, ratios, num_host_pages)
        )
        results[_content_hash(line)] = text, len(blocks), int(np.count_nonzero(ratios))
    yield from ((row.page, *results[row.content]) for row in page_rows)
