"""Detect credentials in text using known patterns and token efficiency.

Byte-pair encoding needs few tokens for human-written text, including identifiers, but almost one
token per character for a random string. A low characters-per-token ratio therefore identifies keys
that match no known pattern.
"""

import base64
import os
import re
from collections.abc import Iterator
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column
from pedalflow.llm.batches import limit_batch_bytes, iter_text_chunks

# Known secret formats, as kind -> (regex, minimum secret length). The last capture group of each
# regex is the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
SECRET_KINDS = (*SECRET_PATTERNS, "random")

# Strings that are random or dense by design but are not credentials.
_ALLOWLIST_PATTERN = re.compile(r"""(?x)
      (?i: (0x)? ([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}) )
    | (?i: (md5|sha1|sha256|sha384|sha512) - .* )                      # integrity digest
    | (?i: ([a-z]+[_/-])? [0-9a-f]{8} (-[0-9a-f]{4}){3} - [0-9a-f]{12} )  # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                                      # ULID
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                       # content address
    | [A-Z]{0,4} [0-9T+/_-]+ [XZ]?                                     # number, date or serial
    """)
# Matches the text immediately before a digest or a public video ID.
_ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"""(?ai)(\b(md5|sha-?\d+|checksum|digest|etag|commit)["']?[ :=]+["']?|/watch/)\Z"""
)
# Matches the text preceding any position inside a URL, up to its query string.
_URL_PREFIX_PATTERN = re.compile(r"(?a)://[^\s?#@:]*\Z")
_LOOKBEHIND_CHARS = 120
_MIN_DISTINCT_CHARS = 8
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ENCODE_CHUNK_CHARS = 4_096
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_secrets(
    docs: DataFrame,
    text_col: str = "text",
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column, an array of ``kind, start, end`` spans, without a shuffle.

    Offsets are zero-based code point indices with an exclusive end. Spans are sorted by start, then
    in ``SECRET_KINDS`` order. Patterns are matched independently, so their spans may overlap.
    ``random`` marks any other string of at least ``min_length`` key characters with fewer than
    ``max_chars_per_token`` characters per token, unless it is an allowlisted digest or identifier.
    In a URL, each path segment is evaluated separately.

    The span of an assignment covers its value, which is what :func:`redact` should mask. With
    ``whole_matches``, it starts at the name instead.

    ``vocabulary_path`` points to a tiktoken rank file and defaults to ``byte_bpe_50k.tiktoken`` in
    ``TOKENIZER_DIR``. The file is read on the driver and sent with the job.

    Null or empty text yields an empty array. Each row is scanned in full and independently, so
    duplicate rows get identical results. Any existing ``secrets`` column is replaced, and all other
    columns are preserved.
    """
    limit_batch_bytes(docs.sparkSession)
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
    )
    rank_lines = Path(path).read_bytes()

    def find_spans(texts: pa.Array, encoding: tiktoken.Encoding) -> list[list[tuple]]:
        row_spans = [[] for _ in range(len(texts))]
        pattern_spans = set()
        for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= min_secret_length:
                    row_spans[row].append(
                        (kind, *match.span(0 if whole_matches else match.lastindex))
                    )
                    pattern_spans.add((row, *match.span(match.lastindex)))
        for row, match, candidate in _iter_candidates(texts, min_length):
            if (row, *match.span()) in pattern_spans or _is_allowlisted(match):
                continue
            if chars_per_token(candidate, encoding) < max_chars_per_token:
                row_spans[row].append(("random", *match.span()))
        return [sorted(spans, key=itemgetter(1)) for spans in row_spans]

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(rank_lines)
        for batch in batches:
            results = [
                spans
                for _, chunk in iter_text_chunks(batch)
                for spans in find_spans(chunk, encoding)
            ]
            yield pa.array(results, _SPANS_TYPE)

    return docs.withColumn("secrets", scan(text_col))


def redact(text: ColumnOrName, secrets: ColumnOrName, mask: str = "[SECRET]") -> Column:
    """Replace each secret span in the text with ``mask``, merging spans that overlap."""
    text = as_column(text)

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substr(text, acc["end"] + 1, span["start"] - acc["end"])
        masked_text = F.concat(acc["text"], gap_text, F.lit(mask))
        return F.struct(
            F.when(span["start"] < acc["end"], acc["text"])
            .otherwise(masked_text)
            .alias("text"),
            F.greatest(acc["end"], span["end"]).alias("end"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        secrets,
        initial,
        mask_span,
        finish=lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def load_encoding(rank_lines: bytes) -> tiktoken.Encoding:
    """Build an encoding from rank file contents, with one base64 token and its rank per line."""
    pairs = map(bytes.split, rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "scan", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def chars_per_token(candidate: str, encoding: tiktoken.Encoding) -> float:
    """Return the characters-per-token ratio, encoding in chunks to keep the runtime linear."""
    chunks = (
        candidate[i : i + _ENCODE_CHUNK_CHARS]
        for i in range(0, len(candidate), _ENCODE_CHUNK_CHARS)
    )
    return len(candidate) / sum(
        len(encoding.encode_ordinary(chunk)) for chunk in chunks
    )


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each match with its row index, prefiltering with Arrow's much faster regex engine."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _iter_candidates(
    texts: pa.Array, min_length: int
) -> Iterator[tuple[int, re.Match, str]]:
    """Yield the row index, match and text to score for each long run of key characters.

    URLs are split on slashes, and their word separators (``+``, ``_``, ``-``) become spaces.
    """
    segment_pattern = re.compile(rf"[A-Za-z0-9+_-]{{{min_length},}}={{0,2}}")
    for row, run in _iter_matches(texts, rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"):
        if _URL_PREFIX_PATTERN.search(
            run.string, max(0, run.start() - _LOOKBEHIND_CHARS), run.start()
        ):
            for segment in segment_pattern.finditer(run.string, *run.span()):
                yield row, segment, re.sub("[+_-]", " ", segment[0])
        else:
            yield row, run, run[0]


def _is_allowlisted(match: re.Match) -> bool:
    prefix_start = max(0, match.start() - _LOOKBEHIND_CHARS)
    return bool(
        _ALLOWLIST_PATTERN.fullmatch(match[0])
        or len(set(match[0])) < _MIN_DISTINCT_CHARS
        or _ALLOWLIST_PREFIX_PATTERN.search(match.string, prefix_start, match.start())
    )
