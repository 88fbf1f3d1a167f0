"""Tests for secret detection and redaction. All credentials are synthetic."""

import base64
import hashlib
import random
import re
import string
import uuid

from pedalflow.llm import queries
from pedalflow.llm.secret_scan import find_secrets, redact
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.rows import tuples

SECRET_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_known_pattern_spans(text, group=2):
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
    ]
    spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text)]
    min_lengths = {"assign": 12, "access": 18, "hex": 16}
    return sorted(
        (s for s in spans if s[2] - s[1] >= min_lengths[s[0]]), key=lambda span: span[1]
    )


def scan_texts(spark, texts):
    scanned_df = find_secrets(table(spark, enumerate(texts)))
    return [
        [tuple(span) for span in spans]
        for _, spans in tuples(scanned_df, "doc_id", "secrets")
    ]


def test_known_patterns_match_reference_regexes_on_fuzzed_input(spark):
    rng = random.Random(1)
    parts = [
        "PassWord",
        "api_key",
        "toKen",
        "to\u212aen",
        "\u017fecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
    ]
    parts += ["AKIA", "ABCDEF7", "0123abcd", "x.y/z-12", "🚲", "\n", "secret=short,"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(1_500)]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == [find_known_pattern_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_random_keys_and_ignores_digests_identifiers_and_words(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(150)
    ]
    keys += [base64.b64encode(rng.randbytes(32)).decode() for _ in range(150)]
    non_secrets = [
        hashlib.sha256(b"x").hexdigest().upper(),
        "sha384-" + base64.b64encode(hashlib.sha384(b"x").digest()).decode(),
        "checksum: " + keys[0],
        f"https://video.example/watch/{keys[1]}",
        str(uuid.UUID(int=rng.getrandbits(128))),
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "getCustomerAccountBalanceById",
        "maximum_number_of_retries_allowed",
        "/usr/local/share/applications",
        "Donaudampfschifffahrtsgesellschaft",
        "2018-05-05T170532-0200",
        "-" * 60,
    ]
    actual = scan_texts(
        spark, [f"é {candidate} is it" for candidate in keys + non_secrets]
    )
    detected = [
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual)
    ]
    assert sum(detected) >= 0.98 * len(keys)
    assert [
        text for text, spans in zip(non_secrets, actual[len(keys) :]) if spans
    ] == []


def test_detects_alphabetic_keys_and_keys_in_urls(spark):
    # The keys and the webhook URL are synthetic.
    rng = random.Random(3)
    for prefix, alphabet in [
        ("use ", string.ascii_lowercase),
        ("use ", string.ascii_uppercase),
        ("https://hooks.example/services/T0/B0/", string.ascii_letters + string.digits),
    ]:
        actual = scan_texts(
            spark, [prefix + "".join(rng.choices(alphabet, k=32)) for _ in range(200)]
        )
        assert actual.count([("random", len(prefix), len(prefix) + 32)]) >= 0.9 * len(
            actual
        )
    non_secrets = [
        "GESCHWINDIGKEITSBEGRENZUNG",
        "https://a.example/2018/x1/how-to-mend-a-flat-tyre",
    ]
    assert scan_texts(spark, non_secrets) == [[], []]


def test_scans_edge_case_duplicate_and_long_texts(spark):
    long_text = "word " * 600_000 + "token=abcdefghijkl"
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, long_text)] * 2
    docs_df = corpus.with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "0 AS secrets"
    )
    actual = find_secrets(docs_df).drop("text").collect()
    corpus.assert_conflicting_columns_preserved(actual)
    token_spans = [("assign", len(long_text) - 12, len(long_text))]
    assert (
        sorted(row.secrets for row in actual)
        == [[]] * len(EDGE_CASE_TEXTS) + [token_spans] * 2
    )
    assert find_secrets(table(spark, [])).count() == 0


def test_redaction_merges_overlapping_spans(spark):
    texts = [f"🚲 token = '{'ab12' * 5}-x' and AKIA{'Q' * 16}", "nothing", None]
    scanned_df = find_secrets(table(spark, enumerate(texts)))
    assert tuples(scanned_df.select("doc_id", redact("text", "secrets", "#"))) == [
        (0, "🚲 token = '#' and #"),
        (1, "nothing"),
        (2, None),
    ]


def test_reported_assignment_span_covers_name_and_value(spark, tmp_path):
    # The credentials are synthetic.
    texts = [
        f"🚲 Token = '{'ab12' * 4}'",
        f"api_key:AKIA{'Q' * 14}",
        "secret=too-short",
        None,
    ]
    table(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    spans = ["assign:2:27,hex:11:27", "assign:0:26,access:8:26", "", ""]
    actual = tuples(
        queries.secret_spans(spark, str(tmp_path)), "doc_id", "spans", "base_sha256"
    )
    assert actual == [
        (i, s, hashlib.sha256(s.encode()).hexdigest()) for i, s in enumerate(spans)
    ]


def test_detects_exactly_the_injected_secrets_in_sample_data(spark, sample_dir):
    texts = corpus.read_sample_table(sample_dir, "documents").set_index("doc_id").text
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert len(actual) == len(texts) and sum(row.n_assign for row in actual) > 0
    for row in actual:
        spans = find_known_pattern_spans(texts[row.doc_id] or "", group=0)
        assert row.spans == ",".join("%s:%d:%d" % span for span in spans)
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
