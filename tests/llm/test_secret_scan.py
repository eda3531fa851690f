"""Tests for secret spans (checked against Python regexes), ownership verdicts and redaction.

All credentials in this module are fake.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from loanscape.llm.queries import document_secrets
from loanscape.llm.secret_scan import SecretPolicy, redact_secrets, scan_secrets
from loanscape.runtime import create_small_df
from tests.llm.support import plan_of, collect_records, sample, with_conflicting_columns
from tests.support import tuples, unordered

FILES_SCHEMA = "doc_id long, owner string, repository string, text string"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}
HEX = "9f86d081884c7d659a2feaa0"
PROVIDER = "ghp_" + "Qm7Zt2Lw9Xk4Rv8Ns3Jy6"


def brute_force_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_spans_match_brute_force_on_sample_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "Secret",
        "API_key",
        ": ",
        "=",
        '"',
        "abc",
        "😀",
        " ",
        "AKIA",
        "Z" * 8,
        HEX,
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    texts += [None, "", "secret: token: abcdefgh", HEX[1:], f"é token={HEX} " * 20_000]
    texts += [row["text"] for row in sample("documents")]
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2])]
    records = [
        {"doc_id": n, "text": text, "source": "one", "start": 1} for n, text in rows
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        spans = ",".join(brute_force_spans(text))
        counts = (spans.count(kind) for kind in PATTERNS)
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    def drop_random_token_spans(spans: str) -> str:
        return ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )

    result_df = document_secrets(spark, str(tmp_path))
    expected = sorted((build_expected_row(*row) for row in rows), key=str)
    assert (
        sorted(
            ((*row[:5], drop_random_token_spans(row[5])) for row in tuples(result_df)),
            key=str,
        )
        == expected
    )
    assert "Python" not in plan_of(result_df)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These credentials are fake.
    spans = {
        f'😀 token = "{HEX}"': "assign:2:35,hex:11:35",
        f"{HEX}api_key: AKIA{'Z' * 16}": "hex:0:25,assign:24:53,access:33:53",
        "token=short PASSWD:enough": "assign:12:25",
    }
    records = [
        {"doc_id": n, "text": text, "source": "one"} for n, text in enumerate(spans)
    ]
    pq.write_table(pa.Table.from_pylist(records), tmp_path / "documents.parquet")
    result_df = (
        document_secrets(spark, str(tmp_path))
        .orderBy("doc_id")
        .select("spans", "base_sha256")
    )
    assert tuples(result_df) == [
        (s, hashlib.sha256(s.encode()).hexdigest()) for s in spans.values()
    ]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = f"password=Tr0ub4dor-3 {PROVIDER}x"
    rows = [(n, f"owner{n % 5}", f"repo{n}", example_text) for n in range(10)]
    live_text = f"{PROVIDER} db://app:u8Kd-w2Qp@host"
    rows += [(n, "owner0", f"repo{n}", live_text) for n in range(10, 30)]
    rows += [
        (30, "owner1", "fork", HEX),
        (31, None, None, HEX),
        (32, "x", "y", "token: changeme"),
    ]
    rows += [(33, "x", "y", "p4Kq8ZxW2mT7vBn5Lr9YcD3h parseUtf8StringIntoBase64Buffer")]
    results = collect_records(
        scan_secrets(create_small_df(spark, rows, FILES_SCHEMA), SecretPolicy())
    )
    fields = ("kind", "verdict", "n_repositories", "n_owners")
    verdicts = {
        row["doc_id"]: [
            tuple(secret[field] for field in fields) for secret in row["secrets"]
        ]
        for row in results
    }
    assert verdicts[0] == [("assign", "example", 10, 5)]
    assert verdicts[10] == [
        ("provider", "live", 20, 1),
        ("url_password", "live", 20, 1),
    ]
    assert verdicts[31] == [("hex", "shared", 2, 2)]
    assert verdicts[32] == [("assign", "placeholder", 1, 1)]
    assert verdicts[33] == [("random", "live", 1, 1)]


def test_random_tokens_of_any_length_are_detected_and_redacted(spark):
    # These tokens are fake.
    lengths = [24, 128, 129, 50_000]
    tokens = [("p4Kq8ZxW2mT7vBn5Lr9YcD3h" * 2100)[:length] for length in lengths]
    docs = create_small_df(
        spark, [(n, "x", "y", f"a {t} b") for n, t in enumerate(tokens)], FILES_SCHEMA
    )
    secrets_df = scan_secrets(docs, SecretPolicy()).selectExpr(
        "doc_id", "inline(secrets)"
    )
    expected = [
        (n, "random", "live", 2, 2 + length) for n, length in enumerate(lengths)
    ]
    assert (
        unordered(secrets_df.select("doc_id", "kind", "verdict", "start", "end"))
        == expected
    )
    assert (
        unordered(redact_secrets(docs, SecretPolicy()).select("text"))
        == [("a <SECRET> b",)] * 4
    )


def test_redaction_masks_secrets_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "x{HEX}y{HEX}z", {HEX}': '😀 token = "<SECRET>", <SECRET>',
        "passwd: changeme\nend": "passwd: <EXAMPLE>\nend",
        "token=short": "token=short",
        "clean": "clean",
        "": "",
        None: None,
    }
    rows = [(n, "owner", "repo", text) for n, text in enumerate(cases)] * 2
    docs = with_conflicting_columns(
        create_small_df(spark, rows, FILES_SCHEMA), "secrets", "found", "text_hash"
    )
    redacted_df = redact_secrets(docs, SecretPolicy())
    assert redacted_df.columns == docs.columns
    expected = [
        (n, text, "extra") for n, text in enumerate(cases.values()) for _ in range(2)
    ]
    assert unordered(redacted_df.select("doc_id", "text", "secrets")) == expected
    assert redact_secrets(docs.limit(0), SecretPolicy()).count() == 0


def test_redacts_private_keys_with_headers_or_escaped_newlines(spark):
    begin, end = (f"-----{word} RSA PRIVATE KEY-----" for word in ("BEGIN", "END"))
    plain = "\n".join([begin, "Qm7Zt2Lw9Xk4+Rv8/Ns3Jy6==", end])
    with_header = plain.replace(
        "\n", "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,9F\n\n", 1
    )
    keys = [plain, with_header, plain.replace("\n", "\\n")]
    docs = create_small_df(
        spark, [(n, "o", "r", f'"{key}",') for n, key in enumerate(keys)], FILES_SCHEMA
    )
    assert (
        tuples(redact_secrets(docs, SecretPolicy()).select("text"))
        == [('"<SECRET>",',)] * 3
    )
