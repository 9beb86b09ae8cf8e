"""Tests for secret scanning. All credentials in this file are fake."""

import base64
import bz2
import gzip
import lzma
import re
import zlib
from hashlib import sha256
from itertools import product
from random import Random

import pytest

from crowdgauge.llm import queries, secret_scan
from crowdgauge.llm.secret_scan import scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_sample_rows,
    collect_by_doc_id,
)

SECRET = "password=madeUp12345"

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(character):04X}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "wrapped base64": lambda text: base64.encodebytes(f"{'-' * 50} {text}".encode())
    .decode()
    .strip(),
    "gzip": lambda text: base64.b64encode(
        gzip.compress(text.encode(), mtime=0)
    ).decode(),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(lzma.compress(text.encode())).decode(),
}


def plain_spans(text):
    patterns = [
        (
            "assign",
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"(?-i:AKIA[A-Z0-9]+)", 0, 20),
        ("hex", r"(?-i:[0-9a-f]+)", 0, 24),
    ]
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "", re.IGNORECASE | re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(matches)]


def test_query_matches_reference_regexes_and_preserves_plaintext_spans(spark, tmp_path):
    rng = Random(1)
    fragments = [
        *"token ToKeN api_key apikey ſecret passwd = = : ' \" AKIA 😀 é . %41".split(),
        " ",
        "\n",
    ]
    fragments += ["A1B2" * 3, "0fa9" * 3]
    texts = [
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(fragments, k=40)) for _ in range(1500)],
    ]
    texts += [row["text"] for row in read_sample_rows()]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    scanned_df = queries.secret_spans(spark, str(tmp_path))
    result = collect_by_doc_id(
        scanned_df, "base_sha256", "spans", "n_assign", "n_access", "n_hex"
    )
    for expected, (digest, spans, *counts) in zip(
        map(plain_spans, texts), result, strict=True
    ):
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert [span for span in spans.split(",") if span in expected] == expected


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    # Each case is (synthetic text, plaintext spans, all spans including encoded secrets).
    cases = [
        ("😀 my_API_KEY': 'madeUp' x", "assign:5:22", "assign:5:22"),
        (f'token = "{"0fa9" * 6}"', "assign:0:33,hex:9:33", "assign:0:33,hex:9:33"),
        (
            "secret=AKIA" + "X" * 16,
            "assign:0:27,access:7:27",
            "assign:0:27,access:7:27",
        ),
        ("password = short", "", ""),
        ("passwd=madeUp token%3DmadeUp", "assign:0:13", "assign:0:13,assign:14:28"),
        ("see " + ENCODERS["base64"]("token=madeUp"), "", "assign:4:20"),
    ]
    create_documents_df(spark, [text for text, *_ in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result = collect_by_doc_id(
        queries.secret_spans(spark, str(tmp_path)), "base_sha256", "spans"
    )
    assert result == [
        (sha256(plaintext_spans.encode()).hexdigest(), all_spans)
        for _, plaintext_spans, all_spans in cases
    ]


def test_span_includes_keyword_only_with_whole_match(spark):
    docs = create_documents_df(spark, [SECRET])
    for scanned_df, expected in [
        (scan_secrets(docs), "madeUp12345"),
        (scan_secrets(docs, whole_match=True), SECRET),
    ]:
        ((secret,),) = collect_by_doc_id(scanned_df, "secrets")
        assert SECRET[secret["start"] : secret["end"]] == expected


def test_detects_secret_under_up_to_three_encoding_layers(spark):
    encoding_chains = [
        chain for depth in (1, 2, 3) for chain in product(ENCODERS, repeat=depth)
    ]
    texts = []
    for chain in encoding_chains:
        encoded = SECRET
        for encoding in chain:
            encoded = ENCODERS[encoding](encoded)
        texts.append(f"😀 see {encoded} end")

    results = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, texts)), "secrets", "fully_decoded"
    )
    for chain, text, (secrets, fully_decoded) in zip(
        encoding_chains, texts, results, strict=True
    ):
        assignments = [secret for secret in secrets if secret["kind"] == "assign"]
        assert assignments and fully_decoded, chain
        assert all(
            6 <= secret["start"] < secret["end"] <= len(text) - 4
            for secret in assignments
        ), chain


@pytest.mark.parametrize(
    ("before", "value", "after", "layers"),
    [
        ("%20 token%253D", "made%252FUp%2531", "%2520x", ["url", "url"]),
        ("pass\u200bword: ", "made\u200bUp1", "\u200b x", ["unicode"]),
        (
            "/path/" + ENCODERS["base64"]("password="),
            ENCODERS["base64"]("madeUp123"),
            "ICAg",
            ["base64"],
        ),
        ("%20 token=", "madeUp1", " %20", []),
    ],
)
def test_span_offsets_map_to_encoded_value(before, value, after, layers):
    secrets, _ = secret_scan._scan(before + value + after, 10**6)
    assert secrets == [(len(before), "assign", len(before + value), tuple(layers))]


def test_decoding_depth_is_unlimited():
    encoded = SECRET
    for _ in range(25):
        encoded = ENCODERS["gzip"](encoded)
    secrets, fully_decoded = secret_scan._scan(encoded, 10**6)
    assert fully_decoded and [layers.count("base64") for *_, layers in secrets] == [25]


@pytest.mark.parametrize("separator", ["\n", " "])
def test_unrelated_escapes_in_long_text_do_not_exhaust_decode_budget(separator):
    encoded = SECRET
    for _ in range(9):
        encoded = ENCODERS["base64"](encoded)
    text = separator.join(
        [
            "%252520",
            "\\" * 16,
            "&amp;amp;amp;",
            "\u00a0",
            *["some plain words"] * 3000,
            encoded,
        ]
    )
    secrets, fully_decoded = secret_scan._scan(text, 32 * len(text))
    assert fully_decoded and [layers for *_, layers in secrets] == [("base64",) * 9]


def test_lines_without_escapes_do_not_consume_decode_budget():
    filler, value = "some plain words\n" * 1000, "made%55p&#49;"
    secrets, fully_decoded = secret_scan._scan(
        f"{filler}to\\u006Ben%3D{value}\n{filler}", 200
    )
    start = len(filler + "to\\u006Ben%3D")
    assert fully_decoded and secrets == [
        (start, "assign", start + len(value), ("url+unicode",))
    ]


def test_preserves_escaped_bytes_resembling_another_escape():
    compressed = gzip.compress(
        b"%41 " + zlib.compress(SECRET.encode()), compresslevel=0, mtime=0
    )
    secrets, _ = secret_scan._scan(repr(compressed), 10**6)
    assert ("unicode", "gzip", "zlib") in [layers for *_, layers in secrets]


@pytest.mark.parametrize("compression", ["gzip", "zlib", "bzip2", "xz"])
def test_long_stream_is_fully_decompressed(compression):
    noise = " ".join(map(str, Random(1).sample(range(10**6), 5000)))
    secrets, fully_decoded = secret_scan._scan(
        ENCODERS[compression](f"{noise} {SECRET}"), 10**7
    )
    assert fully_decoded and ("base64", compression) in [
        layers for _, kind, _, layers in secrets if kind == "assign"
    ]


def test_false_positive_compression_headers_read_bounded_input(monkeypatch):
    chunk_sizes = []

    class FailingDecompressor:
        eof = False

        def decompress(self, data, max_length):
            chunk_sizes.append(len(data))
            raise zlib.error

    monkeypatch.setitem(secret_scan._COMPRESSIONS, "zlib", ("", FailingDecompressor))
    assert secret_scan._scan("%20" + "let x^2 be so. " * 2000, 10**6) == ([], True)
    assert len(chunk_sizes) == 2000 and max(chunk_sizes) <= 1024


def test_cyclic_decoding_terminates(monkeypatch):
    def swap_case(layer, max_length):
        yield layer.inner(
            layer.text.swapcase(), "case", lambda start, end: (start, end)
        )

    monkeypatch.setattr(secret_scan, "_unwrap", swap_case)
    assert secret_scan._scan("akia" + "x" * 16, 10**6) == (
        [(0, "access", 20, ("case",))],
        True,
    )


def test_flags_decompression_bomb_and_still_scans_plaintext(spark):
    text = f"{ENCODERS['gzip'](' ' * 30_000_000)} {SECRET}"
    ((secrets, fully_decoded),) = collect_by_doc_id(
        scan_secrets(create_documents_df(spark, [text])), "secrets", "fully_decoded"
    )
    assert not fully_decoded and [secret["end"] for secret in secrets] == [len(text)]
