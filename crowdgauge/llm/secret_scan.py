"""Detect secrets in text, including under nested URL, Unicode, base64 and compression encodings.

The scan is a breadth-first search starting from the original text. Each layer is scanned and passed to every
decoder, and the results are queued until no new layers appear. Visited layers are skipped to break cycles. Each
layer tracks its source offsets, so secrets are reported at their position in the original text.

Escapes are decoded line by line, all types in one pass. The number of layers therefore grows with the sum of each
type's nesting depth rather than the product, and lines without escapes are scanned only once.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, transform

from crowdgauge.llm.corpus import with_struct_fields
from crowdgauge.llm.tasks import apply_text_udf

# Secret kind -> (regex whose first group captures the secret, minimum secret length).
KINDS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Compression format -> (magic bytes regex, decompressor factory).
_COMPRESSIONS = {
    "gzip": ("\x1f\x8b\x08", lambda: zlib.decompressobj(16 + zlib.MAX_WBITS)),
    "zlib": ("\x78[\x01\x5e\x9c\xda]", zlib.decompressobj),
    "bzip2": ("BZh[1-9]1AY&SY", bz2.BZ2Decompressor),
    "xz": ("\xfd7zXZ\x00", lambda: lzma.LZMADecompressor(memlimit=2**27)),
}

# Zero-width characters: soft hyphen, zero-width space, non-joiner and joiner, word joiner, byte order mark.
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

_PATTERNS = {
    kind: (re.compile(pattern), min_length)
    for kind, (pattern, min_length) in KINDS.items()
}
_STREAM_STARTS = {name: re.compile(magic) for name, (magic, _) in _COMPRESSIONS.items()}
_URL_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_BACKSLASH_ESCAPE = re.compile(
    r"""\\(?:u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\}|x[0-9A-Fa-f]{2}|["'/\\nrt])"""
)
_ENTITY = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon|plus|sol|lowbar|period);"
)
_CONFUSABLE_CHAR = re.compile(f"[\u00a0\uff01-\uff5e{_INVISIBLE}]")
_UTF8_BYTES = re.compile("\xc2[\x80-\xbf]|[\xe2\xef][\x80-\xbf]{2}")
_BASE64_RUN = re.compile(
    r"[A-Za-z0-9+/_-]{16,}(?:(?<=[A-Za-z0-9+/]{60})\r?\n[A-Za-z0-9+/]+)*"
)
# Secrets never span a line break, and line-wrapped base64 is the only encoding that does.
_LINE_END = re.compile(r"\n(?<!\S{60}\n)(?<!\S{60}\r\n)", re.ASCII)
_BYTE_CHUNK = re.compile("[\x00-\xff]{1,1024}")
# Only scan decoded bytes that contain a printable run as long as the shortest secret, or a compressed stream.
_PRINTABLE_RUN = f"(?:[ -~]|{_UTF8_BYTES.pattern}){{12}}"
_TEXT_OR_COMPRESSED = re.compile(
    "|".join([_PRINTABLE_RUN, *(magic for magic, _ in _COMPRESSIONS.values())])
)

_SECRET = pa.struct(
    [
        ("start", pa.int32()),
        ("kind", pa.string()),
        ("end", pa.int32()),
        ("layers", pa.list_(pa.string())),
    ]
)
_SCAN = pa.struct([("secrets", pa.list_(_SECRET)), ("fully_decoded", pa.bool_())])

Span = tuple[int, int]


def scan_secrets(
    docs: DataFrame, max_expansion: int = 2**24, whole_match: bool = False
) -> DataFrame:
    """Add a `secrets` array of (`start`, `kind`, `end`, encoding `layers`) structs and a `fully_decoded` flag.

    Spans are code point offsets into the original text, end exclusive. An assignment's span covers the assigned
    value; with `whole_match` it runs from the keyword, such as "password", to the end of the value.

    Within a layer, matches of each kind are leftmost and non-overlapping. Plaintext secrets have no layers,
    and a secret found more than once is reported once, with the fewest layers. Escape types decoded together
    count as one layer, such as "url+unicode". Results are sorted by start, then kind in `KINDS` order, then
    end. Each row is scanned independently, and null or empty texts have no secrets.

    To keep a decompression bomb from crashing a task, decoding stops once a text's decoded layers exceed
    64 times its length plus `max_expansion` characters, and `fully_decoded` is set to false. The original
    text is always scanned in full.
    """
    scan_fn = partial(_scan_texts, max_expansion=max_expansion, whole_match=whole_match)
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, scan_fn, _SCAN), _SCAN.names
    )


def format_spans(secrets: Column) -> Column:
    """Format secrets as a comma-separated list of `kind:start:end`."""
    spans = transform(
        secrets,
        lambda secret: concat_ws(":", secret["kind"], secret["start"], secret["end"]),
    )
    return array_join(spans, ",")


@dataclass(frozen=True)
class _Escape:
    """An escape type, with a `decode` function that maps a match to at most one character."""

    encoding: str
    pattern: re.Pattern
    decode: Callable[[str], str]


@dataclass(frozen=True)
class _DecodedLayer:
    """Decoded text, the encodings removed to produce it, and a span mapper to the parent layer for each.

    If `literal` is set, escape-like sequences are treated as data; a separate layer covers their decoded form.
    """

    text: str
    encodings: tuple[str, ...] = ()
    ways_back: tuple[Callable[[int, int], Span], ...] = ()
    literal: bool = False

    def inner(
        self,
        text: str,
        encoding: str,
        span_mapper: Callable[[int, int], Span],
        literal: bool = False,
    ) -> _DecodedLayer:
        return _DecodedLayer(
            text, (*self.encodings, encoding), (span_mapper, *self.ways_back), literal
        )

    def original_span(self, start: int, end: int) -> Span:
        for span_mapper in self.ways_back:
            start, end = span_mapper(start, end)
        return start, end

    def identity(self) -> tuple[bytes, Span, bool]:
        """Return a deduplication key of (text digest, original span, `literal`), independent of the decoding path."""
        digest = blake2b(self.text.encode(errors="surrogatepass")).digest()
        return digest, self.original_span(0, len(self.text)), self.literal


def _scan_texts(
    texts: pa.Array, max_expansion: int, whole_match: bool
) -> pa.StructArray:
    return pa.array(
        [
            _scan(text, 64 * len(text) + max_expansion, whole_match)
            for text in texts.to_pylist()
        ],
        _SCAN,
    )


def _scan(
    text: str, char_budget: int, whole_match: bool = False
) -> tuple[list[tuple], bool]:
    findings = {}
    seen = set()
    queue = deque([_DecodedLayer(text)])
    while queue:
        layer = queue.popleft()
        for rank, (kind, (pattern, min_length)) in enumerate(_PATTERNS.items()):
            for match in pattern.finditer(layer.text):
                if len(match[1]) >= min_length:
                    start, end = layer.original_span(
                        *match.span(0 if whole_match else 1)
                    )
                    findings.setdefault(
                        (start, rank, end), (start, kind, end, layer.encodings)
                    )
        for child in _unwrap(layer, char_budget + 1) if char_budget >= 0 else ():
            if (layer_key := child.identity()) not in seen:
                seen.add(layer_key)
                queue.append(child)
                char_budget -= len(child.text)
                if char_budget < 0:
                    break
    return [findings[key] for key in sorted(findings)], char_budget >= 0


def _unwrap(layer: _DecodedLayer, max_length: int) -> Iterator[_DecodedLayer]:
    """Yield all layers produced by one decoding step. Bytes are represented as Latin-1 strings."""
    if not layer.literal:
        yield from _decode_escapes(layer)
    yield from _decode_base64(layer)
    if layer.encodings:
        yield from _decompress(layer, max_length)


def _unescape(escape: str) -> str:
    if len(escape) > 2:
        return chr(int(escape[2:].strip("{}"), 16))
    return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])


def _normalize_char(character: str) -> str:
    return "" if character in _INVISIBLE else unicodedata.normalize("NFKC", character)


_TEXT_ESCAPES = (
    _Escape("url", _URL_ESCAPE, lambda escape: chr(int(escape[1:], 16))),
    _Escape("unicode", _BACKSLASH_ESCAPE, _unescape),
    _Escape("unicode", _ENTITY, html.unescape),
    _Escape("unicode", _CONFUSABLE_CHAR, _normalize_char),
)
_BYTE_ESCAPES = (
    *_TEXT_ESCAPES,
    _Escape("utf-8", _UTF8_BYTES, lambda data: data.encode("latin-1").decode()),
)


def _decode_escapes(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Yield a decoded layer for each line that contains escapes.

    If a line mixes escape types, each is also decoded alone, since escaped binary data may resemble another type.
    """
    text = layer.text
    escapes = [
        kind
        for kind in (_BYTE_ESCAPES if layer.encodings else _TEXT_ESCAPES)
        if kind.pattern.search(text)
    ]
    if not escapes:
        return
    for line in pairwise(
        [0, *(match.end() for match in _LINE_END.finditer(text)), len(text)]
    ):
        line_escapes = [kind for kind in escapes if kind.pattern.search(text, *line)]
        if len(line_escapes) > 1:
            for kind in line_escapes:
                yield from _replace_escapes(layer, line, [kind], literal=True)
        if line_escapes:
            yield from _replace_escapes(layer, line, line_escapes)


def _replace_escapes(
    layer: _DecodedLayer, line: Span, escapes: Sequence[_Escape], literal: bool = False
) -> Iterator[_DecodedLayer]:
    """Decode the given escape types in one line and yield the resulting layer, unless it is empty."""
    # Start and end offsets of each replacement in the decoded text, and the cumulative offset shift after it.
    starts = array("q")
    ends = array("q")
    shifts = array("q", [0])

    def decode_match(match: re.Match) -> str:
        decoded = escapes[match.lastindex - 1].decode(match[0])
        starts.append(match.start() - shifts[-1])
        ends.append(starts[-1] + len(decoded))
        shifts.append(match.end() - ends[-1])
        return decoded

    def to_parent_span(start: int, end: int) -> Span:
        start = start + shifts[bisect_right(ends, start)]
        end = end + shifts[bisect_left(starts, end)]
        return line[0] + start, line[0] + end

    combined_pattern = "|".join(f"({kind.pattern.pattern})" for kind in escapes)
    if decoded := re.sub(combined_pattern, decode_match, layer.text[slice(*line)]):
        yield layer.inner(
            decoded,
            "+".join(dict.fromkeys(kind.encoding for kind in escapes)),
            to_parent_span,
            literal,
        )


def _decode_base64(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Decode each standard or URL-safe base64 run at all four alignments, since it may have an unrelated prefix."""
    for match in _BASE64_RUN.finditer(layer.text):
        lines = match[0].splitlines(keepends=True)
        encoded = "".join(map(str.rstrip, lines))
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            decoded = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            if _TEXT_OR_COMPRESSED.search(decoded):
                yield layer.inner(
                    decoded,
                    "base64",
                    _make_base64_span_mapper(match.start(), lines, offset),
                )


def _make_base64_span_mapper(
    run_start: int, lines: list[str], offset: int
) -> Callable[[int, int], Span]:
    """Return a function that maps decoded byte spans to base64 character spans, accounting for line wrapping."""
    chars_before = [0, *accumulate(len(line.rstrip()) for line in lines[:-1])]
    line_starts = list(accumulate(map(len, lines), initial=run_start))

    def to_parent_offset(char_idx: int) -> int:
        line_idx = bisect_right(chars_before, char_idx) - 1
        return line_starts[line_idx] + char_idx - chars_before[line_idx]

    return lambda start, end: (
        to_parent_offset(offset + start * 4 // 3),
        to_parent_offset(offset + (end * 4 - 1) // 3) + 1,
    )


def _decompress(layer: _DecodedLayer, max_length: int) -> Iterator[_DecodedLayer]:
    """Yield a layer for each compressed stream. Any span in its content maps back to the whole stream."""
    for encoding, (_, make_decompressor) in _COMPRESSIONS.items():
        for header in _STREAM_STARTS[encoding].finditer(layer.text):
            try:
                content, span = _read_stream(
                    layer.text, header.start(), make_decompressor, max_length
                )
            except (zlib.error, lzma.LZMAError, OSError):
                continue
            if content:
                yield layer.inner(content, encoding, lambda *_, span=span: span)


def _read_stream(
    text: str, start: int, make_decompressor: Callable, max_length: int
) -> tuple[str, Span]:
    """Return a stream's decompressed content and span. Read in chunks so false headers such as "x^" fail cheaply."""
    decompressor = make_decompressor()
    content = bytearray()
    end = start
    while (
        not decompressor.eof
        and len(content) < max_length
        and (chunk := _BYTE_CHUNK.match(text, end))
    ):
        content += decompressor.decompress(
            chunk[0].encode("latin-1"), max_length - len(content)
        )
        end = chunk.end() - len(decompressor.unused_data)
    return content.decode("latin-1"), (start, end)
