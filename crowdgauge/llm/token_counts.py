"""Exact byte-level BPE token counts for every prefix of a text, computed by dynamic programming.

A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van der Merwe,
2023). The encoding of a prefix therefore ends in the unique token that is compatible with the last token of
the preceding shorter prefix, and its count is that prefix's count plus one. A single pass fills the table,
after which truncation and token budget queries are lookups.
"""

from __future__ import annotations

import json
import math
import re
import sys
from array import array
from collections.abc import Callable, Sequence, Sized
from functools import cache, partial
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from crowdgauge.llm.corpus import with_struct_fields
from crowdgauge.llm.tasks import apply_text_udf, make_struct_array

# Suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHE_ENTRIES = 690_000
# A pre-token can be as long as the whole text, so the entry limit alone does not bound cache memory.
_MEMO_CHARACTERS = 2**24
# Rare words usually share a prefix with other words, so tables for this many leading bytes are cached separately.
_SHARED_BYTES = 6
_NON_BMP_CHAR = re.compile("[\U00010000-\U0010ffff]")
_COUNTS = pa.struct(
    [("n_tokens", pa.int64()), ("fit_chars", pa.int32()), ("fit_tokens", pa.int32())]
)
_TABLE = pa.list_(pa.int32())


def count_tokens(docs: DataFrame, counter: PrefixCounter, budget: int) -> DataFrame:
    """Add `n_tokens`, plus `fit_chars` and `fit_tokens` for the longest prefix within `budget` tokens.

    Counts match the tokenizers library with no special tokens added; a special token in the text counts as
    one. All three columns are 0 for null or empty text. Each row's counts depend only on its text.
    """
    if budget < 0:
        raise ValueError(f"A budget cannot be negative, got {budget}")
    return with_struct_fields(
        docs,
        apply_text_udf(docs.sparkSession, partial(counter.fit, budget=budget), _COUNTS),
        _COUNTS.names,
    )


def truncate_to_budget(
    docs: DataFrame, counter: PrefixCounter, budget: int
) -> DataFrame:
    """Apply `count_tokens` and truncate `text` to the longest prefix that encodes to at most `budget` tokens."""
    return count_tokens(docs, counter, budget).withColumn(
        "text", F.left("text", "fit_chars")
    )


def with_prefix_counts(docs: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Add `prefix_tokens`, whose element i is the token count of the first i characters; [0] for a null text.

    Once persisted, the column can be queried for any budget in plain SQL with `longest_prefix`.
    """
    return docs.withColumn(
        "prefix_tokens", apply_text_udf(docs.sparkSession, counter.tables, _TABLE)
    )


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within `budget` tokens.

    Counts are not monotonic: extending a word can reduce its token count.
    """
    return array_max(
        transform(prefix_tokens, lambda count, length: when(count <= budget, length))
    )


class _BoundedCache(dict):
    """Memoization cache that is cleared when it would exceed the entry limit or the total key length limit."""

    def __init__(self, func: Callable) -> None:
        self._function, self._characters = func, 0

    def __missing__(self, key: Sized) -> object:
        self._characters += len(key)
        if len(self) >= _MAX_CACHE_ENTRIES or self._characters > _MEMO_CHARACTERS:
            self.clear()
            self._characters = len(key)
        self[key] = value = self._function(key)
        return value


class PrefixCounter:
    """Computes prefix token counts for a byte-level BPE tokenizer loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec, path)
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = {
            0x100 + index: byte for index, byte in enumerate(remapped_bytes)
        }

        # Token ids follow merge rank: single bytes first, then one id per merge.
        self._tokens = {bytes([byte]): byte for byte in range(256)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        self._merges: dict[tuple[int, int], int] = {}
        for merge in spec["model"]["merges"]:
            parts = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                part.translate(byte_decoder).encode("latin-1") for part in parts
            )
            if (
                left + right in self._tokens
                or left not in self._tokens
                or right not in self._tokens
            ):
                raise ValueError(
                    f"In {path}, every merge must make a new token of two earlier ones: {merge}"
                )
            pair = self._tokens[left], self._tokens[right]
            self._tokens[left + right] = self._merges[pair] = len(self._halves)
            self._halves.append(pair)
        self._tokens = {
            data: token for data, token in self._tokens.items() if self._is_made(token)
        }

        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Character classes match much faster without the non-BMP ranges, which few texts need.
        self._basic_pieces = _build_pretokenizer_pattern(0xFFFF)
        self._any_pieces = _build_pretokenizer_pattern(sys.maxunicode)
        whitespace = _build_character_class("\n", sys.maxunicode)
        self._blank_run = re.compile(f"[{whitespace}][{whitespace}]+")
        self._cut_contraction = re.compile(
            "'(?:"
            + "|".join(suffix[0] for suffix in _CONTRACTIONS if len(suffix) > 1)
            + ")"
        )
        self._steps = _BoundedCache(self._count_piece)
        self._beginnings = _BoundedCache(self._extend)
        self._neighbours = _BoundedCache(self._may_follow)

    def table(self, text: str) -> np.ndarray:
        """Return an array whose element i is the token count of `text[:i]` encoded on its own."""
        counts = np.zeros(len(text) + 1, np.int32)
        start = 0
        for match in self._special.finditer(text):
            base_count = counts[start]
            # An incomplete special token is tokenized as ordinary text.
            counts[start : match.end()] = base_count + self._ordinary_table(
                text[start : match.end() - 1]
            )
            counts[match.end()] = (
                base_count + self._ordinary_table(text[start : match.start()])[-1] + 1
            )
            start = match.end()
        counts[start:] = counts[start] + self._ordinary_table(text[start:])
        return counts

    def tables(self, texts: pa.Array) -> pa.ListArray:
        return pa.array([self.table(text) for text in texts.to_pylist()], _TABLE)

    def fit(self, texts: pa.Array, budget: int) -> pa.StructArray:
        results = []
        for counts in map(self.table, texts.to_pylist()):
            length = len(counts) - 1 - (counts[::-1] <= budget).argmax()
            results.append((counts[-1], length, counts[length]))
        return make_struct_array(_COUNTS, *np.array(results).T)

    def _ordinary_table(self, text: str) -> np.ndarray:
        """Accumulate pre-token count deltas, then correct the two cases where truncation changes pre-tokenization."""
        pretokens = (
            self._any_pieces if _NON_BMP_CHAR.search(text) else self._basic_pieces
        ).findall(text)
        counts = np.zeros(len(text) + 1, np.int32)
        np.cumsum(
            np.frombuffer(b"".join(map(self._steps.__getitem__, pretokens)), np.int32),
            out=counts[1:],
        )
        for match in self._blank_run.finditer(text):
            # The last character of a whitespace run is split off only if more text follows.
            counts[match.end()] = (
                counts[match.start()]
                + np.frombuffer(self._steps[match[0]], np.int32).sum()
            )
        for match in self._cut_contraction.finditer(text):
            # A truncated contraction is tokenized as an apostrophe and a letter.
            counts[match.end()] = counts[match.end() - 1] + 1
        return counts

    def _count_piece(self, pretoken: str) -> bytes:
        """Return the token count delta for each character of a pre-token, as packed 32-bit integers."""
        data = pretoken.encode()
        _, counts = self._extend(data, *self._beginnings[data[:_SHARED_BYTES]])
        if len(data) > len(pretoken):
            counts = [
                count
                for count, next_byte in zip(counts, data + b" ")
                if next_byte & 0xC0 != 0x80
            ]
        return array("i", map(sub, counts[1:], counts)).tobytes()

    def _extend(
        self,
        data: bytes,
        last_tokens: Sequence[int | None] = (None,),
        counts: Sequence[int] = (0,),
    ) -> tuple[Sequence[int | None], Sequence[int]]:
        """Return the last token and token count of every prefix of `data`, resuming from the given partial results."""
        get_token = self._tokens.get
        is_compatible = self._neighbours
        last_tokens = list(last_tokens)
        counts = list(counts)
        for end in range(len(counts), len(data) + 1):
            start = end - 1
            while (token := get_token(data[start:end])) is None or not is_compatible[
                last_tokens[start], token
            ]:
                start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return last_tokens, counts

    def _may_follow(self, pair: tuple[int | None, int]) -> bool:
        """Return whether BPE encodes the pair's bytes as that same pair. The first is None at a pre-token's start."""
        return pair[0] is None or pair not in self._merges and self._stay_apart(*pair)

    def _is_made(self, token: int) -> bool:
        """Return whether BPE encodes the token's bytes as that token, which a handcrafted vocabulary may violate."""
        merge_pair = self._halves[token]
        return (
            merge_pair is None
            or all(map(self._is_made, merge_pair))
            and self._stay_apart(*merge_pair)
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between the two tokens while they are being built.

        Their merges are undone in reverse rank order. A merge across the boundary takes precedence if it has
        a lower rank than the merge just undone, or has the same rank and is further left.
        """
        while max(left, right) > 255:
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
            if self._merges.get((left, right), math.inf) < rank_limit:
                return False
        return True


def _validate_byte_level_bpe(spec: dict, path: str) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        model.get("type", "BPE") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")


def _build_pretokenizer_pattern(last_code_point: int) -> re.Pattern:
    """Build the regex that splits text into pre-tokens, the units within which BPE merges apply."""
    letter, digit, whitespace = (
        _build_character_class(example, last_code_point) for example in "a1\n"
    )
    return re.compile(
        f" ?[{letter}]+|'(?:{'|'.join(_CONTRACTIONS)})| ?[{digit}]+| ?[^{whitespace}{letter}{digit}]+"
        f"|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"
    )


@cache
def _build_character_class(example: str, last_code_point: int) -> str:
    """Return regex ranges for the characters that the tokenizers library keeps in one pre-token with `example`.

    Querying the library keeps counts exact even when its Unicode version differs from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matching_ranges = (
        bounds
        for bounds in _same_class_ranges()
        if ord(bounds[0]) <= last_code_point
        and len(pre_tokenize(example + bounds[0])) == 1
    )
    return "".join(
        f"{re.escape(first)}-{re.escape(last)}" for first, last in matching_ranges
    )


@cache
def _same_class_ranges() -> list[tuple[str, str]]:
    """Return (first, last) character ranges that each fall within a single pre-tokenizer character class."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    chunk_size = 0x800
    ranges = [(chr(code_point), chr(code_point)) for code_point in range(0x80)]
    for chunk_start in sorted(set(range(0, sys.maxunicode, chunk_size)) - {0xD800}):
        characters = "".join(
            map(chr, range(max(chunk_start, 0x80), chunk_start + chunk_size))
        )
        ranges += [
            (characters[start], characters[end - 1])
            for _, (start, end) in pre_tokenize(characters)
        ]
    return ranges
