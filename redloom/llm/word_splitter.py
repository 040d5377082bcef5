"""The ``tokenizer.json`` steps that precede BPE merging: special tokens, normalization and pre-tokenization.

Text in the Latin blocks, whose character properties are the same in all Unicode versions, takes a fast path here.
All other text falls back to the tokenizers package, so that its Unicode tables determine what counts as a letter
and how it is normalized. The fallback produces the same words but is several times slower.
"""

import json
import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import regex
from tokenizers import Tokenizer

from redloom.llm.texts import (
    NOT_SPACE,
    WHITE_SPACE,
    build_byte_class_table,
    classify_bytes,
)

# Prefix that marks a word as a special token. This byte never occurs in valid UTF-8.
SPECIAL_TOKEN_MARKER = b"\xff"

# Word patterns that drop and keep whitespace, respectively. No match of either spans a ``chunk_cuts`` boundary.
WORDS_WITHOUT_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS_WITH_SPACE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_SPLIT_PRETOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORDS_WITHOUT_SPACE},
    "behavior": "Removed",
    "invert": True,
}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_NORMALIZERS = {
    form: partial(unicodedata.normalize, form) for form in ("NFC", "NFD")
} | {"Lowercase": str.lower}

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_NON_LATIN_PATTERN = "[^\0-ɏ]"


def byte_alphabet() -> str:
    """Return the byte-level BPE alphabet: visible bytes map to themselves, the rest to code points from 256 up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    spare_code_points = iter(range(256, 512))
    return "".join(
        chr(byte if byte in visible else next(spare_code_points)) for byte in range(256)
    )


_ALPHABET_TO_BYTES = str.maketrans(byte_alphabet(), bytes(range(256)).decode("latin-1"))


def decode_byte_alphabet(encoded: str) -> bytes:
    """Decode a string of ``byte_alphabet`` characters to raw bytes."""
    return encoded.translate(_ALPHABET_TO_BYTES).encode("latin-1")


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer holding a spec's special tokens, normalizers and word pattern, plus the spec without its model."""

    specials: tuple[str, ...]
    normalizers: tuple[Callable[[str], str], ...]
    pattern: str
    spec_json: str

    @classmethod
    def from_spec(cls, spec: dict) -> "WordSplitter":
        """Build a splitter from a parsed ``tokenizer.json``, rejecting steps that could diverge from the reference."""
        normalizers = _get_pipeline_steps(spec["normalizer"], "normalizers")
        *split_steps, last_step = _get_pipeline_steps(
            spec["pre_tokenizer"], "pretokenizers"
        ) or [{}]
        # Collapsing whitespace has no effect when the pre-tokenizer drops it anyway.
        normalizers = [
            step["type"]
            for step in normalizers
            if not (split_steps and step == _WHITESPACE_NORMALIZER)
        ]
        unsupported = [
            f"this {step} step" for step in normalizers if step not in _NORMALIZERS
        ]
        is_byte_level = (
            last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]
        )
        if not is_byte_level or split_steps != (
            [] if last_step.get("use_regex", True) else [_SPLIT_PRETOKENIZER]
        ):
            unsupported.append("this way of splitting words")
        for token in spec["added_tokens"]:
            options = [
                "single_word",
                "lstrip",
                "rstrip",
                *(["normalized"] if spec["normalizer"] else []),
            ]
            if any(token[option] for option in options) or re.search(
                r"\s", token["content"]
            ):
                unsupported.append(
                    f"the matching rules of the token {token['content']}"
                )
        if unsupported:
            raise ValueError(
                f"The tokenizer uses what is not supported: {', '.join(unsupported)}"
            )

        specials = tuple(
            sorted(
                (token["content"] for token in spec["added_tokens"]),
                key=len,
                reverse=True,
            )
        )
        spec_json = json.dumps(
            spec
            | {"added_tokens": [], "model": {"type": "BPE", "vocab": {}, "merges": []}}
        )
        pattern = WORDS_WITHOUT_SPACE if split_steps else WORDS_WITH_SPACE
        return cls(
            specials,
            tuple(_NORMALIZERS[step] for step in normalizers),
            pattern,
            spec_json,
        )

    def chunk_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return chunk boundaries that leave the words unchanged: just before the last whitespace preceding a word."""
        special_lead_bytes = bytes(token.encode()[0] for token in self.specials)
        word_start_table = build_byte_class_table(
            1, {WHITE_SPACE + _UNICODE_SPACE_LEAD_BYTES + special_lead_bytes: 0}
        )
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[:-2] = classify_bytes(data[1:], word_start_table) > classify_bytes(
            data[:-1], NOT_SPACE
        )
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def split(self, chunks: list[bytes]) -> tuple[list[str | bytes], list[int]]:
        """Return the words of all chunks in order, and the word count of each chunk."""
        specials = "|".join(map(re.escape, self.specials)) or "(?!)"
        needs_fallback = re.compile(f"{_NON_LATIN_PATTERN}|{specials}").search
        split_on_specials = re.compile(f"({specials})").split
        find_words = regex.compile(self.pattern).findall
        words = []
        counts = []
        for chunk in chunks:
            text = chunk.decode(errors="replace")
            if needs_fallback(text):
                chunk_words = self._split_any(split_on_specials(text))
            else:
                for normalize in self.normalizers:
                    text = normalize(text)
                chunk_words = find_words(text)
            words += chunk_words
            counts.append(len(chunk_words))
        return words, counts

    def _split_any(self, segments: list[str]) -> list[bytes]:
        """Split alternating text and special-token segments into words using the tokenizers package."""
        (normalize, pre_tokenize), words = self._package_steps, []
        for index, segment in enumerate(segments):
            if index % 2:
                words.append(SPECIAL_TOKEN_MARKER + segment.encode())
            else:
                words += [
                    decode_byte_alphabet(word)
                    for word, _ in pre_tokenize(normalize(segment))
                ]
        return words

    @cached_property
    def _package_steps(self) -> tuple[Callable, Callable]:
        tokenizer = Tokenizer.from_str(self.spec_json)
        return (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        ), tokenizer.pre_tokenizer.pre_tokenize_str


def _get_pipeline_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return component.get(sequence_key, [component]) if component else []
