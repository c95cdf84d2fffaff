"""Run a ``tokenizers`` tokenizer on deduplicated fragments instead of on every text.

A tokenizer splits a text into pre-tokens (roughly words) and encodes each one independently. Most
pre-tokens repeat, so texts are first split with vectorized operations at guaranteed pre-token
boundaries, and only the distinct fragments are passed to the library.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from topicloom.llm.kernels.words import Words, split_at_boundaries, utf8_bytes

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = [
    chr(256 + _UNPRINTABLE.index(byte)) if byte in _UNPRINTABLE else chr(byte)
    for byte in range(256)
]

# Bytes that can start a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = frozenset([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PROBE_TEXT = "It's a Test,  isn't\n it? Été é İz ΣΑΣ x1 23 a-b (c) d.\n\n日本.\t   e "


class StagedTokenizer:
    """A tokenizer wrapper that exposes each stage separately: fragments, pre-tokens and token ids."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._normalizer, self._pre_tokenizer = (
            self._tokenizer.normalizer,
            self._tokenizer.pre_tokenizer,
        )
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._added = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._drops_spaces = self._split(" a") == ["a"]
        self._lowers = (
            self._normalizer is not None and self._normalizer.normalize_str("A") == "a"
        )

        # Never split inside an added token, or between it and the preceding whitespace.
        added_token_bytes = set("".join(self._added).encode())
        self._after_space = bytes(
            byte not in _WHITESPACE_LEAD_BYTES | {c.encode()[0] for c in self._added}
            for byte in range(256)
        )
        self._after_letter = bytes(
            chr(byte) in string.punctuation and byte not in added_token_bytes
            for byte in range(256)
        )

    def check(self) -> None:
        """Raise ``ValueError`` unless staged encoding matches the library's ids on a probe text of edge cases."""
        text = _PROBE_TEXT + "".join(
            f"a{token}b  {token} c {token.upper()}" for token in self._added
        )
        fragments = self.fragments(pa.array([text]))
        staged_ids = [
            i
            for fragment in fragments.vocabulary.take(fragments.ids).to_pylist()
            for i in self.encode(fragment)
        ]
        if staged_ids != self._tokenizer.encode(text, add_special_tokens=False).ids:
            raise ValueError(
                "Only byte-level tokenizers that split at spaces and punctuation are supported"
            )

    def fragments(self, texts: pa.Array) -> Words:
        """Split texts before each space followed by a visible character, and between a letter and punctuation."""
        data, bounds = utf8_bytes(texts)
        raw = np.frombuffer(data, np.uint8)
        is_letter = (raw | 0x20) - np.uint8(ord("a")) < 26
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[:-2] = (raw[:-1] == ord(" ")) & np.frombuffer(
            data.translate(self._after_space), bool
        )[1:]
        split_mask[bounds - 1] = (
            False  # The lookahead from a text's last byte reads the next text.
        )
        split_mask[1:-1] |= (
            is_letter[:-1] & np.frombuffer(data.translate(self._after_letter), bool)[1:]
        )
        return split_at_boundaries(data, bounds, split_mask)

    def pre_tokens(self, fragment: str) -> list[str]:
        """Return a fragment's pre-tokens in the vocabulary's byte-level encoding. Added tokens are returned unchanged."""
        plain_text, *rest = self._added_pattern.split(fragment)
        pre_tokens = self._plain_pre_tokens(plain_text)
        for added_token, plain_text in zip(rest[::2], rest[1::2]):
            pre_tokens += [added_token, *self._plain_pre_tokens(plain_text)]
        return pre_tokens

    def ids(self, pre_token: str) -> list[int]:
        """Return the token ids of one pre-token."""
        if pre_token in self._added:
            return [self._added[pre_token]]
        return [token.id for token in self._model.tokenize(pre_token)]

    def count(self, pre_token: str) -> int:
        """Return the number of tokens in one pre-token."""
        return 1 if pre_token in self._added else len(self._model.tokenize(pre_token))

    def encode(self, fragment: str) -> list[int]:
        """Return the token ids of one fragment."""
        return [
            token_id
            for pre_token in self.pre_tokens(fragment)
            for token_id in self.ids(pre_token)
        ]

    def _plain_pre_tokens(self, text: str) -> list[str]:
        if text.isascii() and text.removeprefix(" ").isalpha():
            text = text.lower() if self._lowers else text
        elif self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        word = text.removeprefix(" ")
        if not word.isalpha():
            return self._split(text)
        # Fast path: a run of letters is a single pre-token, so most fragments skip the library's most expensive step.
        return [
            (word if self._drops_spaces else text)
            .encode()
            .decode("latin-1")
            .translate(_BYTE_ALPHABET)
        ]

    def _split(self, text: str) -> list[str]:
        if self._pre_tokenizer is None:
            return [text]
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]
