"""Tokenization, quotation detection and context-window weighting for abusive terms."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.kernels.words import ALPHANUMERIC, split_words, utf8_bytes

WINDOW_WORDS = 8

# Score multipliers for a term inside quotation marks, after a reported-speech cue, and near a second-person word.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.4, 1.5

# English, German, French and Spanish cue words for reported speech and second-person address.
REPORTED_SPEECH_WORDS = (
    "said says wrote writes called quoted quote reported word words term slur "
    "sagte schrieb nannte zitat wort dit écrit citation mot dijo escribió llamó palabra"
).split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dir dein deine tu toi vous tú eres usted".split()
)

# Symbols used to obfuscate letters are kept inside a word but trimmed from its ends.
_OBFUSCATION_CHARS = "!$*@"
_WORD_BYTES = bytes(
    is_alnum or chr(byte) in _OBFUSCATION_CHARS
    for byte, is_alnum in enumerate(ALPHANUMERIC)
)
_QUOTATION_MARKS = "[“”„«»]"
_OTHER_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"


class TokenizedTexts:
    """The lowercased ``words`` of a block of texts, with the positions of their quotation marks."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.replace_substring_regex(
            pc.replace_substring_regex(texts, _QUOTATION_MARKS, '"'),
            _OTHER_PUNCTUATION,
            " ",
        )
        raw_words = split_words(texts, _WORD_BYTES, fold_case=True)
        normalized = pc.ascii_trim(
            pc.utf8_lower(raw_words.vocabulary), _OBFUSCATION_CHARS
        ).dictionary_encode()
        self.words = replace(
            raw_words,
            ids=normalized.indices.to_numpy()[raw_words.ids],
            vocabulary=normalized.dictionary,
        )
        data, self._byte_bounds = utf8_bytes(texts)
        self._marks = np.flatnonzero(np.frombuffer(data, np.uint8) == ord('"'))

    def context_factors(self, positions: np.ndarray) -> np.ndarray:
        """Return a score multiplier for each word position: below 1 for quotation and above 1 for direct abuse.

        A quoted word that addresses the reader gets the quotation discount only if it is also reported speech.
        """
        text_idx = np.searchsorted(self.words.bounds, positions, side="right") - 1
        starts = np.maximum(positions - WINDOW_WORDS, self.words.bounds[text_idx])
        ends = np.minimum(positions + WINDOW_WORDS + 1, self.words.bounds[text_idx + 1])
        is_quoted = self._quoted(positions, text_idx)
        is_reported = self._holds(REPORTED_SPEECH_WORDS, starts, positions)
        is_addressed = self._holds(SECOND_PERSON_WORDS, starts, ends)
        is_discounted = is_quoted & (is_reported | ~is_addressed)
        return np.select(
            [is_discounted, is_addressed], [QUOTED, ADDRESSED], 1
        ) * np.where(is_reported, REPORTED, 1)

    def _quoted(self, positions: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
        """Return whether each word is between a pair of quotation marks, at least one of them within its window."""
        first_mark, end_mark = (
            np.searchsorted(self._marks, self._byte_bounds[text_idx + offset])
            for offset in (0, 1)
        )
        next_mark = np.searchsorted(self._marks, self.words.byte_starts[positions])
        words_before = np.append(
            np.searchsorted(self.words.byte_starts, self._marks), 0
        )
        mark_distance = np.minimum(
            positions - words_before[next_mark - 1],
            words_before[next_mark] - positions - 1,
        )
        return (
            ((next_mark - first_mark) % 2 == 1)
            & (next_mark < end_mark)
            & (mark_distance <= WINDOW_WORDS)
        )

    def _holds(
        self, cues: list[str], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        is_cue = pc.is_in(self.words.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[self.words.ids])
        return np.searchsorted(cue_positions, ends) > np.searchsorted(
            cue_positions, starts
        )
