"""Tokenization and word shape features.

A token is a word, a punctuation mark or a line break. A word's shape encodes its case and digit pattern,
its length bin, and its cue category, if any. Every shape also records whether whitespace precedes the token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import product
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinicmart.llm.texts import Texts, Words, translate

# Cue words that introduce or form part of PII, by category.
CUES = {
    "title": "mr mrs ms miss dr prof sir mme mlle herr frau sr sra",
    "greeting": "dear hello hi regards sincerely signed contact attn patient author",
    "name": "name named called surname",
    "street": "street st avenue ave road rd lane boulevard blvd drive court square",
    "secret": "password passwd pwd passphrase secret token key apikey bearer",
    "birth": "born birth birthday birthdate dob",
}
CASES = (
    "lower",
    "title",
    "upper",
    "mixed",
    "digits",
    "lower_digits",
    "upper_digits",
    "mixed_digits",
)
LENGTH_BIN_EDGES = (1, 2, 3, 4, 5, 6, 9, 13, 16, 20, 32)
PUNCTUATION_CHARS = punctuation + "\n"

_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_FORMS = [("padding",), *((f"mark {mark}",) for mark in PUNCTUATION_CHARS)]
_FIRST_WORD_FORM = len(_FORMS)
_FORMS += [
    # Length is only informative for tokens containing digits, such as numbers and keys.
    (
        f"case {case}",
        *[f"case {case} from {length}"] * ("digits" in case),
        *[f"cue {cue}"] * bool(cue),
    )
    for cue, case, length in product([None, *CUES], CASES, LENGTH_BIN_EDGES)
]


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte >= 0x80 or character.islower():
        return _LOWER
    return (
        _UPPER * character.isupper()
        + _DIGIT * character.isdigit()
        + _MARK * (character in PUNCTUATION_CHARS)
    )


def _classify_case(first_flags: int, rest_flags: int) -> int:
    if first_flags == _UPPER and rest_flags == _LOWER:
        return CASES.index("title")
    letter_case = {0: "", _LOWER: "lower", _UPPER: "upper"}.get(
        (first_flags | rest_flags) & (_LOWER | _UPPER), "mixed"
    )
    return CASES.index(
        "_".join(
            filter(
                None,
                [letter_case, "digits" * bool((first_flags | rest_flags) & _DIGIT)],
            )
        )
        or "lower"
    )


_BYTE_CLASS_LOOKUP = bytes(map(_classify_byte, range(256)))
_CASE_LOOKUP = np.array(
    [
        _classify_case(first_flags, rest_flags)
        for first_flags in range(8)
        for rest_flags in range(8)
    ]
)
_LENGTH_BIN_LOOKUP = (
    np.searchsorted(LENGTH_BIN_EDGES, np.arange(LENGTH_BIN_EDGES[-1] + 1), "right") - 1
)
_PUNCTUATION_FORM_LOOKUP = np.array(
    [PUNCTUATION_CHARS.find(chr(byte)) + 1 for byte in range(256)]
)


@dataclass(frozen=True)
class Tokens:
    """Tokenized texts. ``starts`` and ``ends`` are byte offsets; text ``i`` has tokens ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> Tokens:
        """Tokenize the texts and compute each token's shape."""
        words = Words.of(texts)
        byte_classes = translate(texts.data, _BYTE_CLASS_LOOKUP)
        punct_positions = np.flatnonzero(byte_classes == _MARK)
        insert_indices = np.searchsorted(words.starts, punct_positions)
        starts = np.insert(words.starts, insert_indices, punct_positions)
        ends = starts + np.insert(words.lengths, insert_indices, 1)
        forms = np.insert(
            _encode_word_forms(texts, words, byte_classes),
            insert_indices,
            _PUNCTUATION_FORM_LOOKUP[texts.data[punct_positions]],
        )

        offsets = np.searchsorted(starts, texts.offsets)
        is_attached = np.zeros(len(starts) + 1, bool)
        is_attached[1:-1] = starts[1:] == ends[:-1]
        is_attached[offsets] = False
        return cls(starts, ends, 2 * forms + is_attached[:-1], offsets)


@cache
def shape_traits() -> np.ndarray:
    """Return a multi-hot feature matrix with one row per shape."""
    features_by_shape = [
        (*form, *["attached"] * is_attached)
        for form in _FORMS
        for is_attached in (False, True)
    ]
    feature_indices = {
        feature: index
        for index, feature in enumerate(
            sorted({feature for features in features_by_shape for feature in features})
        )
    }
    feature_matrix = np.zeros((len(features_by_shape), len(feature_indices)))
    for shape, features in enumerate(features_by_shape):
        feature_matrix[shape, [feature_indices[feature] for feature in features]] = 1
    return feature_matrix


@cache
def _build_cue_hashes() -> tuple[pa.Array, np.ndarray]:
    words = Words.of(Texts.of(pa.array(list(CUES.values()))))
    return pa.array(words.hashes), np.append(
        np.repeat(np.arange(1, len(CUES) + 1), words.counts), 0
    )


def _encode_word_forms(
    texts: Texts, words: Words, byte_classes: np.ndarray
) -> np.ndarray:
    first_flags = byte_classes[words.starts]
    rest_classes = byte_classes & (_MARK - 1)
    rest_classes[words.starts] = 0
    rest_flags = np.bitwise_or.reduceat(rest_classes, words.starts)
    # Also treat an initial U+00C0 to U+00DE as uppercase.
    accented_indices = np.flatnonzero(
        (texts.data[words.starts] == 0xC3) & (words.lengths > 1)
    )
    first_flags[
        accented_indices[texts.data[words.starts[accented_indices] + 1] < 0x9F]
    ] = _UPPER

    cue_hashes, cue_id_lookup = _build_cue_hashes()
    cue_ids = cue_id_lookup[pc.index_in(words.hashes, cue_hashes).fill_null(-1)]
    length_bins = _LENGTH_BIN_LOOKUP[np.minimum(words.lengths, LENGTH_BIN_EDGES[-1])]
    return (
        _FIRST_WORD_FORM
        + (cue_ids * len(CASES) + _CASE_LOOKUP[first_flags * 8 + rest_flags])
        * len(LENGTH_BIN_EDGES)
        + length_bins
    )
