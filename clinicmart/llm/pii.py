"""Detect and redact personally identifiable information (PII).

Structured PII (email addresses, IP addresses, card numbers and international phone numbers) is matched
with regular expressions and then validated. A conditional random field (CRF) over word shapes detects
unstructured PII: names, street addresses, secrets and any other kinds in its training examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicmart.llm import arrays
from clinicmart.llm.crf import LinearChainCRF, fit_crf
from clinicmart.llm.tasks import make_text_udf
from clinicmart.llm.texts import Texts
from clinicmart.llm.word_shapes import Tokens, shape_traits
from clinicmart.operators.joins import collect_parameters

STRUCTURED_PII_KINDS = ("email", "ip", "card", "phone")
MAX_EXAMPLES = 50_000

# To keep matching linear-time, consume local parts even without a domain, and match digit runs only from their start.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII span of the given ``kind``. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Tagger:
    """A PII tagger backed by a trained CRF, whose label ``i + 1`` maps to ``kinds[i]``."""

    kinds: Sequence[str]
    chain: LinearChainCRF

    def find(self, texts: Texts) -> list[list[Span]]:
        """Return each text's structured PII spans, followed by the CRF spans that do not overlap them.

        Within each group, spans are ordered by kind, then by start offset.
        """
        spans_by_text = [[] for _ in range(len(texts))]
        is_digit_or_at = (texts.data - np.uint8(ord("0")) < 10) | (
            texts.data == ord("@")
        )
        for text_idx in np.unique(
            arrays.segment_ids_at(texts.offsets, np.flatnonzero(is_digit_or_at))
        ):
            spans_by_text[text_idx] = find_structured_pii(_text_at(texts, text_idx))

        tokens = Tokens.of(texts)
        labels = self.chain.decode(tokens.shapes, tokens.offsets)
        for text_idx in np.unique(
            arrays.segment_ids_at(tokens.offsets, np.flatnonzero(labels))
        ):
            char_offsets = _code_point_offsets(texts, text_idx)
            structured_mask = np.zeros(char_offsets[-1], bool)
            for span in spans_by_text[text_idx]:
                structured_mask[span.start : span.end] = True
            crf_spans = self._spans_of(
                tokens, labels, text_idx, char_offsets, texts.offsets[text_idx]
            )
            spans_by_text[text_idx] += sorted(
                span
                for span in crf_spans
                if not structured_mask[span.start : span.end].any()
            )
        return spans_by_text

    def _spans_of(
        self,
        tokens: Tokens,
        labels: np.ndarray,
        text_idx: int,
        char_offsets: np.ndarray,
        base_offset: int,
    ) -> Iterator[Span]:
        run_offsets = tokens.offsets[text_idx] + arrays.run_offsets(
            labels[tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]]
        )
        for start, end in zip(run_offsets[:-1], run_offsets[1:], strict=True):
            if labels[start]:
                bounds = char_offsets[
                    [
                        tokens.starts[start] - base_offset,
                        tokens.ends[end - 1] - base_offset,
                    ]
                ]
                yield Span(self.kinds[labels[start] - 1], *bounds.tolist())


def fit_tagger(examples_df: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on a small table of sentences with ``text`` and ``spans`` (kind, start and end in code points).

    Raises an error if there are more than ``max_examples`` rows. Null texts, lists and spans are ignored, as
    are spans of the :data:`STRUCTURED_PII_KINDS`. A tagger trained on no examples finds only structured PII.
    """
    rows = sorted(
        collect_parameters(
            examples_df.select("text", "spans"), "examples", max_examples
        ),
        key=str,
    )
    texts = Texts.of(pa.array([row.text for row in rows], pa.string()))
    labelled_spans = [
        (text_idx, Span(span.kind, span.start, span.end))
        for text_idx, row in enumerate(rows)
        for span in row.spans or ()
        if span and None not in span and span.kind not in STRUCTURED_PII_KINDS
    ]
    kinds = sorted({span.kind for _, span in labelled_spans})

    tokens = Tokens.of(texts)
    labels = np.zeros(len(tokens.shapes), np.int64)
    for text_idx, span in labelled_spans:
        token_slice = slice(*tokens.offsets[text_idx : text_idx + 2])
        starts = _code_point_offsets(texts, text_idx)[
            tokens.starts[token_slice] - texts.offsets[text_idx]
        ]
        labels[token_slice][(span.start <= starts) & (starts < span.end)] = (
            kinds.index(span.kind) + 1
        )
    return Tagger(
        kinds,
        fit_crf(tokens.shapes, labels, tokens.offsets, shape_traits(), len(kinds) + 1),
    )


def with_pii_spans(
    df: DataFrame, tagger: Tagger, text_column: str = "text", name: str = "spans"
) -> DataFrame:
    """Add or replace the column ``name`` with the spans that :meth:`Tagger.find` returns for the full text.

    Structured spans of different kinds may overlap. A null or empty text has no spans, and no rows are dropped.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.find(Texts.of(texts)), _SPANS_TYPE)

    find_spans_udf = make_text_udf(
        df.sparkSession,
        find_spans,
        "array<struct<kind string, start bigint, end bigint>>",
    )
    return df.withColumn(name, find_spans_udf(df[text_column].cast("string")))


def redact_pii(df: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Replace each PII span with its kind, such as ``[EMAIL]``, merging overlapping spans. Nulls are preserved."""

    def redact(column: pa.Array) -> pa.Array:
        texts = Texts.of(column)
        spans_by_text = tagger.find(texts)
        redacted = [
            _redact(_text_at(texts, text_idx), spans)
            for text_idx, spans in enumerate(spans_by_text)
            if spans
        ]
        has_pii = np.array([bool(spans) for spans in spans_by_text])
        take_indices = np.where(
            has_pii, len(texts) + np.cumsum(has_pii) - 1, np.arange(len(texts))
        )
        return pa.concat_arrays([column, pa.array(redacted, column.type)]).take(
            take_indices
        )

    redact_udf = make_text_udf(df.sparkSession, redact, "string")
    return df.withColumn(text_column, redact_udf(df[text_column].cast("string")))


def find_structured_pii(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each structured kind, excluding those that fail validation."""
    emails = (
        (match for match in _EMAIL_PATTERN.finditer(text) if match[1])
        if "@" in text
        else ()
    )
    ip_addresses = (
        match
        for match in _IP_PATTERN.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    cards = (
        match
        for match in _CARD_PATTERN.finditer(text)
        if _is_valid_card_number(_extract_digits(match[0]))
    )
    phones = (
        match
        for match in _PHONE_PATTERN.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )
    matches_by_kind = zip(
        STRUCTURED_PII_KINDS, (emails, ip_addresses, cards, phones), strict=True
    )
    return [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind
        for match in matches
    ]


def _is_octet(number: str) -> bool:
    number = number.lstrip("0")
    return len(number) <= 3 and int(number or 0) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_card_number(digits: Sequence[int]) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _text_at(texts: Texts, index: int) -> str:
    return (
        texts.data[texts.offsets[index] : texts.offsets[index + 1]]
        .tobytes()
        .decode(errors="replace")
    )


def _code_point_offsets(texts: Texts, index: int) -> np.ndarray:
    """Map each byte offset in one text to its code point offset."""
    return arrays.lengths_to_offsets(
        texts.data[texts.offsets[index] : texts.offsets[index + 1]] >> 6 != 0b10
    )


def _redact(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
