"""Restore obfuscated words, such as ``1d10t``, ``i d i o t`` or ``idiiiiot``, with a noisy-channel model.

Each character can be kept, replaced with a letter that it resembles, or dropped. The restored text is
the path through these choices that minimizes the channel cost plus the surprisal under a character
language model. Costs are integers in units of 1/16 nat.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinicmart.llm import arrays
from clinicmart.llm.tasks import Batches, sum_arrays, iter_text_chunks, make_text_udf
from clinicmart.llm.texts import Texts, translate

# Maps each character to the letters it commonly replaces.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "li",
    "+": "t",
}
SEPARATORS = " .-_*"
COST_PER_NAT = 16
LOOKALIKE_COST = 3 * COST_PER_NAT
DOUBLED_COST = 9 * COST_PER_NAT
STRETCHED_COST = 1 * COST_PER_NAT
SPELLED_OUT_COST = 0
SPLIT_WORD_COST = 5 * COST_PER_NAT
# Ambiguous segments up to this length are decoded as a batch, longer ones individually. Affects performance only.
SHORT_SEGMENT_LENGTH = 128

_SYMBOLS, _BITS, _CONTEXT = 32, 5, 3
_GAP, _DIGIT, _NON_ASCII = 0, 27, 28
_NUM_STATES = _SYMBOLS**_CONTEXT
_DROP, _IMPOSSIBLE = 3, -1


def _byte_to_symbol(byte: int) -> int:
    if byte >= 0x80:
        return _NON_ASCII + (0 if byte >= 0xC0 else 1 + byte % 3)
    return (
        _DIGIT if chr(byte).isdigit() else ascii_lowercase.find(chr(byte).lower()) + 1
    )


_BYTE_TO_SYMBOL = bytes(map(_byte_to_symbol, range(256)))
_IS_LOOKALIKE = bytes(chr(byte) in LOOKALIKES for byte in range(256))
_IS_SEPARATOR = bytes(chr(byte) in SEPARATORS for byte in range(256))
# The outputs of each byte's four arcs: the byte itself, up to two replacement letters, and a deletion.
_CANDIDATE_BYTES = np.array(
    [
        [byte, *LOOKALIKES.get(chr(byte), "").encode().ljust(3, b"\0")]
        for byte in range(256)
    ],
    np.uint8,
)
_CANDIDATE_SYMBOLS = translate(_CANDIDATE_BYTES, _BYTE_TO_SYMBOL).reshape(
    _CANDIDATE_BYTES.shape
)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model holding each symbol's ``surprisal`` given the previous three in the same word."""

    surprisal: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> CharacterModel:
        """Build a model from 4-gram counts using interpolated Witten-Bell smoothing."""
        counts = counts.reshape((_SYMBOLS,) * 4).astype(float)
        initial_bigrams = counts[:, _GAP, 1:].sum(axis=0)
        initial_unigrams = counts[:, :, _GAP, 1:].sum(axis=(0, 1))
        counts[:, _GAP] = counts[:, :, _GAP] = 0
        counts[_GAP, _GAP, 1:], counts[_GAP, _GAP, _GAP, 1:] = (
            initial_bigrams,
            initial_unigrams,
        )

        probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for backoff in range(_CONTEXT, -1, -1):
            ngram_counts = counts.sum(axis=tuple(range(backoff)))
            n_distinct = np.maximum((ngram_counts > 0).sum(axis=-1, keepdims=True), 1)
            probs = (ngram_counts + n_distinct * probs) / (
                ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        probs[_GAP, _GAP, _GAP, _GAP] = 1
        return cls(np.rint(-np.log(probs) * COST_PER_NAT).astype(np.int16).ravel())

    def restore(self, texts: Texts) -> Texts:
        """Return the most likely deobfuscated form of each text, with ASCII letters lowercased."""
        data, offsets = _join_with_newlines(texts.lower())
        symbols = translate(data, _BYTE_TO_SYMBOL)
        replaceable, drop_costs = _find_ambiguous_bytes(data, symbols)

        # All paths converge at the end of the word or after three unambiguous symbols, so the search stops there.
        ambiguous = replaceable | (drop_costs != _IMPOSSIBLE)
        search_mask = ambiguous.copy()
        in_word = ambiguous | (symbols != _GAP)
        for _ in range(_CONTEXT):
            search_mask[1:] |= search_mask[:-1] & in_word[:-1]
        positions = np.flatnonzero(search_mask)
        segment_offsets = np.append(
            np.flatnonzero(~(search_mask[positions - 1] & in_word[positions - 1])),
            len(positions),
        )
        starts = segment_offsets[:-1]
        ends = segment_offsets[1:]
        is_short = np.diff(segment_offsets) <= SHORT_SEGMENT_LENGTH
        states = np.zeros(len(starts), np.int64)
        for lag in range(_CONTEXT, 0, -1):
            states = _next_states(states, symbols[positions[starts] - lag])

        arc_symbols = _CANDIDATE_SYMBOLS[data[positions]]
        arc_costs = np.where(
            (arc_symbols > 0) & replaceable[positions, None],
            LOOKALIKE_COST,
            _IMPOSSIBLE,
        ).astype(np.int16)
        arc_costs[:, 0], arc_costs[:, _DROP] = 0, drop_costs[positions]
        arcs = self._viterbi(
            arc_symbols, arc_costs, starts[is_short], ends[is_short], states[is_short]
        )
        for start, end, state in zip(
            starts[~is_short], ends[~is_short], states[~is_short].tolist(), strict=True
        ):
            arcs[start:end] = self._viterbi_alone(
                arc_symbols[start:end], arc_costs[start:end], state
            )

        data[positions] = _CANDIDATE_BYTES[data[positions], arcs]
        dropped = np.sort(
            np.concatenate(
                [np.arange(_CONTEXT), positions[arcs == _DROP], offsets[1:] - 1]
            )
        )
        return Texts(
            np.delete(data, dropped), offsets - np.searchsorted(dropped, offsets)
        )

    def _viterbi(
        self,
        symbols: np.ndarray,
        costs: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        states: np.ndarray,
    ) -> np.ndarray:
        """Return the best arc at each position, decoding all segments as a batch.

        Each segment keeps its lowest-cost path to every state.
        """
        positions = starts
        totals = np.zeros(len(states), np.int64)
        active = np.arange(len(states))
        is_last = np.zeros(len(costs), bool)
        is_last[ends - 1] = True
        backpointers = []
        while len(positions):
            parents, arcs = np.divmod(
                np.flatnonzero(costs.take(positions, axis=0) != _IMPOSSIBLE), 4
            )
            positions = positions[parents]
            states = states[parents]
            emits = arcs != _DROP
            emitted = symbols[positions, arcs]
            totals = (
                totals[parents]
                + costs[positions, arcs]
                + self.surprisal[states << _BITS | emitted] * emits
            )
            states = np.where(emits, _next_states(states, emitted), states)

            merge_keys = positions * _NUM_STATES + states * ~is_last[positions]
            order = np.argsort(merge_keys, kind="stable")
            packed_minima = np.minimum.reduceat(
                totals[order] << 32 | order, arrays.run_offsets(merge_keys[order])[:-1]
            )
            best = packed_minima & 0xFFFFFFFF
            finished = is_last[positions[best]]
            backpointers.append(
                (
                    positions[best],
                    arcs[best],
                    active[parents[best]],
                    np.flatnonzero(finished),
                )
            )
            active = np.flatnonzero(~finished)
            positions = positions[best[active]] + 1
            states = states[best[active]]
            totals = totals[best[active]]

        best_arcs = np.zeros(len(costs), np.int64)
        path_indices = np.zeros(0, np.int64)
        for positions, arcs, parents, final_indices in reversed(backpointers):
            path_indices = np.concatenate([path_indices, final_indices])
            best_arcs[positions[path_indices]] = arcs[path_indices]
            path_indices = parents[path_indices]
        return best_arcs

    def _viterbi_alone(
        self, symbols: np.ndarray, costs: np.ndarray, initial_state: int
    ) -> list[int]:
        """Decode one long segment in pure Python, as it has too few paths per position to justify NumPy's overhead."""
        surprisal = self.surprisal.item
        paths = [(initial_state, 0, -1)]
        backpointers = array("q")
        for position in range(len(costs)):
            choices = zip(
                range(4),
                symbols[position].tolist(),
                costs[position].tolist(),
                strict=True,
            )
            arcs = [arc for arc in choices if arc[2] != _IMPOSSIBLE]
            has_next = position + 1 < len(costs)
            best = {}
            for state, prev_total, parent in paths:
                for arc, symbol, cost in arcs:
                    emits = arc != _DROP
                    total = (
                        prev_total
                        + cost
                        + (surprisal(state << _BITS | symbol) if emits else 0)
                    )
                    next_state = (
                        _next_states(state, symbol) if emits else state
                    ) * has_next
                    if next_state not in best or total < best[next_state][0]:
                        best[next_state] = total, 4 * parent + arc
            paths = []
            for state, (total, backpointer) in sorted(best.items()):
                paths.append((state, total, len(backpointers)))
                backpointers.append(backpointer)

        best_arcs, path_index = [], len(backpointers) - 1
        while path_index >= 0:
            path_index, arc = divmod(backpointers[path_index], 4)
            best_arcs.append(arc)
        return best_arcs[::-1]


def fit_character_model(df: DataFrame, text_column: str = "text") -> CharacterModel:
    """Fit a character model on a text column. Nulls are treated as empty strings; with no text the model is uniform."""
    texts = df.select(df[text_column].cast("string").alias("text"))
    return CharacterModel.from_counts(
        sum_arrays(texts, _count_symbol_ngrams, (_NUM_STATES * _SYMBOLS,))
    )


def with_deobfuscated_text(
    df: DataFrame,
    model: CharacterModel,
    text_column: str = "text",
    output_column: str = "restored",
) -> DataFrame:
    """Add or replace ``output_column`` with the deobfuscated text. Nulls are treated as empty strings."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def restore(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.restore(Texts.of(texts)).to_strings()

    return df.withColumn(
        output_column,
        make_text_udf(df.sparkSession, restore, "string")(
            df[text_column].cast("string")
        ),
    )


def _join_with_newlines(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return bytes and offsets with newlines before the first text and after each, so that no word spans two texts."""
    data = np.insert(
        texts.data, np.append([0] * _CONTEXT, texts.offsets[1:]), ord("\n")
    )
    return data, texts.offsets + _CONTEXT + np.arange(len(texts) + 1)


def _count_symbol_ngrams(batches: Batches) -> Iterator[np.ndarray]:
    for chunk in iter_text_chunks(batches, 2 * _NUM_STATES * _SYMBOLS):
        symbols = translate(
            _join_with_newlines(Texts.of(chunk["text"]))[0], _BYTE_TO_SYMBOL
        )
        bigrams = symbols[:-1].astype(np.int32) << _BITS | symbols[1:]
        yield np.bincount(
            bigrams[:-2] << 2 * _BITS | bigrams[2:], minlength=_NUM_STATES * _SYMBOLS
        )


def _next_states(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return ((states << _BITS | symbols) & _NUM_STATES - 1) * (symbols != _GAP)


def _find_ambiguous_bytes(
    data: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bytes that can be replaced with a letter, and the cost of dropping each byte."""

    def lag(mask: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(mask, distance)

    def lead(mask: np.ndarray, distance: int = 1) -> np.ndarray:
        return np.roll(mask, -distance)

    lookalike = translate(data, _IS_LOOKALIKE).view(bool)
    letter = (symbols != _GAP) & (symbols != _DIGIT)
    word_char = (symbols != _GAP) | lookalike
    separator = translate(data, _IS_SEPARATOR).view(bool)
    isolated = word_char & ~lag(word_char) & ~lead(word_char)
    between_isolated = separator & lag(isolated) & lead(isolated)
    spelled_out = between_isolated & (
        lag(between_isolated, 2) | lead(between_isolated, 2)
    )

    # Runs of digits and punctuation are read as letters only when they form a word with a real letter.
    starts, ends = Texts(data, np.array([0, len(data)])).runs(lookalike | spelled_out)
    adjoins_letter = letter[starts - 1] | letter[ends]
    in_word = np.zeros(len(data), bool)
    in_word[arrays.ranges(starts[adjoins_letter], (ends - starts)[adjoins_letter])] = (
        True
    )
    replaceable = lookalike & in_word

    repeated = (data == lag(data)) & (letter & (data < 0x80) | replaceable)
    costs = np.full(len(data), _IMPOSSIBLE, np.int16)
    costs[separator & (data != ord(" ")) & lag(letter) & lead(letter)] = SPLIT_WORD_COST
    costs[spelled_out & in_word] = SPELLED_OUT_COST
    costs[repeated] = DOUBLED_COST
    costs[repeated & (lag(repeated) | lead(repeated))] = STRETCHED_COST
    return replaceable, costs
