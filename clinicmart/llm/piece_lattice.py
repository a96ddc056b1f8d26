"""A SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from clinicmart.llm import arrays
from clinicmart.llm.texts import Texts

WORD_END = -1

_SPACE_MARK = "▁"
_CHARACTER_BYTES = np.array([1] * 0xC0 + [2] * 0x20 + [3] * 0x10 + [4] * 0x10, np.uint8)
_PROBABILITY_SCALE = 2**32


class PieceVocabulary:
    """The pieces of a SentencePiece model with byte fallback, stored as bytes with log weights.

    Unigram models provide log probabilities. BPE models only rank their pieces, so probabilities are derived
    from Zipf's law. In both cases the log probabilities are scaled by ``alpha``; lower values give more varied
    samples. Texts are not normalized, so decoding is lossless.
    """

    def __init__(self, model_file: str, alpha: float = 0.5):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if self.unknown_id in self.byte_ids:
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text"
            )
        self.adds_space = model.normalize("a").startswith(_SPACE_MARK)

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self.text_ids = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        surfaces = {
            piece: model.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in self.text_ids
        }
        surfaces |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        surfaces[self.unknown_id] = " ⁇ ".encode()
        self.surfaces = pa.array([surfaces.get(piece, b"") for piece in ids])

        scores = np.array([model.get_score(piece) for piece in ids])
        if (scores == np.rint(scores)).all():
            inverse_ranks = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(inverse_ranks / inverse_ranks[self.text_ids].sum())
        scores[self.byte_ids] = scores[self.text_ids].min()
        self.weights = alpha * scores

    def with_leading_space(self, texts: Texts) -> Texts:
        """Prepend a space to each non-empty text if the model adds a dummy prefix."""
        needs_prefix = (texts.lengths > 0) & self.adds_space
        data = np.insert(texts.data, texts.offsets[:-1][needs_prefix], ord(" "))
        return Texts(data, arrays.lengths_to_offsets(texts.lengths + needs_prefix))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode each list of ids to bytes. Out-of-vocabulary ids decode as the unknown piece."""
        pieces = Texts.of(
            self.surfaces.take(
                np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
            )
        )
        byte_offsets = pieces.offsets[offsets]
        starts = byte_offsets[:-1][(np.diff(byte_offsets) > 0) & self.adds_space]
        prefix_positions = starts[pieces.data[starts] == ord(" ")]
        return Texts(
            np.delete(pieces.data, prefix_positions),
            byte_offsets - np.searchsorted(prefix_positions, byte_offsets),
        )

    @cached_property
    def inner_pairs(self) -> np.ndarray:
        """A lookup table of the byte bigrams that occur within a piece. Every segmentation splits all other bigrams."""
        pieces = Texts.of(self.surfaces.take(self.text_ids))
        pair_starts = arrays.ranges(pieces.offsets[:-1], pieces.lengths - 1)
        table = np.zeros(2**16, bool)
        table[
            pieces.data[pair_starts].astype(np.int64) << 8
            | pieces.data[pair_starts + 1]
        ] = True
        return table

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transitions indexed by ``state * 256 + byte`` (0 if none), and each state's terminal piece (-1 if none)."""
        states, pieces, transitions = {b"": 0}, {}, {}
        for piece, surface in zip(
            self.text_ids, self.surfaces.take(self.text_ids).to_pylist(), strict=True
        ):
            for length in range(1, len(surface) + 1):
                state = states.setdefault(surface[:length], len(states))
                transitions[
                    states[surface[: length - 1]] << 8 | surface[length - 1]
                ] = state
            pieces[states[surface]] = piece
        table = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        terminal_pieces = np.full(len(states), -1, np.int32)
        table[list(transitions)], terminal_pieces[list(pieces)] = list(
            transitions.values()
        ), list(pieces.values())
        return table, terminal_pieces


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a chunk of texts.

    Texts are split into *words* at boundaries that no piece can span, and identical words share their nodes,
    one per byte. Node ``n`` has the arcs from ``first_arcs[n]`` to ``first_arcs[n + 1]``. ``log_shares`` holds
    each arc's log transition probability. It marginalizes over all completions of the word, so the
    values along a path sum to that path's log probability.
    """

    word_offsets: np.ndarray
    word_places: np.ndarray
    word_nodes: np.ndarray
    first_arcs: np.ndarray
    pieces: np.ndarray
    targets: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, texts: Texts, vocabulary: PieceVocabulary) -> Lattice:
        """Build the lattice."""
        texts = vocabulary.with_leading_space(texts)
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.inner_pairs.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded_words = Texts(texts.data, boundaries).to_binary().dictionary_encode()
        words = Texts.of(encoded_words.dictionary)

        first_arcs, pieces, targets = _find_arcs(words, vocabulary)
        weights = vocabulary.weights[pieces]
        degrees = np.diff(first_arcs)
        backward_scores = np.zeros(len(words.data) + 1)
        ends = words.offsets[1:]
        lengths = words.lengths
        for suffix_length in range(1, lengths.max(initial=0) + 1):
            ends = ends[lengths >= suffix_length]
            lengths = lengths[lengths >= suffix_length]
            nodes = ends - suffix_length
            arcs = arrays.ranges(first_arcs[nodes], degrees[nodes])
            arc_scores = weights[arcs] + backward_scores[targets[arcs]]
            backward_scores[nodes] = np.logaddexp.reduceat(
                arc_scores, arrays.lengths_to_offsets(degrees[nodes])[:-1]
            )
        log_probs = (
            weights
            + backward_scores[targets]
            - np.repeat(backward_scores[:-1], degrees)
        )
        word_nodes = words.offsets[encoded_words.indices.to_numpy()]
        return cls(
            np.searchsorted(boundaries, texts.offsets),
            boundaries,
            word_nodes,
            first_arcs,
            pieces,
            targets,
            log_probs,
        )

    @cached_property
    def _thresholds(self) -> np.ndarray:
        """Cumulative sampling thresholds per node. A 32-bit draw selects the first arc whose threshold exceeds it."""
        cumulative = arrays.lengths_to_offsets(
            (np.exp(self.log_shares) * _PROBABILITY_SCALE).astype(np.int64)
        )
        thresholds = cumulative[1:] - np.repeat(
            cumulative[self.first_arcs[:-1]], np.diff(self.first_arcs)
        )
        thresholds[self.first_arcs[1:] - 1] = _PROBABILITY_SCALE
        return thresholds

    def draw_paths(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample one path per text, determined only by its seed. Return the arcs and each word's offset into them."""
        word_counts = np.diff(self.word_offsets)
        text_keys = (
            arrays.mix64(seeds)
            - self.word_places[self.word_offsets[:-1]].view(np.uint64)
            * arrays.HASH_MULTIPLIER
        )
        keys = np.repeat(text_keys, word_counts)
        nodes = self.word_nodes
        shifts = self.word_places[:-1] - self.word_nodes
        sampled_arcs = np.full(self.word_places[-1], -1, np.int32)
        while len(nodes):
            positions = nodes + shifts
            draws = (
                arrays.mix64(keys + positions.view(np.uint64) * arrays.HASH_MULTIPLIER)
                >> np.uint64(32)
            ).view(np.int64)
            arcs = self.first_arcs[nodes]
            pending = np.flatnonzero(draws >= self._thresholds[arcs])
            while len(pending):
                arcs[pending] += 1
                pending = pending[draws[pending] >= self._thresholds[arcs[pending]]]
            sampled_arcs[positions] = arcs
            nodes = self.targets[arcs]
            active = np.flatnonzero(nodes != WORD_END)
            keys = keys[active]
            nodes = nodes[active]
            shifts = shifts[active]
        path = sampled_arcs[np.flatnonzero(sampled_arcs >= 0)].astype(np.int64)
        return path, np.append(0, np.flatnonzero(self.targets[path] == WORD_END) + 1)


def _find_arcs(
    words: Texts, vocabulary: PieceVocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find arcs with a vectorized trie traversal from every byte position. Each node's arcs are ordered longest first."""
    transitions, terminal_pieces = vocabulary.trie
    nodes = np.arange(len(words.data))
    remaining_bytes = np.repeat(words.offsets[1:], words.lengths) - nodes
    character_sizes = _CHARACTER_BYTES[words.data]
    states = np.zeros(len(nodes), np.int64)
    has_char_piece = np.zeros(len(nodes), bool)
    matches = []
    length = 0
    while len(nodes):
        states = transitions[states << 8 | words.data[length:][nodes]].astype(np.int64)
        length += 1
        pieces = terminal_pieces[states]
        match_indices = np.flatnonzero(pieces >= 0)
        matches.append((length, sources := nodes[match_indices], pieces[match_indices]))
        has_char_piece[sources[character_sizes[sources] == length]] = True
        active = np.flatnonzero((states > 0) & (remaining_bytes[nodes] > length))
        nodes, states = nodes[active], states[active]
    matches.insert(
        0,
        (
            1,
            np.flatnonzero(~has_char_piece),
            vocabulary.byte_ids[words.data[~has_char_piece]],
        ),
    )

    all_sources = np.concatenate([sources for _, sources, _ in matches])
    first_arcs = arrays.lengths_to_offsets(
        np.bincount(all_sources, minlength=len(remaining_bytes))
    )
    all_pieces = np.empty(len(all_sources), np.int32)
    targets = np.empty(len(all_sources), np.int64)
    write_offsets = first_arcs[:-1].copy()
    for length, sources, pieces in reversed(matches):
        arcs = write_offsets[sources]
        all_pieces[arcs], targets[arcs] = pieces, np.where(
            remaining_bytes[sources] == length, WORD_END, sources + length
        )
        write_offsets[sources] = arcs + 1
    return first_arcs, all_pieces, targets
