"""Sample distinct SentencePiece segmentations for subword regularization, and decode them.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples them
without replacement (Kool, van Hoof and Welling, "Stochastic beams and where to find them", 2019). The noise
is sampled top-down, so each entry on the A* search agenda holds the exact best perturbed score among its
paths. Scores ``G`` are stored as ``exp(-G)``, which turns them into exponential arrival times and avoids
computing logarithms. The earliest arrival corresponds to the highest score.
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from clinicmart.llm import arrays
from clinicmart.llm.piece_lattice import WORD_END, Lattice, PieceVocabulary
from clinicmart.llm.tasks import Columns, map_chunks, prepare_session
from clinicmart.llm.texts import Texts

DEFAULT_NUM_SAMPLES = 2


class _Path(NamedTuple):
    """A segmentation's arcs and the log probability of the suffix starting at each step."""

    arcs: np.ndarray
    log_rest: np.ndarray


class _AgendaEntry(NamedTuple):
    """A set of paths that share the prefix of ``path`` before ``step``.

    ``word`` is the word containing that step, and ``mass`` is the prefix probability. If ``arc`` is set, the
    paths take that arc next. Otherwise the entry covers all paths that diverge at or after ``step``.
    """

    path: _Path
    step: int
    word: int
    mass: float
    arc: int | None


def sample_segmentations(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    num_samples: int = DEFAULT_NUM_SAMPLES,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``num_samples`` segmentations of each full text without replacement, one per output row.

    The columns are ``doc_id``, the zero-based ``sample`` index, the piece ``ids``, their ``log_probability``,
    and ``round_trip``, which is true if they decode to the original text. ``log_inclusion`` is the log
    inclusion probability; weighting by the inverse probability makes sums over the samples unbiased.

    Sampling depends only on ``seed``, the id and the text, so duplicate rows get identical samples. A null id
    is hashed into the seed like any other. A null or empty text yields one sample with no ids. Other columns
    are ignored, and an empty input produces an empty result.
    """
    if num_samples < 1:
        raise ValueError("samples must be at least 1")
    seeded_df = df.select(
        df[id_column],
        df[text_column].cast("string"),
        xxhash64(lit(seed), df[id_column]),
    )
    schema = (
        f"doc_id {seeded_df.schema[0].dataType.simpleString()}, sample int, ids array<int>, "
        "log_probability double, log_inclusion double, round_trip boolean"
    )
    sample_chunk = partial(
        _sample_chunk, df.sparkSession.sparkContext.broadcast(vocabulary), num_samples
    )
    return map_chunks(seeded_df.toDF("doc_id", "text", "seed"), sample_chunk, schema)


def with_decoded_text(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids_column: str = "ids",
    name: str = "text",
) -> DataFrame:
    """Add or replace the column ``name`` with the text decoded from ``ids_column``.

    A null list decodes to an empty string, and control ids are skipped. A null or unknown id decodes to U+2047
    with a space on each side, and invalid UTF-8 bytes decode to U+FFFD.
    """
    prepare_session(df.sparkSession)
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        decoded = broadcast_vocabulary.value.decode(
            id_lists.flatten().fill_null(-1).to_numpy(), offsets
        )
        return pa.array(
            [text.decode(errors="replace") for text in decoded.to_binary().to_pylist()],
            pa.string(),
        )

    return df.withColumn(name, arrow_udf(decode, "string")(df[ids_column]))


def _sample_chunk(
    shared: Broadcast, num_samples: int, chunk: pa.RecordBatch
) -> Columns:
    vocabulary = shared.value
    texts = Texts.of(chunk["text"])
    seeds = chunk["seed"].to_numpy().view(np.uint64)
    lattice = Lattice.of(texts, vocabulary)
    completions = [
        lattice.draw_paths(arrays.mix64(seeds) + np.uint64(i))
        for i in range(num_samples)
    ]

    sample_counts, paths, log_inclusions = [], [], []
    for text_idx, seed in enumerate(seeds.tolist()):
        top_paths, next_arrival = _search_top_paths(
            lattice,
            completions,
            *lattice.word_offsets[text_idx : text_idx + 2].tolist(),
            Random(seed),
        )
        sample_counts.append(len(top_paths))
        paths += top_paths
        log_inclusions += [
            _log_inclusion_probability(path.log_rest[0], next_arrival)
            for path in top_paths
        ]

    text_indices = arrays.lengths_to_segment_ids(sample_counts)
    offsets = arrays.lengths_to_offsets([len(path.arcs) for path in paths])
    ids = lattice.pieces[np.concatenate([path.arcs for path in paths])]
    return [
        chunk["doc_id"].take(text_indices),
        arrays.ranges(0, sample_counts),
        arrays.to_list_array(ids, offsets),
        [path.log_rest[0] for path in paths],
        log_inclusions,
        pc.equal(
            vocabulary.decode(ids, offsets).to_binary(),
            texts.to_binary().take(text_indices),
        ),
    ]


def _search_top_paths(
    lattice: Lattice,
    completions: Sequence[tuple[np.ndarray, np.ndarray]],
    first_word: int,
    end_word: int,
    rng: Random,
) -> tuple[list[_Path], float]:
    """Return a text's top perturbed paths, at most one per completion, and the arrival time of the next best.

    Once a prefix reaches the top of the agenda, its score propagates to successive children, each sampled by
    its conditional probability. That descent is an ordinary random path, so it is taken from the
    ``completions`` that were sampled in bulk.
    """
    top_paths, agenda, tie_breaker = [], [], count()

    def emit_path(
        arrival: float,
        prefix: Sequence[np.ndarray],
        next_word: int,
        step: int,
        word: int,
        mass: float,
    ) -> None:
        arcs, word_starts = completions[len(top_paths)]
        arcs = np.concatenate(
            [*prefix, arcs[word_starts[next_word] : word_starts[end_word]]]
        )
        suffix_log_probs = np.zeros(len(arcs) + 1)
        lattice.log_shares[arcs[::-1]].cumsum(out=suffix_log_probs[-2::-1])
        top_paths.append(path := _Path(arcs, suffix_log_probs))
        if remaining_mass := -mass * math.expm1(suffix_log_probs[step]):
            entry = _AgendaEntry(path, step, word, mass, None)
            heapq.heappush(
                agenda,
                (arrival + rng.expovariate(remaining_mass), next(tie_breaker), entry),
            )

    emit_path(rng.expovariate(1), [], first_word, 0, first_word, 1.0)
    while agenda and len(top_paths) < len(completions):
        arrival, _, entry = heapq.heappop(agenda)
        if entry.arc is None:
            children = [
                (rng.expovariate(mass), child)
                for mass, child in _expand_entry(lattice, entry)
                if mass > 0
            ]
            min_wait = min((wait for wait, _ in children), default=0)
            for wait, child in children:
                heapq.heappush(
                    agenda, (arrival + wait - min_wait, next(tie_breaker), child)
                )
        else:
            word_suffix = _sample_word_suffix(lattice, entry.arc, rng)
            prefix, mass = [
                entry.path.arcs[: entry.step],
                word_suffix,
            ], entry.mass * math.exp(lattice.log_shares[entry.arc])
            emit_path(
                arrival,
                prefix,
                entry.word + 1,
                entry.step + 1,
                entry.word + (len(word_suffix) == 1),
                mass,
            )
    return top_paths, agenda[0][0] if agenda else math.inf


def _expand_entry(
    lattice: Lattice, entry: _AgendaEntry
) -> Iterator[tuple[float, _AgendaEntry]]:
    """Split an entry's diverging paths by the arc taken at its step, yielding (probability mass, child) pairs."""
    path, step, word, mass, _ = entry
    path_arc = int(path.arcs[step])
    node = lattice.targets[path.arcs[step - 1]] if step else WORD_END
    node = lattice.word_nodes[word] if node == WORD_END else node
    for arc in range(lattice.first_arcs[node], lattice.first_arcs[node + 1]):
        arc_mass = mass * math.exp(lattice.log_shares[arc])
        if arc == path_arc:
            next_entry = _AgendaEntry(
                path,
                step + 1,
                word + int(lattice.targets[arc] == WORD_END),
                arc_mass,
                None,
            )
            yield -arc_mass * math.expm1(path.log_rest[step + 1]), next_entry
        else:
            yield arc_mass, _AgendaEntry(path, step, word, mass, arc)


def _sample_word_suffix(lattice: Lattice, arc: int, rng: Random) -> np.ndarray:
    """Sample a path that starts with ``arc`` and continues to the end of its word."""
    arcs = [arc]
    while (node := lattice.targets[arcs[-1]]) != WORD_END:
        start, end = lattice.first_arcs[node : node + 2].tolist()
        arcs += rng.choices(
            range(start, end), map(math.exp, lattice.log_shares[start:end].tolist())
        )
    return np.array(arcs)


def _log_inclusion_probability(log_probability: float, next_arrival: float) -> float:
    """Return the log probability that a path arrives before the first excluded path."""
    log_expected = log_probability + math.log(next_arrival)
    return (
        log_expected
        if log_expected < -30
        else math.log(-math.expm1(-math.exp(min(log_expected, 30))))
    )
