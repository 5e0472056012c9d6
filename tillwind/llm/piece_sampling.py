"""SentencePiece encoding and decoding, with distinct segmentations sampled by Gumbel top-k without replacement.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k draws k samples without
replacement. An A* search finds them without enumerating the rest (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and
Welling, 2019). Its agenda is a priority queue of prefixes, each scored by the perturbed probability mass of all its
completions. The best prefix is completed along the children that inherit its score, and the other children are added
to the agenda with noise truncated at that score. The (k+1)-th highest score is the threshold that determines each
sample's inclusion probability.

The search is vectorised over a batch of texts. All noise is derived by hashing the row's key and a position in its
text, so sampling is deterministic across partitionings and task retries.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwind.llm.arrays import (
    Batches,
    split_batches,
    sizes_to_offsets,
    expand_ranges,
    splitmix64,
    to_lists,
)
from tillwind.llm.corpus import document_key
from tillwind.llm.piece_lattice import DRAW_BITS, Lattice, Vocabulary

_RESULT_SCHEMA = "samples array<struct<ids: array<int>, log_prob: double, log_inclusion: double>>, round_trip boolean"

# Limit the batch size: a lattice and its search use a few hundred times as much memory as the input text.
_TEXT_BYTES_PER_LATTICE = 2**18

# A prefix follows the path of sample `parent` up to byte offset `position`, then branches along `edge`.
_PREFIX_DTYPE = np.dtype(
    [("score", "f8"), ("parent", "i8"), ("position", "i8"), ("edge", "i8")]
)

# Upper bound on Gumbel noise generated from DRAW_BITS random bits, which allows exact pruning of later branches.
_MAX_GUMBEL = (DRAW_BITS + 1) * np.log(2) + 1e-6

# Fixed-point unit for log probabilities, so that sums along a path are exact.
_LOG_UNIT = 2.0**-32


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 2,
    alpha: float = 1.0,
    seed: int = 0,
    carried: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Sample distinct segmentations of each row's text.

    Returns the pass-through columns in `carried`, the `samples`, and a `round_trip` flag that is true if every sample
    decodes to the original text. Each sample holds its piece `ids`, its `log_prob` over the text's segmentations (with
    scores scaled by `alpha`), and its log inclusion probability.

    A text with fewer segmentations than requested returns all of them; a null or empty text returns one empty
    segmentation. Rows with the same id and text get the same samples.
    """
    if samples < 1:
        raise ValueError("at least one sample must be asked for")
    schema = StructType(
        [*docs.select(*carried).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    seeded_docs = docs.select(
        *carried,
        F.col("text").alias("_text"),
        F.xxhash64(F.lit(seed), document_key()).alias("_seed")
    )
    return seeded_docs.mapInArrow(
        partial(_sample_batches, vocabulary, samples, alpha), schema
    )


def decode_pieces(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. Nulls are preserved, invalid UTF-8 becomes U+FFFD and unknown ids raise."""

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            encoded.decode(errors="replace")
            for encoded in vocabulary.decode(id_lists).to_pylist()
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null())

    return decode(ids)


def _sample_batches(
    vocabulary: Vocabulary, samples: int, alpha: float, batches: Batches
) -> Batches:
    for batch in split_batches(batches, "_text", text_bytes=_TEXT_BYTES_PER_LATTICE):
        search = _AStarSearch(
            Lattice(vocabulary, batch["_text"], alpha),
            batch["_seed"].to_numpy().view(np.uint64),
            samples,
        )
        ids, log_probs, has_sample = zip(
            *[search.next_sample() for _ in range(samples)], strict=True
        )
        log_probs = np.column_stack(log_probs)
        has_sample = np.column_stack(has_sample)
        log_inclusions = _log_inclusion_probability(
            log_probs - search.agenda["score"][:, :1]
        )
        original_bytes = batch["_text"].cast(pa.large_binary()).fill_null(b"")
        round_trip_ok = np.column_stack(
            [pc.equal(vocabulary.decode(sample), original_bytes) for sample in ids]
        )
        text_idx, sample_idx = np.nonzero(has_sample)
        sample_structs = pa.StructArray.from_arrays(
            [
                pa.concat_arrays(ids).take(sample_idx * batch.num_rows + text_idx),
                log_probs[has_sample],
                log_inclusions[has_sample],
            ],
            ["ids", "log_prob", "log_inclusion"],
        )
        yield (
            batch.drop_columns(["_text", "_seed"])
            .append_column(
                "samples",
                to_lists(sample_structs, sizes_to_offsets(has_sample.sum(axis=1))),
            )
            .append_column(
                "round_trip", pa.array((round_trip_ok | ~has_sample).all(axis=1))
            )
        )


def _log_inclusion_probability(margin: np.ndarray) -> np.ndarray:
    """Return the log probability that a Gumbel variable exceeds a threshold that lies `margin` below its mode."""
    return np.where(
        margin < -30, margin, np.log(-np.expm1(-np.exp(np.clip(margin, -30, 30))))
    )


def _draw_random_bits(counters: np.ndarray) -> np.ndarray:
    return splitmix64(counters) >> np.uint64(64 - DRAW_BITS)


def _sample_gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log((_draw_random_bits(counters) + 0.5) / 2**DRAW_BITS))


class _AStarSearch:
    """Gumbel-perturbed A* search over each text in a lattice. A path stores the edge taken at each byte, or -1."""

    def __init__(self, lattice: Lattice, seeds: np.ndarray, samples: int):
        self.lattice = lattice
        self.seeds = seeds
        self.paths = []
        # Top prefixes per text by descending score; lower ones would never be popped. Starts with the empty prefix.
        self.agenda = np.zeros((len(seeds), samples + 1), _PREFIX_DTYPE)
        self.agenda["score"] = -np.inf
        self.agenda["score"][:, 0] = _sample_gumbel(seeds)

    def next_sample(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Pop and complete each text's best prefix. Return ids, log probabilities and a mask of texts that had one."""
        best, self.agenda = self.agenda[:, 0], self.agenda[:, 1:]
        has_sample = np.isfinite(best["score"])
        lattice = self.lattice
        starts = self.lattice.text_bounds[:-1]
        rng_streams = splitmix64(
            self.seeds + np.uint64(len(self.paths) + 1)
        ) - starts.astype(np.uint64)

        path = np.full(lattice.text_bounds[-1], -1, np.int32)
        prefix_end = np.where(has_sample, starts, lattice.text_bounds[1:])
        node = np.full(len(starts), -1)
        for text_idx in np.flatnonzero(has_sample) if self.paths else ():
            _, parent, position, edge = best[text_idx].item()
            path[starts[text_idx] : position] = self.paths[parent][
                starts[text_idx] : position
            ]
            path[position], prefix_end[text_idx], node[text_idx] = (
                edge,
                position + lattice.length[edge],
                lattice.onward[edge],
            )
        self._complete(path, prefix_end, node, rng_streams)

        positions = np.flatnonzero(path >= 0)
        edges = path[positions]
        bounds = np.searchsorted(positions, lattice.text_bounds)
        cum_log_probs = sizes_to_offsets(
            np.rint(lattice.log_prob / _LOG_UNIT).astype(np.int64).take(edges)
        )
        step = np.searchsorted(positions, prefix_end)
        window_size = 4
        while True:
            start_log_prob = (
                cum_log_probs[step] - cum_log_probs[bounds[:-1]]
            ) * _LOG_UNIT
            can_improve = start_log_prob + _MAX_GUMBEL > self.agenda["score"][:, -1]
            stop = np.where(
                can_improve, np.minimum(step + window_size, bounds[1:]), step
            )
            text_idx, steps = expand_ranges(step, stop)
            if not len(steps):
                break
            prefix_log_probs = (
                cum_log_probs[steps] - cum_log_probs[bounds[text_idx]]
            ) * _LOG_UNIT
            self._branch(
                text_idx,
                positions[steps],
                edges[steps],
                prefix_log_probs,
                best["score"],
                rng_streams,
            )
            step, window_size = stop, 2 * window_size
        self.paths.append(path)
        return (
            to_lists(lattice.piece.take(edges), bounds),
            np.diff(cum_log_probs[bounds]) * _LOG_UNIT,
            has_sample,
        )

    def _complete(
        self,
        path: np.ndarray,
        prefix_end: np.ndarray,
        node: np.ndarray,
        rng_streams: np.ndarray,
    ) -> None:
        """Complete `path` in place, sampling which child inherits the score. Vectorised over all lattice segments."""
        lattice = self.lattice
        text_idx, segment_idx = expand_ranges(
            *np.searchsorted(
                lattice.stretch_starts, [prefix_end, lattice.text_bounds[1:]]
            )
        )
        position = np.concatenate(
            [lattice.stretch_starts[segment_idx], prefix_end[node >= 0]]
        )
        edge = np.concatenate([lattice.stretch_nodes[segment_idx], node[node >= 0]])
        stream = np.concatenate([rng_streams[text_idx], rng_streams[node >= 0]])
        while len(edge):
            draws = _draw_random_bits(stream + position.view(np.uint64))
            pending = np.flatnonzero(draws >= lattice.draw_limit[edge])
            while len(pending):
                edge[pending] += 1
                pending = pending[draws[pending] >= lattice.draw_limit[edge[pending]]]
            path[position] = edge
            position = position + lattice.length[edge]
            edge = lattice.onward[edge]
            active = np.flatnonzero(edge >= 0)
            position = position[active]
            edge = edge[active]
            stream = stream[active]

    def _branch(
        self,
        text_idx: np.ndarray,
        position: np.ndarray,
        path_edges: np.ndarray,
        prefix_log_probs: np.ndarray,
        parent_scores: np.ndarray,
        rng_streams: np.ndarray,
    ) -> None:
        """Add the alternative edges at the given steps of the current path to the agenda."""
        lattice, (n_texts, agenda_size) = self.lattice, self.agenda.shape
        step, edge = expand_ranges(
            lattice.first_sibling[path_edges], lattice.end_of_siblings[path_edges]
        )
        is_alternative = edge != path_edges[step]
        step = step[is_alternative]
        edge = edge[is_alternative]
        text_idx = text_idx[step]
        position = position[step]
        noise = _sample_gumbel(
            splitmix64(rng_streams[text_idx] + position.view(np.uint64))
            + lattice.length[edge].view(np.uint64)
        )
        score = -np.logaddexp(
            -parent_scores[text_idx],
            -(prefix_log_probs[step] + lattice.log_prob[edge] + noise),
        )

        above_cutoff = score > self.agenda["score"][text_idx, -1]
        children = np.rec.fromarrays(
            [score, np.full(len(edge), len(self.paths)), position, edge],
            dtype=_PREFIX_DTYPE,
        )[above_cutoff]
        prefixes = np.concatenate([self.agenda.ravel(), children])
        prefix_text_idx = np.concatenate(
            [np.repeat(np.arange(n_texts), agenda_size), text_idx[above_cutoff]]
        )
        order = np.lexsort([-prefixes["score"], prefix_text_idx])
        self.agenda = prefixes[
            order[
                sizes_to_offsets(np.bincount(prefix_text_idx))[:-1, None]
                + np.arange(agenda_size)
            ]
        ]
