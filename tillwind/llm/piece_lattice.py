"""SentencePiece vocabulary and segmentation lattice."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from tillwind.llm.arrays import (
    from_bytes,
    sizes_to_offsets,
    expand_ranges,
    run_bounds,
    to_bytes,
)

# Probabilities are compared as fixed-point integers with this many bits.
DRAW_BITS = 52

# Spans at least twice this long with no natural split point, such as one repeated letter, are chunked to this size at
# character boundaries. No piece can cross a chunk boundary, but the work stays parallel and bounded.
SPAN_CHUNK_BYTES = 2048


@dataclass(frozen=True)
class Vocabulary:
    """Vocabulary pieces as bytes, with their log probabilities and a lookup trie.

    Texts aren't normalised, and out-of-vocabulary characters use byte fallback, so decoding is lossless.
    """

    surfaces: pa.LargeBinaryArray
    log_probs: np.ndarray
    is_character: np.ndarray
    byte_pieces: np.ndarray
    adds_space: bool
    # Trie transition i, encoded as state * 256 + byte, leads to state i + 1.
    steps: np.ndarray
    state_pieces: np.ndarray
    # For each byte pair, whether it can occur within a piece or a UTF-8 character.
    adjacent: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a model with byte fallback. BPE scores are ranks, so they are replaced by Zipf log probabilities."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in byte_pieces:
            raise ValueError(
                f"{model_file} has no byte fallback, so not every text could be encoded"
            )
        special_predicates = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_pieces = [
            piece
            for piece in ids
            if not any(predicate(piece) for predicate in special_predicates)
        ]
        scores = np.array([model.get_score(piece) for piece in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / (np.arange(len(normal_pieces)) + 10)
            scores[normal_pieces] = np.log(frequencies / frequencies.sum())

        surfaces = [b""] * len(ids)
        transitions = {}
        piece_by_state = {}
        is_character = np.zeros(len(ids), bool)
        adjacent = np.zeros((256, 256), bool)
        adjacent[:, 0x80:0xC0] = True
        for piece in normal_pieces:
            text = model.id_to_piece(piece).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
            surfaces[piece], is_character[piece], state = (
                text.encode(),
                len(text) == 1,
                0,
            )
            for byte in surfaces[piece]:
                state = transitions.setdefault(state * 256 + byte, len(transitions) + 1)
            piece_by_state[state] = piece
            for pair in zip(surfaces[piece], surfaces[piece][1:], strict=False):
                adjacent[pair] = True
        for byte, piece in enumerate(byte_pieces):
            surfaces[piece] = bytes([byte])
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            log_probs=scores,
            is_character=is_character,
            byte_pieces=byte_pieces,
            adds_space=model.normalize("a") != "a",
            steps=np.array(list(transitions)),
            state_pieces=np.array(
                [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)]
            ),
            adjacent=adjacent.ravel(),
        )

    def prepare(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes to segment and each text's offsets, adding a prefix space if the model uses one."""
        data, offsets = to_bytes(texts)
        needs_prefix = (np.diff(offsets) > 0) & self.adds_space
        return np.insert(
            data, offsets[:-1][needs_prefix], ord(" ")
        ), offsets + sizes_to_offsets(needs_prefix)

    def decode(self, ids: pa.ListArray) -> pa.LargeBinaryArray:
        """Decode each list of piece ids to bytes. Control pieces and nulls decode to empty bytes."""
        data, piece_offsets = to_bytes(self.surfaces.take(ids.flatten()))
        offsets = piece_offsets[
            sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        has_prefix = (np.diff(offsets) > 0) & self.adds_space
        has_prefix[has_prefix] = data[offsets[:-1][has_prefix]] == ord(" ")
        return from_bytes(
            np.delete(data, offsets[:-1][has_prefix]),
            offsets - sizes_to_offsets(has_prefix),
        )


class Lattice:
    """All segmentations of a batch of texts, with each edge's probability conditional on its source node.

    Texts are split into *spans* (`stretch_*` attributes) at positions that no piece can cross. Each distinct span has
    one node per byte. A node's edges are contiguous, longest piece first, and a node is identified by its first edge.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float):
        data, self.text_bounds = vocabulary.prepare(texts)
        boundaries = _span_bounds(vocabulary, data, self.text_bounds)
        spans = from_bytes(data, boundaries).dictionary_encode()
        span_bytes, span_offsets = to_bytes(spans.dictionary)
        remaining = np.repeat(span_offsets[1:], np.diff(span_offsets)) - np.arange(
            len(span_bytes)
        )

        source, piece = _find_pieces(vocabulary, span_bytes, remaining)
        order = np.argsort(remaining[source] << 32 | source, kind="stable")
        source = source[order]
        self.piece = piece[order].astype(np.int32)
        self.length = np.diff(to_bytes(vocabulary.surfaces)[1])[self.piece]
        # A single extra sink node represents the end of every span.
        target = np.where(
            self.length < remaining[source], source + self.length, len(span_bytes)
        )
        self.log_prob = _compute_edge_probabilities(
            alpha * vocabulary.log_probs[self.piece], source, target, remaining
        )

        node_bounds = run_bounds(source)
        first_edge = np.full(len(span_bytes) + 1, -1)
        first_edge[source[node_bounds[:-1]]] = node_bounds[:-1]
        self.first_sibling = first_edge[source]
        self.onward = first_edge[target]
        self.end_of_siblings = np.repeat(node_bounds[1:], np.diff(node_bounds))
        self.stretch_starts = boundaries[:-1]
        self.stretch_nodes = first_edge[span_offsets[:-1]][spans.indices.to_numpy()]

        # Integer sums are exact, so a text's lattice doesn't depend on the other texts in the batch.
        quantized_probs = (np.exp(self.log_prob) * 2**DRAW_BITS).astype(np.uint64)
        cumulative_probs = np.cumsum(quantized_probs)
        self.draw_limit = (
            cumulative_probs - (cumulative_probs - quantized_probs)[self.first_sibling]
        )
        self.draw_limit[node_bounds[1:] - 1] = 2**DRAW_BITS


def _span_bounds(
    vocabulary: Vocabulary, data: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    span_index, chunk_index = expand_ranges(
        np.ones(len(boundaries) - 1, np.int64), np.diff(boundaries) // SPAN_CHUNK_BYTES
    )
    chunk_starts = boundaries[span_index] + chunk_index * SPAN_CHUNK_BYTES
    for _ in range(3):
        chunk_starts -= data[chunk_starts] & 0xC0 == 0x80
    is_boundary[chunk_starts] = True
    return np.flatnonzero(is_boundary)


def _find_pieces(
    vocabulary: Vocabulary, span_bytes: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse the trie from all nodes at once and return each edge's source node and piece, longest pieces first."""
    transitions = pd.Index(vocabulary.steps)
    node = np.arange(len(span_bytes))
    state = np.zeros(len(span_bytes), np.int64)
    length = 0
    needs_fallback = np.ones(len(span_bytes), bool)
    nodes = []
    pieces = []
    while len(node):
        state = transitions.get_indexer(state * 256 + span_bytes[node + length]) + 1
        length += 1
        piece = vocabulary.state_pieces[state]
        nodes.append(node[piece >= 0])
        pieces.append(piece[piece >= 0])
        needs_fallback[nodes[-1][vocabulary.is_character[pieces[-1]]]] = False
        is_active = (state > 0) & (remaining[node] > length)
        node, state = node[is_active], state[is_active]
    return (
        np.concatenate([*reversed(nodes), np.flatnonzero(needs_fallback)]),
        np.concatenate(
            [*reversed(pieces), vocabulary.byte_pieces[span_bytes[needs_fallback]]]
        ),
    )


def _compute_edge_probabilities(
    scores: np.ndarray, source: np.ndarray, target: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Return each edge's log probability given its source node, using the backward algorithm.

    Edges must be sorted by their source node's distance from the end of its span.
    """
    log_beta = np.zeros(len(remaining) + 1)
    node_bounds = run_bounds(source)
    level_bounds = run_bounds(remaining[source[node_bounds[:-1]]]).tolist()
    for level_start, level_end in zip(level_bounds[:-1], level_bounds[1:], strict=True):
        starts = node_bounds[level_start:level_end]
        edges = slice(starts[0], node_bounds[level_end])
        log_beta[source[starts]] = np.logaddexp.reduceat(
            scores[edges] + log_beta[target[edges]], starts - starts[0]
        )
    return scores + log_beta[target] - log_beta[source]
