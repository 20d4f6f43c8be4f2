"""Count WordPiece tokens in linear time without materializing them.

Greedy longest-match tokenization backtracks: after each piece it restarts at the next character. This module stores
the vocabulary in a trie where each node has a failure link and a pop count. On a mismatch, the count gives the
number of completed pieces and the link gives the node to resume from, so no character is read twice. The automaton
follows Song et al., "Fast WordPiece Tokenization" (2021), with counts instead of lists of pieces.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from callcast.llm.arrays import map_slices, segment_sums
from callcast.llm.tables import select_text_columns

CONTINUATION_PREFIX = "##"
MAX_VOCABULARY_CHARACTERS = 2**22
_WORD_ROOT = 0
_CONTINUATION_ROOT = 1
_NOWHERE = -1
_UNKNOWN = -1

# Indexed by node: outgoing edges, failure link, and number of pieces popped when following that link.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Words are delimited by ASCII whitespace and have no length limit. Continuation pieces in ``vocabulary`` start
    with ``##``. A word that greedy matching cannot fully tokenize is unknown and counts as one token. Null and empty
    texts have no words. Null and duplicate ids are preserved. No shuffle is needed, and the broadcast automaton has
    at most ``MAX_VOCABULARY_CHARACTERS`` nodes.
    """
    automaton_bc = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count_batch(rows: pa.RecordBatch) -> dict:
        words = pc.ascii_split_whitespace(rows["text"])
        encoded = words.flatten().dictionary_encode()
        offsets = words.offsets.to_numpy()
        automaton = automaton_bc.value
        counts_by_word = np.array(
            [count_pieces(automaton, word) for word in encoded.dictionary.to_pylist()],
            np.int64,
        )
        piece_counts = counts_by_word[encoded.indices.to_numpy()]
        is_unknown = piece_counts == _UNKNOWN
        return {
            "doc_id": rows["doc_id"],
            "n_words": segment_sums((piece_counts != 0).astype(np.int64), offsets),
            "n_tokens": segment_sums(np.where(is_unknown, 1, piece_counts), offsets),
            "n_unknown": segment_sums(is_unknown.astype(np.int64), offsets),
        }

    # Use large slices, since each distinct word is processed only once per slice.
    return map_slices(
        select_text_columns(docs),
        count_batch,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
        2**23,
    )


def load_sentencepiece_vocabulary(model_file: str) -> list[str]:
    """Load a SentencePiece model as a WordPiece vocabulary. Any single-character piece may also start a word."""
    model = SentencePieceProcessor(model_file=model_file)
    regular_ids = (
        i
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    vocabulary = set()
    for piece in map(model.id_to_piece, regular_ids):
        stripped = piece.removeprefix("▁")
        if stripped and "▁" not in stripped:
            vocabulary.add(
                stripped if stripped != piece else CONTINUATION_PREFIX + stripped
            )
            vocabulary.add(stripped[0])
    return sorted(vocabulary)


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Build the vocabulary trie and compute its failure links and pop counts breadth-first."""
    pieces = [piece for piece in vocabulary if piece]
    if sum(map(len, pieces)) > MAX_VOCABULARY_CHARACTERS:
        raise ValueError(
            f"A vocabulary may have {MAX_VOCABULARY_CHARACTERS} characters at most."
        )
    edges, terminal_nodes = [{}, {}], set()
    for piece in pieces:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        node = _CONTINUATION_ROOT if is_continuation else _WORD_ROOT
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in edges[node]:
                edges[node][character] = len(edges)
                edges.append({})
            node = edges[node][character]
        terminal_nodes.add(node)

    failure_links = [_NOWHERE] * len(edges)
    pop_counts = [0] * len(edges)
    queue = deque([_WORD_ROOT, _CONTINUATION_ROOT])
    while queue:
        parent = queue.popleft()
        for character, node in edges[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure_links[node], pop_counts[node] = _CONTINUATION_ROOT, 1
                continue
            fallback = failure_links[parent]
            n_popped = pop_counts[parent]
            while fallback != _NOWHERE and character not in edges[fallback]:
                fallback, n_popped = (
                    failure_links[fallback],
                    n_popped + pop_counts[fallback],
                )
            if fallback != _NOWHERE:
                failure_links[node], pop_counts[node] = (
                    edges[fallback][character],
                    n_popped,
                )
    return edges, failure_links, pop_counts


def count_pieces(automaton: Automaton, word: str) -> int:
    """Return the number of pieces in the greedy tokenization of ``word``, or -1 if it cannot be tokenized."""
    edges, failure_links, pop_counts = automaton
    node, count = _WORD_ROOT, 0
    for character in word:
        while character not in edges[node]:
            node, count = failure_links[node], count + pop_counts[node]
            if node == _NOWHERE:
                return _UNKNOWN
        node = edges[node][character]
    while node > _CONTINUATION_ROOT:
        node, count = failure_links[node], count + pop_counts[node]
    return _UNKNOWN if node == _NOWHERE else count
