"""Compress blocks of token ids by range coding with an adaptive mixture of three predictors.

Order 0 uses the frequency of each id in the block so far. Orders 1 and 2 each predict the id that has usually
followed the previous one or two ids, with a confidence counter. Mixture weights are learned per pair of confidences.
The decoder rebuilds the same model from the decoded ids, so no model is stored. The model is reset for every block.

A block is split into lanes that advance one id per step. Each lane has its own coder and all share one model, which
vectorizes an otherwise sequential algorithm. Integer-only arithmetic makes decoding platform-independent.

Layout (all fields little-endian, 32 bits): ``MAGIC``, vocabulary size, id count, lane count, CRC-32 of the ids,
word count per lane, the encoded words in lane order, and a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAGIC = b"CTB1"
_HEADER_FORMAT = "<4s4I"
_LANE_IDS, _MAX_LANES = 384, 8192
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 10
_CONTEXT_BITS = 18
_CONFIDENCE_BITS = 3
MAX_VOCABULARY = 2 ** (_FREQUENCY_BITS - 1)
_MAX_CONFIDENCE = 2**_CONFIDENCE_BITS - 1
_TOTAL_BITS = np.uint64(_FREQUENCY_BITS + _WEIGHT_BITS)
_WORD_BITS = np.uint64(32)
_LEAST_RANGE = np.uint64(2**32)
_FULL_RANGE = np.uint64(2**64 - 1)
_EARLY_REFRESHES, _REFRESH_STEPS = (1, 4, 16), 128


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Encode ``ids`` as a compressed block. Each id must be in ``[0, vocabulary_size)``."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY or (
        len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size
    ):
        raise ValueError(
            f"Ids must lie within a vocabulary of at most {MAX_VOCABULARY}."
        )
    n_lanes = min(max(len(ids) // _LANE_IDS, 1), _MAX_LANES)
    n_steps = -(-len(ids) // n_lanes)
    ids_by_step = np.ascontiguousarray(
        np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T,
        np.int32,
    )

    model = _MixtureModel(vocabulary_size, n_lanes)
    low, width, carry = (
        np.zeros(n_lanes, np.uint64),
        np.full(n_lanes, _FULL_RANGE),
        np.zeros(n_lanes, bool),
    )
    words, word_counts = np.zeros((n_steps + 2, n_lanes), np.uint64), np.zeros(
        n_lanes, np.int64
    )

    def emit_words(lanes: np.ndarray) -> None:
        words[word_counts[lanes], lanes] = (low[lanes] >> _WORD_BITS) | (
            carry[lanes].astype(np.uint64) << _WORD_BITS
        )
        word_counts[lanes] += 1
        carry[lanes] = False
        low[lanes] <<= _WORD_BITS
        width[lanes] <<= _WORD_BITS

    for step_ids in ids_by_step:
        start, size = model.accept(step_ids)
        scale = width >> _TOTAL_BITS
        offset = scale * start
        low += offset
        carry |= low < offset
        width = scale * size
        emit_words(np.flatnonzero(width < _LEAST_RANGE))
    for _ in range(2):
        emit_words(np.arange(n_lanes))

    words = words[: word_counts.max()]
    for word_index in range(len(words) - 1, 0, -1):
        words[word_index - 1] += words[word_index] >> _WORD_BITS
    payload = words.astype("<u4").T[np.arange(len(words)) < word_counts[:, None]]
    header = struct.pack(
        _HEADER_FORMAT,
        MAGIC,
        vocabulary_size,
        len(ids),
        n_lanes,
        zlib.crc32(ids.astype("<u4")),
    )
    body = header + word_counts.astype("<u4").tobytes() + payload.tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode(block: bytes) -> np.ndarray:
    """Decode a block into little-endian uint32 ids, raising :class:`CorruptBlockError` if it is corrupt."""
    body = block[:-4]
    if not body.startswith(MAGIC) or struct.pack("<I", zlib.crc32(body)) != block[-4:]:
        raise CorruptBlockError("The block does not match its checksum.")
    _, vocabulary_size, n_ids, n_lanes, checksum = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    word_counts, words = np.split(
        np.frombuffer(body, "<u4", offset=struct.calcsize(_HEADER_FORMAT)), [n_lanes]
    )
    read_offsets = np.cumsum(word_counts, dtype=np.int64) - word_counts + 2

    model = _MixtureModel(vocabulary_size, n_lanes)
    code = (words[read_offsets - 2].astype(np.uint64) << _WORD_BITS) | words[
        read_offsets - 1
    ]
    width = np.full(n_lanes, _FULL_RANGE)
    ids_by_step = np.empty((-(-n_ids // n_lanes), n_lanes), "<u4")
    for step in range(len(ids_by_step)):
        scale = width >> _TOTAL_BITS
        ids_by_step[step] = step_ids = model.ids_at((code // scale).astype(np.int32))
        start, size = model.accept(step_ids)
        code -= scale * start
        width = scale * size
        refill_lanes = np.flatnonzero(width < _LEAST_RANGE)
        code[refill_lanes] = (code[refill_lanes] << _WORD_BITS) | words[
            read_offsets[refill_lanes]
        ]
        width[refill_lanes] <<= _WORD_BITS
        read_offsets[refill_lanes] += 1

    ids = ids_by_step.T.reshape(-1)[:n_ids]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum.")
    return ids


class _ContextPredictor:
    """Predicts the next id per context. A hit raises confidence; a miss at zero confidence replaces the prediction."""

    def __init__(self, n_contexts: int):
        self._table = np.zeros(n_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.guess, self.confidence = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        confidence = np.minimum(self.confidence + 2 * hit - 1, _MAX_CONFIDENCE)
        # A confidence of -1 also sets the entry to -1, and its sign bit selects the new prediction without branching.
        entries = (self._entries & ~_MAX_CONFIDENCE) | confidence
        self._table[self._contexts] = entries ^ (
            (confidence >> 31) & ~(ids << _CONFIDENCE_BITS)
        )


class _MixtureModel:
    """Models each lane's next-id distribution as intervals in ``[0, 2 ** _TOTAL_BITS)``, ordered by id.

    An id's interval size is its order-0 frequency times the order-0 weight, plus the probability mass of each
    higher order that predicted it.
    """

    def __init__(self, vocabulary_size: int, n_lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._first = _ContextPredictor(vocabulary_size)
        self._second = _ContextPredictor(2**_CONTEXT_BITS)
        # Hit counts (neither, order 1, order 2, both), indexed by both confidences and whether the predictions agree.
        self._outcomes = np.tile([8, 1, 1, 0], (2 ** (2 * _CONFIDENCE_BITS + 1), 1))
        self._unlearned, self._steps = [], 0
        self._last = np.zeros(n_lanes, np.int64)
        self._refresh()
        self._predict(self._last)

    def ids_at(self, code_values: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's scaled code value."""
        if self._id_by_point is None:
            vocabulary_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_by_point = np.repeat(vocabulary_ids, self._frequencies)
        pred1 = self._first.guess
        pred2 = self._second.guess
        pred2_is_lower = pred2 < pred1
        start1 = self._weight0 * self._starts.take(pred1) + self._mass2 * pred2_is_lower
        start2 = (
            self._weight0 * self._starts.take(pred2) + self._mass1 * ~pred2_is_lower
        )
        mass_below1 = np.minimum(np.maximum(code_values, start1) - start1, self._mass1)
        mass_below2 = np.minimum(np.maximum(code_values, start2) - start2, self._mass2)
        return self._id_by_point.take(
            (code_values - mass_below1 - mass_below2) // self._weight0
        ).astype(np.int32)

    def accept(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current interval start and size for each lane's id, and update the model for the next step."""
        pred1 = self._first.guess
        pred2 = self._second.guess
        indices = ids.astype(np.int64)
        hit1 = (pred1 == ids).astype(np.int32)
        hit2 = (pred2 == ids).astype(np.int32)
        start = (
            self._weight0 * self._starts.take(indices)
            + self._mass1 * (pred1 < ids)
            + self._mass2 * (pred2 < ids)
        )
        size = (
            self._weight0 * self._frequencies.take(indices)
            + self._mass1 * hit1
            + self._mass2 * hit2
        )

        self._first.learn(ids, hit1)
        self._second.learn(ids, hit2)
        self._unlearned.append((indices, 4 * self._situation + 2 * hit2 + hit1))
        self._steps += 1
        if self._steps in _EARLY_REFRESHES or self._steps % _REFRESH_STEPS == 0:
            self._refresh()
        self._predict(indices)
        return start.astype(np.uint64), size.astype(np.uint64)

    def _predict(self, last_ids: np.ndarray) -> None:
        order1, order2 = self._first, self._second
        order1.look_up(last_ids)
        order2.look_up(
            (((self._last * 0x9E3779B1) >> 12) + last_ids) & (2**_CONTEXT_BITS - 1)
        )
        self._last = last_ids
        confidences = (order1.confidence << _CONFIDENCE_BITS) | order2.confidence
        self._situation = (confidences << 1) | (order1.guess == order2.guess)
        self._mass1, self._mass2 = self._masses.take(self._situation, axis=1)
        self._weight0 = 2**_WEIGHT_BITS - (
            (self._mass1 + self._mass2) >> _FREQUENCY_BITS
        )

    def _refresh(self) -> None:
        """Recompute the order-0 frequencies and mixture weights. This is too expensive to run at every step."""
        if self._unlearned:
            ids, outcomes = map(np.concatenate, zip(*self._unlearned))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._unlearned = []
        smoothed_counts = 16 * self._counts + 1
        self._frequencies = (
            1
            + smoothed_counts
            * (2**_FREQUENCY_BITS - len(smoothed_counts))
            // smoothed_counts.sum()
        ).astype(np.int32)
        self._starts = np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        self._id_by_point = None

        _, order1_only_hits, order2_only_hits, joint_hits = self._outcomes.T
        weights = (
            np.stack([order1_only_hits, order2_only_hits + joint_hits])
            * (2**_WEIGHT_BITS - 1)
            // self._outcomes.sum(axis=1)
        )
        self._masses = (weights << _FREQUENCY_BITS).astype(np.int32)
