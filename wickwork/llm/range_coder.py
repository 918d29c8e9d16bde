"""Block compression of token ids using an adaptive context-mixing range coder.

Three models predict each id. Order 0 uses the id frequencies seen so far. Orders 1 and 2 each
predict the recent majority id following the previous one or two ids, with a confidence. The three
are mixed linearly, with weights learned for each combination of confidences, and the mixture drives
the arithmetic coding. The decoder applies the same model updates as it decodes, so no model is
stored. The model is reset for every block.

For vectorization, a block is split into *lanes* of consecutive ids processed in lockstep. Each lane
has its own coder, and all lanes share the model. The block layout (little-endian) is::

    "WKT1" | CRC-32 of the rest | number of ids | CRC-32 of the ids | size of the tables
    tables, deflated: the number of 32-bit digits per lane, then a bitmap of the ids in use
    the digits, concatenated in lane order
"""

import struct
import zlib

import numpy as np

from wickwork.llm.tokenizing import ID_TYPE

MAX_ID = (1 << 20) - 1

_MAGIC = b"WKT1"
_FRAME, _HEADER = "<4sI", "<III"
_FRAME_SIZE = struct.calcsize(_FRAME)
_HEADER_SIZE = struct.calcsize(_HEADER)
_IDS_PER_LANE = 384
_WEIGHT_BITS = 8
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_ORDER_2_BITS = 18
_RADIX = 1 << 32


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of token ids, each between 0 and `MAX_ID` inclusive."""
    if not len(ids) or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"a block needs at least one id, and all from 0 to {MAX_ID}")
    in_use = np.zeros(int(ids.max()) + 1, bool)
    in_use[ids] = True
    n_lanes, n_steps = _get_lane_shape(len(ids))
    symbols = np.zeros(n_lanes * n_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(in_use, dtype=np.int32) - 1)[ids]

    model = _MixtureModel(int(in_use.sum()), n_lanes)
    encoder = _RangeEncoder(n_lanes, n_steps)
    for step_symbols in np.ascontiguousarray(
        symbols.reshape(n_lanes, n_steps).T, np.int64
    ):
        model.predict()
        encoder.narrow(*model.observe(step_symbols), model.bits)
    lengths, digits = encoder.finish()

    tables = zlib.compress(
        lengths.astype("<u2").tobytes() + np.packbits(in_use).tobytes()
    )
    body = (
        struct.pack(_HEADER, len(ids), _checksum(ids), len(tables))
        + tables
        + digits.tobytes()
    )
    return struct.pack(_FRAME, _MAGIC, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block, verifying the checksums of both the stored bytes and the decoded ids."""
    body = memoryview(block)[_FRAME_SIZE:]
    if len(body) < _HEADER_SIZE or struct.unpack_from(_FRAME, block) != (
        _MAGIC,
        zlib.crc32(body),
    ):
        raise CorruptBlockError(
            "the bytes of a token block do not match their checksum"
        )
    n_ids, checksum, tables_size = struct.unpack_from(_HEADER, body)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    tables = zlib.decompress(body[_HEADER_SIZE:][:tables_size])
    lengths = np.frombuffer(tables, "<u2", n_lanes)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(tables, np.uint8, offset=2 * n_lanes))
    )
    digits = np.frombuffer(body, "<u4", offset=_HEADER_SIZE + tables_size)

    model = _MixtureModel(len(alphabet), n_lanes)
    decoder = _RangeDecoder(lengths, digits)
    symbols = np.empty((n_steps, n_lanes), np.int64)
    for step in range(n_steps):
        model.predict()
        symbols[step] = model.symbol_at(decoder.position(model.bits))
        decoder.narrow(*model.observe(symbols[step]))
    ids = alphabet.astype(ID_TYPE)[symbols].T.ravel()[:n_ids]
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the ids of a token block do not match their checksum")
    return ids


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = -(-n_ids // _IDS_PER_LANE)
    return n_lanes, -(-n_ids // n_lanes)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, ID_TYPE))


class _SuccessorPredictor:
    """Predicts each context's next symbol by running majority vote, with the margin as confidence."""

    def __init__(self, n_contexts: int) -> None:
        self._entries = np.zeros(n_contexts, np.int64)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        self._read = self._entries[contexts]
        self.guess = self._read >> _CONFIDENCE_BITS
        self.confidence = self._read & _MAX_CONFIDENCE

    def learn(self, symbols: np.ndarray, is_correct: np.ndarray) -> None:
        updated = (
            self._read
            + (is_correct & (self.confidence < _MAX_CONFIDENCE))
            - ~is_correct
        )
        should_replace = ~is_correct & (self.confidence <= 1)
        replacements = (symbols << _CONFIDENCE_BITS) + 1
        # When several lanes share a context, only the last lane's update is kept.
        self._entries[self._contexts] = updated + should_replace * (
            replacements - updated
        )


class _MixtureModel:
    """Partitions ``2 ** bits`` positions into symbol intervals, for each lane at each step.

    Uses only integer arithmetic so that the intervals are identical on every machine.
    """

    def __init__(self, n_symbols: int, n_lanes: int) -> None:
        self._slot_bits = (n_symbols - 1).bit_length() + 4
        self.bits = self._slot_bits + _WEIGHT_BITS
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._counts = np.ones(n_symbols, np.int64)
        self._orders = _SuccessorPredictor(n_symbols), _SuccessorPredictor(
            1 << _ORDER_2_BITS
        )
        # Each order's contribution to the observed symbols, indexed by confidences and agreement.
        self._credit = np.full(
            (3, 2 << 2 * _CONFIDENCE_BITS), 1 << _WEIGHT_BITS, np.int64
        )
        self._n_steps = self._next_refresh = 0

    def predict(self) -> None:
        """Compute the mixture distribution for each lane's next symbol."""
        if self._n_steps == self._next_refresh:
            self._refresh()
        order1, order2 = self._orders
        order1.predict(self._last)
        order2.predict(
            (self._before_last * 40_503 + self._last) & ((1 << _ORDER_2_BITS) - 1)
        )
        confidences = (order1.confidence << _CONFIDENCE_BITS) + order2.confidence
        self._case = 2 * confidences + (order1.guess == order2.guess)
        self._scale, *self._spikes = (weights[self._case] for weights in self._weights)

    def symbol_at(self, position: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's position."""
        order1, order2 = self._orders
        # Subtract both predictions' extra probability mass to index the scaled order-0 table.
        order1_is_lower = order1.guess <= order2.guess
        offsets = self._spikes[1] * ~order1_is_lower, self._spikes[0] * order1_is_lower
        order0_position = position
        for predictor, mass, offset in zip(
            self._orders, self._spikes, offsets, strict=True
        ):
            distance = position - self._scale * self._starts[predictor.guess] - offset
            order0_position = order0_position - np.minimum(
                np.maximum(distance, 0), mass
            )
        return self._symbol_of_slot[order0_position // self._scale]

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return the start and size of each symbol's pre-update interval."""
        start = self._scale * self._starts[symbols]
        contributions = [self._scale * self._slots[symbols]]
        for predictor, mass in zip(self._orders, self._spikes, strict=True):
            is_correct = predictor.guess == symbols
            start += mass * (predictor.guess < symbols)
            contributions.append(mass * is_correct)
            predictor.learn(symbols, is_correct)
        size = contributions[0] + contributions[1] + contributions[2]

        self._n_steps += 1
        if self._next_refresh - self._n_steps < 4:
            for credit, contribution in zip(self._credit, contributions, strict=True):
                np.add.at(credit, self._case, (contribution << _WEIGHT_BITS) // size)
        np.add.at(self._counts, symbols, 1)
        self._before_last, self._last = self._last, symbols
        return start.view(np.uint64), size.view(np.uint64)

    def _refresh(self) -> None:
        """Rebuild the frequency table and mixing weights, at intervals that grow to 32 steps."""
        self._next_refresh += min(1 + self._n_steps // 2, 32)
        free_slots = (1 << self._slot_bits) - len(self._counts)
        self._slots = 1 + np.diff(
            np.cumsum(self._counts) * free_slots // self._counts.sum(), prepend=0
        )
        self._starts = np.cumsum(self._slots) - self._slots
        self._symbol_of_slot = np.repeat(
            np.arange(len(self._slots), dtype=np.int32), self._slots
        )
        weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(axis=0) + 1
        )
        self._weights = (1 << _WEIGHT_BITS) - weights.sum(axis=0), *(
            weights << self._slot_bits
        )
        self._credit -= self._credit >> 2


class _RangeEncoder:
    """One 64-bit range encoder per lane. Carries are stored in the digits and propagated at the end."""

    def __init__(self, n_lanes: int, n_steps: int) -> None:
        self._low = np.zeros(n_lanes, np.uint64)
        self._width = ~self._low
        self._carry = np.zeros(n_lanes, bool)
        self._digits = np.zeros((n_steps + 1, n_lanes), np.uint64)
        self._lengths = np.zeros(n_lanes, np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray, bits: int) -> None:
        unit = self._width >> bits
        self._raise_low(unit * start)
        self._width = unit * size
        self._emit(np.flatnonzero(self._width < _RADIX))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the digit count per lane and the concatenated digits."""
        self._raise_low(np.uint64(_RADIX - 1))
        self._emit(np.arange(len(self._low)))
        digits = self._digits[: self._lengths.max()]
        for i in range(len(digits) - 1, 0, -1):
            digits[i - 1] += digits[i] >> 32
        in_lane = np.arange(len(digits)) < self._lengths[:, None]
        return self._lengths, digits.astype("<u4").T[in_lane]

    def _raise_low(self, amount: np.ndarray) -> None:
        self._low += amount
        self._carry |= self._low < amount

    def _emit(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        offsets = self._lengths[lanes]
        self._digits[offsets, lanes] = (low >> 32) + self._carry[lanes] * np.uint64(
            _RADIX
        )
        self._lengths[lanes] = offsets + 1
        self._carry[lanes] = False
        self._low[lanes] = low << 32
        self._width[lanes] <<= 32


class _RangeDecoder:
    """Decodes `_RangeEncoder` output, tracking each lane's code value relative to its lower bound."""

    def __init__(self, lengths: np.ndarray, digits: np.ndarray) -> None:
        # Each lane reads one digit ahead, so pad it with a trailing zero.
        ends = np.cumsum(lengths, dtype=np.int64)
        self._digits = np.insert(digits, ends, 0).astype(np.uint64)
        starts = ends - lengths + np.arange(len(lengths))
        self._value = (self._digits[starts] << 32) + self._digits[starts + 1]
        self._next = starts + 2
        self._width = ~np.zeros(len(lengths), np.uint64)

    def position(self, bits: int) -> np.ndarray:
        self._unit = self._width >> bits
        return (self._value // self._unit).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._value -= self._unit * start
        self._width = self._unit * size
        lanes = np.flatnonzero(self._width < _RADIX)
        offsets = self._next[lanes]
        self._value[lanes] = (self._value[lanes] << 32) + self._digits[offsets]
        self._next[lanes] = offsets + 1
        self._width[lanes] <<= 32
