"""Compression of token ids in independent blocks by adaptive range coding.

Each id is predicted from its context in three orders: the id that last followed the same
two ids, the id that last followed the same one id, and, where both miss, the size class
of the id with its adaptive frequencies. Two frequency tables, chosen by the previous id's
size class and by how recent predictions fared, are mixed with a weight that follows the
better one, and the mixture drives a range coder.

Blocks share no state, so many are coded side by side as numpy lanes: one step codes the
next id of every block.
"""

from __future__ import annotations

import numpy as np

BLOCK = 2048
CONTEXTS = 1 << 12
TOTAL_BITS = 15
RATE = 5
#: Symbols: 0 and 1 say that the order-2 or order-1 prediction holds; 2 to 4 name the size
#: class of another id, whose place in the class is then coded evenly.
CLASS_SIZE = np.array([1, 1, 512, 4096 - 512, 65536 - 4096], np.int64)
CLASS_FIRST = np.array([0, 0, 0, 512, 4096], np.int64)
SYMBOLS = len(CLASS_SIZE)
MAX_ID = (1 << 16) - 1
_SMALLEST = 48
_STATE, _TOP, _LOW_RANGE = (1 << 56) - 1, 1 << 48, 1 << 40
_INNER = range(1, SYMBOLS)
#: Per coded symbol, what the inner bounds of the cumulative frequencies move towards.
#: The four bounds of a table row are 16-bit numbers held together in one 64-bit word.
_TARGETS = np.array(
    [[i * _SMALLEST if i <= s else (1 << TOTAL_BITS) - (SYMBOLS - i) * _SMALLEST for i in _INNER] for s in range(SYMBOLS)],
    np.uint16,
).view(np.uint64)[:, 0]
_EVEN = np.array([(i << TOTAL_BITS) // SYMBOLS for i in _INNER], np.uint16).view(np.uint64)[0]


def _size_class(ids: np.ndarray) -> np.ndarray:
    return 2 + (ids >= 512) + (ids >= 4096)


def _bounds(rows: np.ndarray) -> np.ndarray:
    return rows.view(np.uint16).reshape(-1, SYMBOLS - 1).astype(np.int32)


class _Model:
    """Predictions and adaptive frequencies of ``lanes`` blocks."""

    def __init__(self, lanes: int):
        self.lane = np.arange(lanes)
        self.after_two = np.zeros(lanes * CONTEXTS, np.uint16)
        self.after_one = np.zeros(lanes * CONTEXTS, np.uint16)
        self.by_class = np.full(lanes * 8, _EVEN)
        self.by_history = np.full(lanes * 64, _EVEN)
        self.weight = np.full((lanes, 1), 8, np.int32)
        self.last = np.zeros(lanes, np.int64)
        self.previous = np.zeros(lanes, np.int64)
        self.last_class = np.full(lanes, 2, np.int64)
        self.history = np.zeros(lanes, np.int64)
        self.mixed = np.zeros((lanes, SYMBOLS + 1), np.int64)
        self.mixed[:, -1] = 1 << TOTAL_BITS

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Order-2 and order-1 prediction of each lane's next id, and the mixed
        cumulative frequencies of the symbols."""
        lane, last = self.lane, self.last
        self.two = lane * CONTEXTS + (((last * 40503 + self.previous * 30011) >> 4) & (CONTEXTS - 1))
        self.one = lane * CONTEXTS + (last & (CONTEXTS - 1))
        second, first = self.after_two[self.two], self.after_one[self.one]
        self.row_a = lane * 8 + self.last_class
        self.row_b = lane * 64 + self.history * 4 + (second == first) * 2 + (second > 0)
        self.a, self.b = _bounds(self.by_class[self.row_a]), _bounds(self.by_history[self.row_b])
        self.mixed[:, 1:-1] = self.b + (((self.a - self.b) * self.weight) >> 4)
        return second, first, self.mixed

    def limits(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cumulative frequency at which each lane's symbol starts, and its frequency."""
        at = self.lane * (SYMBOLS + 1) + symbols
        flat = self.mixed.reshape(-1)
        start = flat[at]
        return start, flat[at + 1] - start

    def update(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        target = _bounds(_TARGETS[symbols])
        to_a, to_b = target - self.a, target - self.b
        lead = np.abs(to_b) - np.abs(to_a)
        nearer = lead[:, 0] + lead[:, 1] + lead[:, 2] + lead[:, 3]
        self.weight[:, 0] = np.minimum(np.maximum(self.weight[:, 0] + np.sign(nearer), 1), 15)
        self.by_class[self.row_a] = (self.a + (to_a >> RATE)).astype(np.uint16).view(np.uint64)[:, 0]
        self.by_history[self.row_b] = (self.b + (to_b >> RATE)).astype(np.uint16).view(np.uint64)[:, 0]
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.previous, self.last = self.last, ids
        self.last_class = _size_class(ids)
        self.history = ((self.history << 2) & 15) | np.minimum(symbols, 2)


def _keep(lanes: int, model: _Model, arrays: list[np.ndarray]) -> list[np.ndarray]:
    """Drop the lanes from ``lanes`` on, whose blocks have ended."""
    for name in ("lane", "weight", "last", "previous", "last_class", "history", "mixed"):
        setattr(model, name, getattr(model, name)[:lanes])
    return [x[:lanes] for x in arrays]


def encode(ids: np.ndarray, block: int = BLOCK) -> list[bytes]:
    """Code ``ids`` (0 to 65,535) as consecutive blocks of ``block`` ids; the last may be
    shorter. No ids give no blocks."""
    if not len(ids):
        return []
    if int(ids.max()) > MAX_ID:
        raise ValueError(f"token ids above {MAX_ID} can't be stored")
    lanes = -(-len(ids) // block)
    steps = np.zeros((lanes, block), np.int64)
    steps.reshape(-1)[: len(ids)] = ids
    steps = np.ascontiguousarray(steps.T)
    short = len(ids) - (lanes - 1) * block
    model = _Model(lanes)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, _STATE, np.int64)
    out, size = np.zeros((lanes, 5 * block + 16), np.uint8), np.zeros(lanes, np.int64)
    last = None
    for t in range(min(block, len(ids))):
        if t == short and lanes > 1:
            last = int(low[-1])
            low, span = _keep(lanes - 1, model, [low, span])
        now = steps[t, : len(low)]
        second, first, _ = model.predict()
        symbols = np.where(now == second, 0, np.where(now == first, 1, _size_class(now)))
        unit = span >> TOTAL_BITS
        start, frequency = model.limits(symbols)
        part = unit * frequency // CLASS_SIZE[symbols]
        low = low + unit * start + part * np.where(symbols > 1, now - CLASS_FIRST[symbols], 0)
        span = part
        model.update(now, symbols)
        todo = np.arange(len(low))
        while True:
            x, r = low[todo], span[todo]
            same = (x ^ (x + r)) < _TOP
            tight = ~same & (r < _LOW_RANGE)
            r = np.where(tight, -x & (_LOW_RANGE - 1), r)
            shift = same | tight
            if not shift.any():
                break
            todo, x, r = todo[shift], x[shift], r[shift]
            out[todo, size[todo]] = x >> 48
            size[todo] += 1
            low[todo], span[todo] = (x << 8) & _STATE, r << 8
    ends = low.tolist() + ([last] if last is not None else [])
    return [out[i, : size[i]].tobytes() + ends[i].to_bytes(7, "big") for i in range(lanes)]


def decode(blocks: list[bytes], count: int, block: int = BLOCK) -> np.ndarray:
    """The ``count`` ids that ``encode`` coded as ``blocks``."""
    if not count:
        return np.empty(0, np.uint32)
    lanes = len(blocks)
    sizes = np.array([len(b) for b in blocks])
    data = np.zeros((lanes, int(sizes.max()) + 8), np.uint8)
    for i, b in enumerate(blocks):
        data[i, : len(b)] = np.frombuffer(b, np.uint8)
    code, at = np.zeros(lanes, np.int64), np.full(lanes, 7, np.int64)
    for k in range(7):
        code = (code << 8) | data[:, k]
    short = count - (lanes - 1) * block
    model = _Model(lanes)
    low, span = np.zeros(lanes, np.int64), np.full(lanes, _STATE, np.int64)
    steps = np.zeros((min(block, count), lanes), np.int64)
    for t in range(len(steps)):
        if t == short and lanes > 1:
            low, span, code = _keep(lanes - 1, model, [low, span, code])
        second, first, bounds = model.predict()
        unit = span >> TOTAL_BITS
        value = np.minimum((code - low) // unit, (1 << TOTAL_BITS) - 1)
        symbols = (bounds[:, 1:] <= value[:, None]).sum(axis=1)
        start, frequency = model.limits(symbols)
        part = unit * frequency // CLASS_SIZE[symbols]
        low = low + unit * start
        rest = np.where(symbols > 1, (code - low) // part, 0)
        now = np.where(symbols == 0, second, np.where(symbols == 1, first, CLASS_FIRST[symbols] + rest)).astype(np.int64)
        low, span = low + part * rest, part
        steps[t, : len(now)] = now
        model.update(now, symbols)
        todo = np.arange(len(low))
        while True:
            x, r = low[todo], span[todo]
            same = (x ^ (x + r)) < _TOP
            tight = ~same & (r < _LOW_RANGE)
            r = np.where(tight, -x & (_LOW_RANGE - 1), r)
            shift = same | tight
            if not shift.any():
                break
            todo, x, r = todo[shift], x[shift], r[shift]
            code[todo] = ((code[todo] << 8) & _STATE) | data[todo, at[todo]]
            at[todo] += 1
            low[todo], span[todo] = (x << 8) & _STATE, r << 8
    return steps.T.reshape(-1)[:count].astype(np.uint32) if lanes > 1 else steps[:, 0].astype(np.uint32)
