"""SetSketch registers of shingle sets, and what two rows of registers say about similarity.

Each element of a set draws one exponentially distributed value for every
register, and a register keeps the smallest value as an exponent of BASE, cut to
16 bits. Registers of a union are the larger registers of its parts, and two sets
share a register's value with a probability close to their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tremorlake.llm.words import mix

REGISTERS = 128
BASE = 1.001
#: Exponent given to a smallest value of 1; values from e^-45 to e^20 stay apart.
_MIDDLE = 20_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word runs of a size, and their offsets.

    A text with fewer words has one shingle, the whole of its words; a text
    without words has none.
    """
    counts = np.diff(offsets)
    rolled = np.full(len(hashes), size, np.uint64)
    for k in range(size):
        rolled[:len(hashes) - k] = mix(rolled[:len(hashes) - k] * np.uint64(31) + hashes[k:])
    sets, sizes = [], np.zeros(len(counts) + 1, np.int64)
    for i, n in enumerate(counts):
        if not n:
            continue
        start = offsets[i]
        if n < size:
            short = np.full(1, n, np.uint64)
            for h in hashes[start:start + n]:
                short = mix(short * np.uint64(31) + h)
            own = short
        else:
            own = np.sort(rolled[start:start + n - size + 1])
            if len(own) > 1:
                own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        sets.append(own)
        sizes[i + 1] = len(own)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


def registers(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of registers for each set; an empty set's are all 0.

    An element's values are drawn in rising order, each for another register, so
    an element stops as soon as its next value can't lower any register.
    """
    counts = np.diff(offsets)
    smallest = np.full((len(counts), REGISTERS), np.inf)
    flat = smallest.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    state, value = elements.copy(), np.zeros(len(elements))
    place, stride = (state >> np.uint64(3)) % np.uint64(REGISTERS), (state >> np.uint64(17)) | np.uint64(1)
    for drawn in range(REGISTERS):
        state = state + _STEP
        uniform = ((mix(state) >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53
        value = value - np.log(uniform) / (REGISTERS - drawn)
        np.minimum.at(flat, owner * REGISTERS + place.astype(np.int64), value)
        going = value < smallest.max(axis=1)[owner]
        if not going.any():
            break
        state, value, owner, stride = state[going], value[going], owner[going], stride[going]
        place = (place[going] + stride) % np.uint64(REGISTERS)
    with np.errstate(divide="ignore"):
        exponents = np.floor(-np.log(smallest) / np.log(BASE)) + _MIDDLE
    return np.where(np.isinf(smallest), 0, np.clip(exponents, 1, 65_535)).astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of pairs of sets with known sizes.

    The number of registers in which the first, the second or neither is larger
    has a trinomial distribution that depends on the similarity alone.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (n_a / np.maximum(n_a + n_b, 1))[:, None]
    grid = np.linspace(0, 1, 201)[None, :]
    share = lambda x: -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)
    only_a, only_b = share(u - (1 - u) * grid), share((1 - u) - u * grid)
    tiny = 1e-12
    likelihood = (larger * np.log(only_a + tiny) + smaller * np.log(only_b + tiny)
                  + equal * np.log(np.maximum(1 - only_a - only_b, 0) + tiny))
    return grid[0][likelihood.argmax(axis=1)]
