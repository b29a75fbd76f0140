"""NumPy kernels for finding duplicate windows in a byte string."""

import numpy as np

_DIGIT_BYTES = 8
# Number of windows hashed at a time, chosen so that the arrays fit in the CPU cache.
_SLICE_SIZE = 1 << 15
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFF)


def sort_suffixes(
    data: bytes, positions: np.ndarray, leading_digit: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `positions` by `leading_digit` and then by their first `depth` bytes.

    This is a stable most-significant-digit (MSD) radix sort with eight-byte digits. Each pass reads
    only the suffixes that are still tied, and reorders only the groups that its digit splits.
    Returns the sort indices and a mask, in sorted order, marking the start of each group of equal
    suffixes.
    """
    digits = np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,))
    order = np.argsort(leading_digit, kind="stable")
    is_group_start = changes(leading_digit[order])
    tied = np.arange(len(order))
    for offset in range(0, depth, _DIGIT_BYTES):
        is_first = is_group_start[tied]
        is_tied = ~(is_first & np.roll(is_first, -1))
        tied, is_first = tied[is_tied], is_first[is_tied]
        excess_bits = np.uint64(8 * max(offset + _DIGIT_BYTES - depth, 0))
        digit = digits[offset:][positions[order[tied]]] >> excess_bits
        splits = changes(digit) & ~is_first
        if splits.any():
            group_ids = np.cumsum(is_first)
            is_split = np.zeros(group_ids[-1] + 1, bool)
            is_split[group_ids[splits]] = True
            to_sort = np.flatnonzero(is_split[group_ids])
            sorted_indices = to_sort[np.lexsort((digit[to_sort], group_ids[to_sort]))]
            order[tied[to_sort]] = order[tied[sorted_indices]]
            is_group_start[tied[to_sort]] |= changes(digit[sorted_indices])
    return order, is_group_start


def find_anchored_runs(
    data: bytes, lengths: np.ndarray, width: int
) -> dict[str, np.ndarray]:
    """Group the `width`-byte windows of the concatenated texts in `data` into runs.

    A window's anchor is its minimizer: the minimum hash among its quarter-width substrings, taking
    the leftmost on ties. Equal windows therefore have the same anchor at the same offset. A run is
    a sequence of consecutive `windows`, beginning at `start`, that share one anchor position,
    `lead` bytes into the first window. Windows never cross text boundaries.
    """
    content = np.frombuffer(data, np.uint8)
    runs_per_slice = [np.empty((4, 0), np.int64)] + [
        _find_runs_in_slice(
            content[offset : offset + _SLICE_SIZE + width - 1], width, offset
        )
        for offset in range(0, len(content) - width + 1, _SLICE_SIZE)
    ]
    anchor, anchor_position, start, stop = np.concatenate(runs_per_slice, axis=1)
    text_ends = np.cumsum(lengths)
    text_index = np.searchsorted(text_ends, anchor_position, side="right")
    start = np.maximum(start, (text_ends - lengths)[text_index])
    stop = np.minimum(stop, text_ends[text_index] - width + 1)
    is_nonempty = start < stop
    return {
        "anchor": anchor[is_nonempty],
        "start": start[is_nonempty].astype(np.int32),
        "windows": (stop - start)[is_nonempty].astype(np.int32),
        "lead": (anchor_position - start)[is_nonempty].astype(np.int32),
    }


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first entry is always True."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's group index and offset within its group, given consecutive group `sizes`."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def _find_runs_in_slice(content: np.ndarray, width: int, offset: int) -> np.ndarray:
    anchor_bytes = max(width // 4, 1)
    hashes = _mix_bits(
        _rolling_reduce(content.astype(np.uint64), anchor_bytes, _hash_pair)
    )
    sort_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    min_keys = _rolling_reduce(sort_keys, width - anchor_bytes + 1, np.minimum)
    start = np.flatnonzero(changes(min_keys))
    stop = np.append(start[1:], len(min_keys))
    anchor_position = (min_keys[start] & _POSITION_MASK).view(np.int64)
    anchor = hashes[anchor_position].view(np.int64)
    return np.stack([anchor, anchor_position + offset, start + offset, stop + offset])


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered span at each step."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = _mix_bits(left)
    mixed += right
    return mixed


def _mix_bits(values: np.ndarray) -> np.ndarray:
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed
