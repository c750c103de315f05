"""Suffix array and longest common prefix (LCP) construction for a single shard.

Suffixes are ordered by induced sorting (SA-IS; Nong, Zhang and Chan, 2009). A suffix is *S-type* if
it sorts before the next suffix and *L-type* otherwise. An S-type suffix preceded by an L-type one
is *leftmost S-type* (LMS). Given the sorted LMS suffixes, a left-to-right scan places all L-type
suffixes and a right-to-left scan places all S-type suffixes. The same scans sort the LMS
substrings, whose ranks form a reduced text of at most half the length. The suffix array of the
reduced text gives the order of the LMS suffixes.

Each text must be an array of small integers terminated by a unique 0 sentinel.
"""

import numpy as np

from tablewash.llm.batches import is_run_start

_EMPTY = -1
_MAX_STEP_SIZE = 1 << 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    bucket_sizes = np.bincount(text)
    if bucket_sizes.max() == 1:
        sa = np.empty(len(text), np.intp)
        sa[np.cumsum(bucket_sizes)[text] - 1] = np.arange(len(text))
        return sa
    is_s_type = _classify_suffixes(text)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms = np.flatnonzero(is_lms)

    approx_sa = _induce_sort(text, bucket_sizes, is_s_type, lms)
    lms_order = (np.cumsum(is_lms) - 1)[approx_sa[is_lms[approx_sa]]]
    ranks = np.empty(len(lms), np.int32)
    ranks[lms_order] = np.cumsum(_starts_new_substring(text, lms, lms_order)) - 1
    return _induce_sort(text, bucket_sizes, is_s_type, lms[build_suffix_array(ranks)])


def compute_permuted_lcp(
    text: np.ndarray, sa: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's predecessor in the suffix array ``sa`` and their LCP length.

    Both arrays are indexed by text position. If the two suffixes are preceded by the same symbol,
    the LCP is one less than at the previous position. Only the remaining (irreducible) values are
    computed by direct comparison (Karkkainen, Manzini and Puglisi, 2009).
    """
    predecessors = np.empty_like(sa)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    match_ends = np.arange(len(text))
    pending = np.flatnonzero(prev_symbols != prev_symbols[predecessors])

    word_len = 8 // text.itemsize
    padded = np.concatenate([text, np.zeros(word_len, text.dtype)])
    words = np.ndarray(len(text), "<u8", padded, strides=(text.itemsize,))
    left, right = pending, predecessors[pending]
    while len(pending):
        diff_bits = words[left] ^ words[right]
        n_equal_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        match_ends[pending] += n_equal_bits // (8 * text.itemsize)
        matched = np.flatnonzero(diff_bits == 0)
        pending = pending[matched]
        left = left[matched] + word_len
        right = right[matched] + word_len
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. Suffixes starting in the same symbol run share a type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = text[run_ends] < text[run_ends + 1]
    return np.append(is_s_run.repeat(np.diff(run_ends, prepend=-1)), True)


def _starts_new_substring(
    text: np.ndarray, lms: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Flag each LMS substring that differs from its predecessor in ``lms_order``."""
    starts = lms[lms_order]
    lengths = np.diff(lms, append=len(text) - 1)[lms_order] + 1
    is_new = is_run_start(lengths)
    pending, offset = np.flatnonzero(~is_new), 0
    while len(pending):
        differs = text[starts[pending] + offset] != text[starts[pending - 1] + offset]
        is_new[pending[differs]] = True
        offset += 1
        pending = pending[~differs & (lengths[pending] > offset)]
    return is_new


def _induce_sort(
    text: np.ndarray, bucket_sizes: np.ndarray, is_s_type: np.ndarray, lms: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    bucket_ends = np.cumsum(bucket_sizes)
    s_counts = np.bincount(text[is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack([bucket_sizes - s_counts, s_counts]).ravel()
    is_s_slot = np.tile([False, True], len(bucket_sizes)).repeat(sub_bucket_sizes)

    # Position 0 has no preceding suffix, so it is a safe filler for slots the first scan skips.
    sa = np.where(is_s_slot, 0, _EMPTY)
    _append_to_buckets(sa[::-1], len(text) - bucket_ends, text, lms[::-1])
    _scan(sa, bucket_ends - bucket_sizes, text, np.append(False, ~is_s_type[:-1]))
    sa[1:][is_s_slot[1:]] = _EMPTY
    reversed_sa = sa[::-1].copy()
    _scan(reversed_sa, len(text) - bucket_ends, text, np.append(False, is_s_type[:-1]))
    return reversed_sa[::-1]


def _scan(
    sa: np.ndarray, cursors: np.ndarray, text: np.ndarray, induce_mask: np.ndarray
) -> None:
    """Scan ``sa`` once, appending suffix ``i - 1`` to its bucket wherever ``induce_mask[i]`` is set.

    All slots up to the next empty one are final, so they are processed as one batch.
    """
    pos, step_size = 0, 64
    while pos < len(sa):
        batch = sa[pos : pos + step_size]
        min_idx = batch.argmin()
        if batch[min_idx] == _EMPTY:
            batch = batch[:min_idx]
        _append_to_buckets(sa, cursors, text, batch.compress(induce_mask[batch]) - 1)
        pos += len(batch)
        step_size = min(2 * len(batch) + step_size // 2 + 64, _MAX_STEP_SIZE)


def _append_to_buckets(
    sa: np.ndarray, cursors: np.ndarray, text: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append each suffix to its first symbol's bucket in input order, advancing the cursors."""
    indices = np.arange(len(suffixes))
    sort_keys = (text[suffixes].astype(np.int64) << 32) | indices
    sort_keys.sort()
    symbols = sort_keys >> 32
    slots = (
        cursors[symbols]
        + indices
        - np.maximum.accumulate(indices * is_run_start(symbols))
    )
    sa[slots] = suffixes[sort_keys & 0xFFFFFFFF]
    np.add.at(cursors, symbols, 1)
