"""Front coding and longest common prefix (LCP) aware merging of sorted byte string runs within a task."""

from collections.abc import Iterable, Sequence
from itertools import pairwise

# Sentinel LCP for an exhausted run. It is lower than any real LCP, so the run loses every comparison.
_ENDED = -1


def common_prefix(left: bytes, right: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix. The first ``start`` bytes are assumed equal and skipped."""
    end, step = min(len(left), len(right)), 16
    while start < end:
        stop = min(end, start + step)
        if diff_bits := int.from_bytes(left[start:stop]) ^ int.from_bytes(
            right[start:stop]
        ):
            return stop - (diff_bits.bit_length() + 7) // 8
        start, step = stop, 8 * step
    return end


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with its predecessor (0 for the first), as used in front coding."""
    return [common_prefix(left, right) for left, right in pairwise([b"", *strings])]


def decode(lcps: Iterable[int], tails: Iterable[bytes]) -> list[bytes]:
    """Decode one or more front-coded runs into full strings."""
    string = b""
    return [string := string[:lcp] + tail for lcp, tail in zip(lcps, tails)]


def merge(
    strings: Sequence[bytes], lcps: Sequence[int], run_offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the sorted runs delimited by ``run_offsets``, given their :func:`common_prefix_lengths`.

    Returns the indices of all strings in sorted order and the LCP array for that order.

    Uses an LCP-aware loser tree (Bingmann, Eberle and Sanders 2017). Each node stores the losing run and its LCP
    with the winner. Along the path of the last emitted string, all stored LCPs are relative to that string, as is
    the LCP of its successor. The candidate with the longer LCP sorts first, so most comparisons read no bytes,
    and ties read only past the known common prefix.
    """
    n_runs = len(run_offsets) - 1
    heads = list(run_offsets[:-1])
    ends = run_offsets[1:]
    losers, loser_lcps = [None] * n_runs, [0] * n_runs

    def sift_up(run: int, lcp: int) -> tuple[int, int]:
        node = (n_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp != _ENDED:
                current = strings[heads[run]]
                other = strings[heads[other_run]]
                loser_lcps[node] = pair_lcp = common_prefix(current, other, lcp)
                if other[pair_lcp : pair_lcp + 1] < current[pair_lcp : pair_lcp + 1]:
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    order, merged_lcps, winner, lcp = [], [], 0, _ENDED
    # Each run stops at the first empty node on its path, so only the last call reaches the root.
    for run in range(n_runs):
        winner, lcp = sift_up(run, 0 if heads[run] < ends[run] else _ENDED)
    while lcp != _ENDED:
        order.append(heads[winner])
        merged_lcps.append(lcp)
        heads[winner] = head = heads[winner] + 1
        winner, lcp = sift_up(winner, lcps[head] if head < ends[winner] else _ENDED)
    return order, merged_lcps
