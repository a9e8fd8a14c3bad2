"""Sorted runs of byte strings: front coding for the shuffle, and an LCP-aware k-way merge.

The merge uses the longest common prefix (LCP) loser tree of Bingmann, Eberle and Sanders,
"Engineering Parallel String Sorting" (2017).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

_LENGTH_DTYPE = np.dtype("<u2")
_EXHAUSTED = -1, b""

MAX_STRING_BYTES = np.iinfo(_LENGTH_DTYPE).max


def common_prefix_lengths(strings: Sequence[bytes]) -> list[int]:
    """Return the length in bytes of each string's common prefix with the previous string."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    width = lengths.max() + 1
    rows = np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)
    mismatches = rows[1:] != rows[:-1]
    mismatches[np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])] = True
    return [0, *mismatches.argmax(axis=1).tolist()]


def front_encode(strings: Sequence[bytes]) -> bytes:
    """Front-code sorted strings into a compressed run, omitting each string's shared prefix."""
    lcps = common_prefix_lengths(strings)
    suffixes = [string[lcp:] for string, lcp in zip(strings, lcps)]
    lengths = np.array([lcps, list(map(len, suffixes))], _LENGTH_DTYPE)
    payload = b"".join([lengths.tobytes(), *suffixes])
    header = np.array([len(strings), len(payload)], "<u8").tobytes()
    return header + pa.compress(payload, "zstd", asbytes=True)


def read_run(run: bytes) -> Iterator[tuple[int, bytes]]:
    """Decode a run, yielding (LCP length with the previous string, string) pairs."""
    count, size = np.frombuffer(run, "<u8", 2).tolist()
    payload = pa.decompress(run[16:], size, "zstd", asbytes=True)
    lengths = np.frombuffer(payload, _LENGTH_DTYPE, 2 * count).reshape(2, count)
    string, offset = b"", lengths.nbytes
    for lcp, suffix_length in zip(*lengths.tolist()):
        string = string[:lcp] + payload[offset : offset + suffix_length]
        offset += suffix_length
        yield lcp, string


def merge(runs: Sequence[bytes]) -> Iterator[tuple[int, bytes]]:
    """Merge sorted runs, yielding (LCP length with the previous string, string) pairs in order.

    Each tree node stores the loser of its comparison and that loser's LCP with the winner. The
    losers on the path of the last emitted string therefore already have their LCP with it, and
    front coding supplies the same for its successor. The string with the longer LCP wins without
    a byte comparison. Bytes are compared only on ties, starting after the known common prefix.
    """
    num_leaves = len(runs)
    readers = [read_run(run) for run in runs]
    heads = [next(reader)[1] for reader in readers]
    losers = [None] * num_leaves
    lcps = [0] * num_leaves
    pending_leaves = iter(range(num_leaves))
    winner, winner_lcp = next(pending_leaves, None), 0
    while winner is not None:
        node = (winner + num_leaves) >> 1
        while node:
            opponent = losers[node]
            if opponent is None:
                # During initialization, an empty node stores the first run that reaches it.
                losers[node] = winner
                winner = next(pending_leaves)
                break
            lcp = lcps[node]
            if lcp > winner_lcp:
                losers[node], lcps[node], winner, winner_lcp = (
                    winner,
                    winner_lcp,
                    opponent,
                    lcp,
                )
            elif lcp == winner_lcp >= 0:
                winner_head = heads[winner]
                opponent_head = heads[opponent]
                try:
                    while winner_head[lcp] == opponent_head[lcp]:
                        lcp += 1
                    opponent_wins = opponent_head[lcp] < winner_head[lcp]
                except IndexError:
                    opponent_wins = len(opponent_head) < len(winner_head)
                lcps[node] = lcp
                if opponent_wins:
                    losers[node], winner = winner, opponent
            node >>= 1
        else:
            if winner_lcp < 0:
                return
            yield winner_lcp, heads[winner]
            winner_lcp, heads[winner] = next(readers[winner], _EXHAUSTED)
