"""Online detection of periodic runs in a word sequence.

Uses the catchers from Kosolobov's "Online square detection" (2014). Every completed block of 2^k
words, aligned to its own size, gets a catcher. It triggers when the block recurs as the suffix of
the text, within a distance range set by the block size. That distance is a candidate period, and
the suffix is compared with the words one period earlier. Once a full period matches, the suffix is
a square. Each further matching word ends a new square, and these squares form a single run.

A catcher stores the runs that were active at the end of its block. If the suffix is in a run of the
same words, the comparison skips to the start of the shorter run instead of rescanning it.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable
from typing import NamedTuple


class Run(NamedTuple):
    """A maximal span of words whose smallest period is `period`."""

    start: int
    length: int
    period: int


class PeriodicRunDetector:
    """Detects runs of at least `min_words` words and `min_repeats` periods in one text.

    Words are passed as integer ids. A catcher does no work until its block's last word recurs,
    and only a logarithmic number of catchers and runs are active at any time.
    """

    def __init__(self, min_words: int, min_repeats: int):
        if min_repeats < 2:
            raise ValueError("a run repeats its period at least twice")
        self._min_words = min_words
        self._min_repeats = min_repeats
        self._reaches = [self._longest_period(1 << level) for level in range(48)]
        self._least_block = 1 << bisect_left(self._reaches, 1)
        self._reset()

    def extend(self, words: Iterable[int]) -> list[Run]:
        """Append `words` in order and return the runs they terminate."""
        text = self._text
        catchers_by_word = self._waiting
        pending = self._due
        active_runs = self._growing
        max_periods = self._reaches
        min_block_size = self._least_block
        completed_runs = []
        for length, word in enumerate(words, len(text) + 1):
            if active_runs:
                mismatched_periods = [
                    period for period in active_runs if text[-period] != word
                ]
                if mismatched_periods:
                    completed_runs += self._close(mismatched_periods)
            text.append(word)
            if word in catchers_by_word:
                catchers = [
                    catcher
                    for catcher in catchers_by_word.pop(word)
                    if catcher[1] >= length
                ]
                if catchers:
                    catchers_by_word[word] = catchers
                    for block_end, _, block_runs in reversed(catchers):
                        self._catch(length - block_end, block_runs)
            if length in pending:
                for start, period in pending.pop(length):
                    if _agreeing(text, period, period) == period:
                        self._report_square(start, period)
            if not length % min_block_size:
                # A single entry represents the catchers of all blocks that end here.
                level = (length & -length).bit_length() - 1
                catcher = length, length + max_periods[level], active_runs.copy()
                catchers_by_word.setdefault(word, []).append(catcher)
        return completed_runs

    def finish(self) -> list[Run]:
        """Return the runs that reach the end of the text and reset state for the next text."""
        completed_runs = self._close(list(self._growing))
        self._reset()
        return completed_runs

    def _reset(self) -> None:
        self._text = array("I")
        # Catchers keyed by their block's last word. Each holds the block's end, the text length
        # after which it expires, and the runs that were active at the block's end.
        self._waiting: dict[int, list[tuple[int, int, dict[int, int]]]] = {}
        # Pending (start, period) checks, keyed by the text length that would complete the square.
        self._due: dict[int, list[tuple[int, int]]] = {}
        # Start of each active run (one that includes the last word), keyed by period.
        self._growing: dict[int, int] = {}

    def _longest_period(self, block: int) -> int:
        """Return the longest period that blocks of twice this size could miss, or 0 if none.

        Every word of a run recurs, except those in its last period. A span of 4 * block - 1 such
        words contains an aligned block of twice the size, regardless of its offset.
        """
        period = (4 * block - 2) // (self._min_repeats - 1)
        return period if self._min_words - period <= 4 * block - 2 else 0

    def _catch(self, period: int, block_runs: dict[int, int]) -> None:
        """Match the suffix backwards against the text that ended `period` words earlier."""
        length = len(self._text)
        block = 1 << bisect_left(self._reaches, period)
        if self._is_known(length - period - block, period):
            return
        known_matches = (
            self._settled_by_runs(period, block_runs, 2 * block) if block_runs else 0
        )
        match_length = _agreeing(self._text, period, 2 * block, known_matches)
        # If two blocks match, the earlier block's catcher has already handled this candidate.
        if block <= match_length < 2 * block:
            start = length - period - match_length
            if match_length >= period:
                self._report_square(start, period)
            else:
                self._due.setdefault(start + 2 * period, []).append((start, period))

    def _settled_by_runs(
        self, period: int, block_runs: dict[int, int], limit: int
    ) -> int:
        """Count the trailing words guaranteed to match the words one period earlier.

        Two runs with the same period and identical final periods match over the shorter run.
        """
        length, known_matches = len(self._text), 0
        for run_period in sorted(block_runs.keys() & self._growing.keys()):
            known_matches = _agreeing(
                self._text, period, min(run_period, limit), known_matches
            )
            if known_matches < run_period:
                break
            known_matches = max(
                known_matches,
                length
                - max(self._growing[run_period], block_runs[run_period] + period),
            )
        return known_matches

    def _report_square(self, start: int, period: int) -> None:
        if not self._is_known(start, period):
            self._growing[period] = start

    def _is_known(self, start: int, period: int) -> bool:
        """Return whether a square beginning at `start` would merge into an active run."""
        return any(
            run_start <= start and not period % run_period
            for run_period, run_start in self._growing.items()
        )

    def _close(self, periods: list[int]) -> list[Run]:
        starts = [(self._growing.pop(period), period) for period in periods]
        runs = (Run(start, len(self._text) - start, period) for start, period in starts)
        min_words = self._min_words
        min_repeats = self._min_repeats
        return [
            run
            for run in runs
            if run.length >= max(min_words, min_repeats * run.period)
        ]


def _agreeing(text: array, period: int, limit: int, settled: int = 0) -> int:
    """Count the trailing words that match the words one period earlier.

    The last `settled` words are already known to match. Comparison stops at `limit` matches.
    """
    end = len(text) - settled
    lower_bound = max(len(text) - limit, period)
    step = 1
    while end > lower_bound:
        start = max(end - step, lower_bound)
        if text[start:end] == text[start - period : end - period]:
            end, step = start, 2 * step
        elif end - start == 1:
            break
        else:
            lower_bound, step = start + 1, (end - start) // 2
    return len(text) - end
