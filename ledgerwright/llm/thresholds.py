"""Jaccard threshold checks using integer arithmetic to avoid rounding errors at the boundary."""

from __future__ import annotations

from fractions import Fraction


class JaccardThreshold:
    """A Jaccard similarity threshold stored as an integer ratio.

    Methods accept integers, NumPy arrays and Spark columns unless noted otherwise.
    """

    def __init__(self, threshold: float):
        ratio = Fraction(threshold).limit_denominator(10_000)
        if not 0 < ratio <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._shared, self._of = ratio.as_integer_ratio()

    def is_reached(self, overlap, size, other_size):
        """Return whether sets of these sizes sharing ``overlap`` elements meet the threshold."""
        return overlap * (self._of + self._shared) >= (size + other_size) * self._shared

    def could_cover(self, max_overlap, size):
        """Return whether ``max_overlap`` shared elements could match a set of this size."""
        return max_overlap * self._of >= size * self._shared

    def least_overlap(self, size):
        """Return the minimum overlap with any matching set, which is also that set's minimum size.

        Does not support Spark columns.
        """
        return -(-size * self._shared // self._of)

    def largest_partner(self, overlap, size):
        """Return the maximum size of a set that matches one of ``size`` with the given overlap.

        Does not support Spark columns.
        """
        return overlap * (self._of + self._shared) // self._shared - size

    def prefix_length(self, size):
        """Return the prefix length for prefix filtering.

        Under any fixed ordering, the prefixes of matching sets share at least one element.
        """
        return size - self.least_overlap(size) + 1
