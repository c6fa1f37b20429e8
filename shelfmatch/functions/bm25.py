"""BM25 (Robertson and Zaragoza, 2009) in fixed-point arithmetic.

Ties are common in product data, and a floating-point sum depends on Spark's aggregation order, which
would make the top-k cutoff nondeterministic. Each term's contribution is therefore rounded to
integer *points* first, and all summing and ranking is done on points.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmatch.functions.tokens import stored_length

# Term scores are rounded before weighting, and weights are expressed in tenths, so that
# 0.7x + 0.3x, 2 * 0.5x and 1.0x yield the same number of points.
TERM_SCALE = 1e11
WEIGHT_SCALE = 10.0
POINTS_PER_SCORE = TERM_SCALE * WEIGHT_SCALE

# Totals are rounded to a multiple of this step (a score of 1e-9), so that different terms whose
# logarithms sum to the same value also tie.
TOTAL_ROUNDING_STEP = 1000


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: ``k1`` controls term frequency saturation and ``b`` controls length normalization."""

    k1: float = 1.2
    b: float = 0.75
    exact_lengths: bool = False

    def __post_init__(self) -> None:
        if not (self.k1 >= 0 and 0 <= self.b <= 1):
            raise ValueError(
                f"BM25 needs k1 >= 0 and b from 0 to 1, got k1={self.k1}, b={self.b}"
            )

    def impact(self, tf: Column, token_count: Column, avgdl: Column) -> Column:
        """Compute the term frequency component of the score; 1 for one occurrence in an average-length field."""
        length = token_count if self.exact_lengths else stored_length(token_count)
        return (
            (self.k1 + 1) * tf / (tf + self.k1 * (1 - self.b + self.b * length / avgdl))
        )


def idf(doc_freq: Column, n_docs: Column) -> Column:
    """Compute the inverse document frequency of a term in ``doc_freq`` of ``n_docs`` documents. Always positive."""
    return F.log1p((n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def to_points(term_score: Column, boost: Column) -> Column:
    """Convert a term score to weighted points. ``boost`` is the field weight times the query term frequency."""
    return F.rint(F.rint(term_score * TERM_SCALE) * (boost * WEIGHT_SCALE)).cast("long")


def rounding_margin(boost: Column) -> Column:
    """Return a strict upper bound on how far ``to_points`` can exceed the unrounded product."""
    return boost * WEIGHT_SCALE + 1


def round_total(points: Column) -> Column:
    shifted = points + TOTAL_ROUNDING_STEP // 2
    return shifted - shifted % TOTAL_ROUNDING_STEP


def total_points(term_score: Column, boost: Column) -> Column:
    """Sum a query-document pair's term points for ranking, rounded to the nearest ``TOTAL_ROUNDING_STEP``."""
    return round_total(F.sum(to_points(term_score, boost)))


def to_score(points: Column) -> Column:
    return points / POINTS_PER_SCORE
