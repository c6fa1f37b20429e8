"""Search configuration and default presets."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmatch.functions.bm25 import Bm25

# Field weights. A weight of 0 adds no score, but a match in that field still makes an offer a hit.
DESCRIPTION_WEIGHTS = {"desc_product": 1.0}
COMPETITOR_WEIGHTS = {
    "desc_product": 0.0,
    "preco_medio": 0.7,
    "marca": 0.0,
    "cor": 1.0,
    "atributo_1": 0.7,
    "atributo_2": 0.5,
    "atributo_3": 0.3,
    "atributo_4": 0.5,
    "atributo_5": 0.7,
    "atributo_6": 0.7,
}
SAME_PRODUCT_WEIGHTS = {
    "desc_product": 0.5,
    "preco_medio": 1.0,
    "marca": 1.0,
    "cor": 1.0,
    "atributo_1": 0.5,
    "atributo_2": 0.5,
    "atributo_3": 0.5,
    "atributo_4": 0.5,
    "atributo_5": 0.5,
    "atributo_6": 0.5,
}
WEIGHT_PROFILES = {
    "competitor": COMPETITOR_WEIGHTS,
    "same_product": SAME_PRODUCT_WEIGHTS,
}

# Matched fields are tracked in a bitmask stored as a single long.
MAX_FIELDS = 63


class CategoryFilter(StrEnum):
    """How candidate offers are filtered by category. Queries without a category are never filtered."""

    NONE = "none"
    TOKEN = "token"  # The categories share a token, even a stop word like "de".
    FREE_TEXT = "free-text"  # Same as TOKEN, for when cardinality is too high to enumerate category pairs.
    EXACT = "exact"


@dataclass(frozen=True)
class SearchSpec:
    """Configuration for a search.

    ``k``           hits per query, as an integer or the name of a query column containing it
    ``min_fields``  minimum number of weighted fields a hit must match
    ``recall``      1 is exact. Below 1, this top fraction of each query's hits is guaranteed to have the same
                    scores as the exact hits. The remaining hits are valid matches but may score lower
    ``prune``       forces the pruned plan for an exact search on or off; does not affect the results
    ``by_class``    likewise for the plan that scores classes of identical attributes; see ``classes``
    ``banded``      a much cheaper approximate search on one text field, with no per-query guarantee; see ``bands``
    """

    weights: Mapping[str, float]
    k: int | str
    category_filter: CategoryFilter = CategoryFilter.NONE
    min_fields: int = 1
    scoring: Bm25 = Bm25()
    recall: float = 1.0
    prune: bool | None = None
    by_class: bool | None = None
    banded: bool = False

    def __post_init__(self) -> None:
        if not 0 < len(self.weights) <= MAX_FIELDS:
            raise ValueError(f"a search needs 1 to {MAX_FIELDS} weighted fields")
        if not all(
            math.isfinite(weight) and weight >= 0 for weight in self.weights.values()
        ):
            raise ValueError(
                f"weights must be finite and not negative: {dict(self.weights)}"
            )
        if isinstance(self.k, int) and self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.min_fields < 1:
            raise ValueError(f"min_fields must be at least 1, got {self.min_fields}")
        if not 0 < self.recall <= 1:
            raise ValueError(f"recall must be above 0 and at most 1, got {self.recall}")
        if self.banded and (
            len(self.weights),
            self.category_filter,
            self.min_fields,
        ) != (1, CategoryFilter.NONE, 1):
            raise ValueError("a banded search takes one field and no category filter")

    def hits_wanted(self) -> Column:
        return (F.col(self.k) if isinstance(self.k, str) else F.lit(self.k)).cast("int")


TEXT_SEARCH = SearchSpec(DESCRIPTION_WEIGHTS, k=100)
COMPETITOR_SEARCH = SearchSpec(
    COMPETITOR_WEIGHTS, k=20, category_filter=CategoryFilter.TOKEN
)
SAME_PRODUCT_SEARCH = SearchSpec(
    SAME_PRODUCT_WEIGHTS, k=20, category_filter=CategoryFilter.TOKEN
)

APPROXIMATE_TEXT_SEARCH = replace(TEXT_SEARCH, banded=True)

# Returns only competitor hits with a positive score. The zero-weight description and brand fields are excluded.
SCORING_COMPETITOR_SEARCH = replace(
    COMPETITOR_SEARCH,
    weights={name: weight for name, weight in COMPETITOR_WEIGHTS.items() if weight},
    by_class=True,
)
