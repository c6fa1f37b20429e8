"""Entity resolution of offers into products by the sorted neighborhood method (Hernández and Stolfo, 1995).

Seller data has missing, inconsistently spelled and incorrect fields, so no single key identifies a product.

1. Normalize each distinct offer into a *profile* of comparable values. Its width comes from a slot or the description.
2. Sort the profiles by several keys, each omitting some of the fields, and compare each profile with its next few
   neighbors. The cost per offer is constant, regardless of how many offers share its brand or category.
3. Reject pairs with a different brand, color or width. All other fields raise or lower the match score.
4. Link each profile only to its best match among the more complete profiles, so an offer with no color joins
   one variant of a model instead of merging two. Groups are the connected components.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.columns import NAME_FIELDS, PRODUCT_FIELDS, SLOTS
from shelfmatch.functions.prices import positive_price
from shelfmatch.functions.text import empty_to_null, null_to_empty
from shelfmatch.functions.tokens import has_token
from shelfmatch.operators.components import connected_components
from shelfmatch.operators.prepare import nullify_placeholders
from shelfmatch.operators.sequences import add_running_total
from shelfmatch.sources.scratch import materialize

# A mismatch in a DECISIVE field rules out a match. FALLIBLE fields may hold errors, so a mismatch is only penalized.
DECISIVE = ("marca", "cor", "width")
FALLIBLE = ("categoria", *SLOTS)

SORT_ORDERS = (
    ("marca", "categoria", "cor", "width"),
    ("categoria", "width", "cor", *SLOTS[:3]),
    ("marca", "categoria", "width", *SLOTS[:3]),
    ("marca", "cor", "width"),
)
NEIGHBORS = 6

# Each sort order is split into chunks of this many profiles, overlapping by ``NEIGHBORS``.
STRETCH = 4096

# One matching field scores 1. Words are scored by Jaccard similarity, and prices by their log ratio.
MIN_EVIDENCE = 4.5
CONFLICT = -2.0
UNCONFIRMED_VARIANT = -3.0
SHARED_WORDS = 4.0
PRICE_GAP = -3.0
WIDEST_PRICE_GAP = 0.7
UNKNOWN_PRICE_GAP = 0.2

# Weight of a decisive field in a profile's completeness, relative to other fields.
DECISIVE_WEIGHT = 4

# Patterns for a measurement in meters, the first number of one in centimeters, and the residue of a cleaned {"items": ...}.
_METERS = r"(?<!\d)(\d),(\d\d) ?M\b"
_WIDTH = r"\b0?(\d{2,3}) ?(?:CM\b|X ?\d)"
_WRAPPER = r"\AITEMS"
_WORD = r"[A-Z]{3,}+|\d{2,}+"

_WORD_LISTS = ("words", "color_words")


def _offer_digest() -> Column:
    """Hash the product fields into a deduplication key. Offers with no description tokens each get a unique key."""
    discriminator = F.when(~has_token("desc_product"), F.col("id_product"))
    return F.unhex(
        F.md5(F.to_json(F.struct(*PRODUCT_FIELDS, discriminator.alias("apart"))))
    ).alias("digest")


def _distinct_words(*texts: Column | str) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.concat_ws(" ", *texts), F.lit(_WORD), 0)
    )


def _build_profiles(distinct_offers: DataFrame) -> DataFrame:
    def to_centimeters(text: Column) -> Column:
        return F.regexp_replace(text, _METERS, "$1$2CM")

    def normalize(value: Column) -> Column:
        return F.when(
            ~to_centimeters(value).rlike(_WIDTH),
            empty_to_null(F.regexp_replace(value, r"[\W_]", "")),
        )

    unwrapped = {name: F.regexp_replace(name, _WRAPPER, "") for name in NAME_FIELDS}
    measurement_text = to_centimeters(F.concat_ws(" | ", *SLOTS, "desc_product"))
    names = (*NAME_FIELDS, *SLOTS)
    features = (
        nullify_placeholders(distinct_offers)
        .withColumns(unwrapped)
        .select(
            "digest",
            "first_id",
            "copies",
            F.log(positive_price(F.col("preco_medio"))).alias("log_price"),
            _distinct_words("desc_product", "marca", "cor").alias("words"),
            _distinct_words("cor").alias("color_words"),
            empty_to_null(F.regexp_extract(measurement_text, _WIDTH, 1)).alias("width"),
            F.transform(F.array(*names), normalize).alias("plain"),
        )
    )
    profiles = features.withColumns(
        {name: F.col("plain")[i] for i, name in enumerate(names)}
    ).drop("plain")
    decisive_count, fallible_count = (
        F.size(F.array_compact(F.array(*cols))) for cols in (DECISIVE, FALLIBLE)
    )
    return profiles.withColumn(
        "completeness", DECISIVE_WEIGHT * decisive_count + fallible_count
    )


def _serialize_profile() -> Column:
    """Serialize a profile's values and words as a delimited string. They are non-empty and alphanumeric, so need no escaping."""
    words = (F.array_join(name, " ") for name in _WORD_LISTS)
    return F.concat_ws("|", *map(null_to_empty, (*DECISIVE, *FALLIBLE)), *words).alias(
        "packed"
    )


def _deserialize_profile(cells: Column) -> list[Column]:
    names = (*DECISIVE, *FALLIBLE)
    return [
        *(empty_to_null(cells[i]).alias(name) for i, name in enumerate(names)),
        *(
            F.array_remove(F.split(cells[i], " "), "").alias(name)
            for i, name in enumerate(_WORD_LISTS, len(names))
        ),
    ]


def _find_neighbor_pairs(profiles: DataFrame) -> DataFrame:
    """Return ``ours, theirs`` pairs of neighboring profiles, once per sort order. ``theirs`` is the more complete.

    Profiles are co-located with their neighbors in each sort order, so the pairs themselves are never shuffled.
    """
    sort_keys = F.array(
        *(F.concat_ws(" ", *map(null_to_empty, order)) for order in SORT_ORDERS)
    )
    exploded = profiles.select(
        "digest", "log_price", F.posexplode(sort_keys).alias("order", "key")
    )
    ranked = add_running_total(
        exploded, ["order"], ["key", "log_price", "digest"], F.lit(1), "rank"
    )
    serialized = profiles.select(
        "digest", "completeness", "log_price", _serialize_profile()
    )
    primary_chunk, overlap_chunk = (
        F.floor((F.col("rank") - offset) / STRETCH) for offset in (0, NEIGHBORS)
    )
    profile = F.struct(
        F.struct("completeness", "digest").alias("standing"),
        "log_price",
        *_deserialize_profile(F.col("cells"))
    )
    chunked = (
        ranked.select("order", "rank", "digest")
        .join(serialized.hint("merge"), "digest")
        .withColumn("stretch", F.explode(F.sequence(overlap_chunk, primary_chunk)))
        .repartition("order", "stretch")
        .withColumn("cells", F.split("packed", r"\|"))
        .select("order", "stretch", "rank", profile.alias("one"))
    )
    window = Window.partitionBy("order", "stretch").orderBy("rank")
    with_neighbors = chunked.withColumn(
        "ahead", F.array(*(F.lead("one", i + 1).over(window) for i in range(NEIGHBORS)))
    )
    pairs = with_neighbors.filter(F.col("stretch") == primary_chunk).select(
        "one", F.explode("ahead").alias("other")
    )
    left, right = F.col("one"), F.col("other")
    is_ordered = left["standing"] < right["standing"]
    pair_cols = F.when(is_ordered, left).otherwise(right).alias("ours"), F.when(
        is_ordered, right
    ).otherwise(left).alias("theirs")
    digests = {"a": F.col("ours.standing.digest"), "b": F.col("theirs.standing.digest")}
    return (
        pairs.filter(right.isNotNull() & ~_has_decisive_conflict(left, right))
        .select(*pair_cols)
        .withColumns(digests)
    )


def _has_decisive_conflict(left: Column, right: Column) -> Column:
    return F.coalesce(
        reduce(operator.or_, (left[name] != right[name] for name in DECISIVE)),
        F.lit(False),
    )


def _match_score(left: Column, right: Column) -> Column:
    """Score the evidence that two profiles are the same product. Null if a decisive field conflicts."""

    def score_field(name: str, mismatch_score: float | None) -> Column:
        return (
            F.when(left[name] == right[name], 1.0)
            .when(left[name] != right[name], mismatch_score)
            .otherwise(0.0)
        )

    def is_null_on_one_side(name: str) -> Column:
        return left[name].isNull() != right[name].isNull()

    def mentions_color(profile: Column, other: Column) -> Column:
        return F.size(F.array_except(other["color_words"], profile["words"])) == 0

    field_scores = [
        *(score_field(name, None) for name in DECISIVE),
        *(score_field(name, CONFLICT) for name in FALLIBLE),
    ]
    is_color_unconfirmed = is_null_on_one_side("cor") & ~(
        mentions_color(left, right) & mentions_color(right, left)
    )
    intersection_size, union_size = (
        F.size(set_op(left["words"], right["words"]))
        for set_op in (F.array_intersect, F.array_union)
    )
    price_gap = F.coalesce(
        F.abs(left["log_price"] - right["log_price"]), F.lit(UNKNOWN_PRICE_GAP)
    )
    return (
        reduce(operator.add, field_scores)
        + UNCONFIRMED_VARIANT
        * (is_color_unconfirmed.cast("int") + is_null_on_one_side("width").cast("int"))
        + SHARED_WORDS * intersection_size / F.greatest(union_size, F.lit(1))
        + PRICE_GAP * F.least(price_gap, F.lit(WIDEST_PRICE_GAP))
    )


def group_offers(offers: DataFrame) -> DataFrame:
    """Return ``id_product, group_id, group_offers`` for prepared attribute offers with distinct ids.

    A group's id is its smallest offer id. Exact duplicates share a group if their description has a token, and an
    unmatched offer forms its own group. The result does not depend on row order.
    """
    keyed = materialize(
        offers.select("id_product", *PRODUCT_FIELDS).withColumn(
            "digest", _offer_digest()
        ),
        "offers",
    )
    distinct_offers = keyed.groupBy("digest", *PRODUCT_FIELDS).agg(
        F.min("id_product").alias("first_id"), F.count("*").alias("copies")
    )
    profiles = materialize(_build_profiles(distinct_offers), "profiles")
    scored_pairs = _find_neighbor_pairs(profiles).select(
        "a", "b", _match_score(F.col("ours"), F.col("theirs")).alias("evidence")
    )
    best_matches = scored_pairs.groupBy("a").agg(
        F.max(F.struct("evidence", "b")).alias("best")
    )
    components = connected_components(
        best_matches.filter(F.col("best.evidence") >= MIN_EVIDENCE).select(
            "a", "best.b"
        )
    )
    linked = profiles.join(
        components.withColumnRenamed("node", "digest"), "digest", "left"
    )
    component = F.coalesce("component", "digest").alias("component")
    linked = materialize(
        linked.select("digest", "first_id", "copies", component), "linked"
    )
    groups = linked.groupBy("component").agg(
        F.min("first_id").alias("group_id"), F.sum("copies").alias("group_offers")
    )
    assignments = linked.join(materialize(groups, "groups"), "component")
    return keyed.join(assignments, "digest").select(
        "id_product", "group_id", "group_offers"
    )
