"""An exact search that scores distinct attribute combinations instead of individual offers.

Offers with the same category, color and slots form an equivalence *class*. When only these fields and the price are
weighted, all members of a class get the same score, except those that match the query's price. There are far fewer
classes than offers, and the gap widens as the dataset grows.

1. Search the classes, using each one's smallest member key as its key and the offer-level term statistics.
2. Treat the members of a class that match a query's price as a separate group and score its first member. If common
   prices would produce more such pairs than there are offers, search the groups' first members with ``shards`` instead.
3. Ties are broken by the lower key, so every hit is among the first k members of the top k classes or the top k
   price groups. Expand each of those only up to the capacity left by higher-scoring groups.
4. Zero-weight fields only matter to queries that still have too few hits, which fall back to an offer-level search.

Class tables stored with an index are maintained incrementally across merges and deletes: only classes that gained or
lost a member are re-aggregated, from the narrow members table.
"""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.columns import SLOTS
from shelfmatch.functions.prices import price_key
from shelfmatch.functions.text import null_to_empty
from shelfmatch.operators.index import (
    IndexChanges,
    IndexFields,
    SearchIndex,
    Supplement,
    term_hash,
)
from shelfmatch.operators.joins import fan_out_join, prefilter, split_by_prefilter
from shelfmatch.operators.ranking import top_k
from shelfmatch.operators.scoring import Lookups, best_pairs, field_bits, score_pairs
from shelfmatch.operators.shards import shard_search
from shelfmatch.operators.spec import CategoryFilter, SearchSpec
from shelfmatch.session import run_concurrently
from shelfmatch.sources.deletions import ADDRESS
from shelfmatch.sources.scratch import materialize

SUPPLEMENT = "classes"
PRICE = "preco_medio"
CLASS_FIELDS = ("categoria", "cor", *SLOTS)

# An index of only the fields that class search scores.
CLASS_INDEX = IndexFields("id_product", ("cor", *SLOTS), (PRICE,), "categoria")

# Minimum mean class size for a large search to select class search automatically.
MIN_MEAN_SIZE = 2

PAIRS_PER_TASK = 5_000_000

# Up to this many (query, price group) pairs are always enumerated, regardless of the offer count.
LISTED_PRICE_PAIRS = 1_000_000

PostingSearch = Callable[[Lookups, SearchIndex, SearchSpec], DataFrame]


def _class_key_fields(fields: IndexFields) -> list[str]:
    return list(
        dict.fromkeys(
            [fields.category, *(name for name in CLASS_FIELDS if name in fields.text)]
        )
    )


def _class_key(fields: IndexFields) -> Column:
    return F.unhex(
        F.md5(F.to_json(F.array(*map(null_to_empty, _class_key_fields(fields)))))
    ).alias("group")


def class_tables(index: SearchIndex) -> dict[str, DataFrame]:
    """Return the two class tables of an index, unmaterialized. Null and empty values are treated as equal.

    ``classes``  ``group``, the class key fields, ``size``, the smallest member key and ``terms``
    ``members``  ``group, category, doc``, the ``term`` of the member's price, and its address if the entries have one
    """
    fields = index.fields
    key_fields = _class_key_fields(index.fields)
    classes = index.entries.groupBy(
        _class_key(fields), *(null_to_empty(name).alias(name) for name in key_fields)
    ).agg(
        F.count("*").alias("size"),
        F.min(fields.key).alias(fields.key),
        F.first(F.filter("terms", lambda term: term.field.isin(key_fields))).alias(
            "terms"
        ),
    )
    price = price_key(F.col(PRICE) if PRICE in fields.prices else F.lit(0))
    term = term_hash(F.lit(PRICE), price.cast("string")).alias("term")
    category = null_to_empty(fields.category).alias("category")
    address_cols = (name for name in ADDRESS if name in index.entries.columns)
    members = index.entries.select(
        _class_key(fields),
        category,
        F.col(fields.key).alias("doc"),
        term,
        *address_cols,
    )
    return {"classes": classes, "members": members}


def supports_class_search(index: SearchIndex, spec: SearchSpec) -> bool:
    weighted_fields = {name for name, weight in spec.weights.items() if weight} - {
        PRICE
    }
    has_discrete_categories = (
        index.fields.category is not None
        and spec.category_filter != CategoryFilter.FREE_TEXT
    )
    return (
        spec.min_fields == 1
        and has_discrete_categories
        and set() < weighted_fields <= set(CLASS_FIELDS)
    )


def _update_class_tables(
    stored: dict[str, DataFrame], changes: IndexChanges, index: SearchIndex
) -> dict[str, DataFrame]:
    """Incrementally update stored ``class_tables`` to the current index state, dropping empty classes."""
    key = index.fields.key
    added = class_tables(index.over(changes.added))
    retained, removed = changes.split(stored["members"])
    members = retained.unionByName(added["members"])
    changed_keys = materialize(
        removed.unionByName(added["members"]).select("group").distinct(),
        "touched-classes",
    )
    # Prefilter false positives are harmless: all members of such a class pass, so it re-aggregates to the same values.
    by_class = prefilter(members, changed_keys, "group").groupBy("group")
    counts = by_class.agg(F.count("*").alias("size"), F.min("doc").alias(key))
    maybe_changed, unchanged = split_by_prefilter(
        stored["classes"], changed_keys, "group"
    )
    class_attributes = (
        maybe_changed.unionByName(added["classes"])
        .drop("size", key)
        .dropDuplicates(["group"])
    )
    classes = unchanged.unionByName(class_attributes.join(counts, "group"))
    return {"classes": materialize(classes, "classes"), "members": members}


def _get_usable_supplement(index: SearchIndex) -> Supplement | None:
    stored = index.tables.supplement(SUPPLEMENT)
    return stored if stored and (stored.newer is None or stored.changes) else None


def _load_class_tables(index: SearchIndex) -> dict[str, DataFrame] | None:
    if (stored := _get_usable_supplement(index)) is None:
        return None
    return (
        _update_class_tables(stored.tables, stored.changes, index)
        if stored.changes
        else stored.tables
    )


def tables_to_store(index: SearchIndex) -> dict[str, DataFrame]:
    """Return the ``class_tables`` of a stored index, with the row addresses needed for incremental updates."""
    return _load_class_tables(index) or class_tables(
        index.over(index.tables.addressed_entries)
    )


def diff_classes(before: DataFrame, after: DataFrame, fields: IndexFields) -> DataFrame:
    """Return the classes that differ between two ``classes`` tables, with the offer count and first key in each."""
    key_fields = _class_key_fields(fields)
    old, new = (
        df.select(
            *key_fields,
            F.col("size").alias(f"offers_{suffix}"),
            F.col(fields.key).alias(f"first_{suffix}"),
        )
        for df, suffix in ((before, "before"), (after, "after"))
    )
    joined = old.join(new, key_fields, "full").fillna(0)
    is_unchanged = (F.col("offers_before") == F.col("offers_after")) & F.col(
        "first_before"
    ).eqNullSafe(F.col("first_after"))
    return joined.filter(~is_unchanged)


def is_class_search_worthwhile(index: SearchIndex, spec: SearchSpec) -> bool:
    if not supports_class_search(index, spec):
        return False
    if stored := _get_usable_supplement(index):
        return (
            stored.tables["classes"].count() * MIN_MEAN_SIZE
            <= stored.tables["members"].count()
        )
    return (
        index.entries.agg(F.approx_count_distinct(_class_key(index.fields))).first()[0]
        * MIN_MEAN_SIZE
        <= index.size
    )


def _filter_lookups_by_fields(
    lookups: Lookups, spec: SearchSpec, names: Collection[str]
) -> DataFrame:
    bits = [
        bit
        for name, bit in field_bits(spec.weights).items()
        if name in names and spec.weights[name]
    ]
    return lookups.rows.filter(F.col("field_bit").isin(bits))


def _add_remaining_capacity(top_groups: DataFrame) -> DataFrame:
    """Add ``room``, the number of hits not filled by higher-scoring groups, and drop groups with none left."""
    higher_scoring = (
        Window.partitionBy("query_id")
        .orderBy(F.desc("points"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    capacity = (
        F.col("hits_wanted") - F.coalesce(F.sum("size").over(higher_scoring), F.lit(0))
    ).alias("room")
    eligible = top_groups.select(
        "query_id", "hits_wanted", "group", "points", "matched_fields", capacity
    ).filter(F.col("room") > 0)
    return materialize(eligible, "best-groups")


def _rank_price_groups(
    lookups: Lookups, price_members: DataFrame, index: SearchIndex, spec: SearchSpec
) -> DataFrame:
    price_lookups = _filter_lookups_by_fields(lookups, spec, [PRICE])
    join_keys = ["term", "category"]
    grouped = prefilter(price_members, price_lookups, "term").groupBy(
        "group", *join_keys
    )
    price_groups = materialize(
        grouped.agg(F.min("doc").alias("doc"), F.count("*").alias("size")),
        "price-groups",
    )
    sizes = price_groups.groupBy(*join_keys).agg(F.count("*").alias("size"))
    if (price_lookups.join(sizes, join_keys).agg(F.sum("size")).first()[0] or 0) > max(
        LISTED_PRICE_PAIRS, index.size
    ):
        # A group at a different price gets its class's score. That is its true score, so it cannot displace a valid hit.
        key = index.fields.key
        weighted_lookups = replace(
            lookups, rows=_filter_lookups_by_fields(lookups, spec, spec.weights)
        )
        entries = index.tables.join_entries(
            price_groups.select(F.col("doc").alias(key)), key
        )
        entries = materialize(
            entries.select(key, index.fields.category, "terms"), "first-members"
        )
        return shard_search(weighted_lookups, index.over(entries), spec).join(
            price_groups.drop(*join_keys), "doc"
        )
    pairs = fan_out_join(
        price_lookups.select("query_id", *join_keys),
        lookups.bytes,
        price_groups,
        join_keys,
        right_sizes=sizes,
        pairs_per_task=PAIRS_PER_TASK,
    )
    pairs = materialize(pairs.drop(*join_keys), "pairs")
    scored = score_pairs(
        pairs, lookups.by_query(), index, spec.scoring, "group", "size"
    )
    return best_pairs(scored, 1, lookups.most_hits)


def _find_scoring_hits(
    lookups: Lookups,
    index: SearchIndex,
    spec: SearchSpec,
    posting_search: PostingSearch,
) -> DataFrame:
    """Return the hits that match on a weighted field (steps 1 to 3 in the module docstring)."""
    tables = _load_class_tables(index)
    if tables is None:
        tables = class_tables(index)
        tables["classes"] = materialize(tables["classes"], "classes")
    classes = tables["classes"]
    members = tables["members"].select("group", "doc")

    def rank_classes() -> DataFrame:
        reach = lookups.scoring_reach * classes.count() / max(index.size, 1)
        class_lookups = replace(
            lookups,
            rows=_filter_lookups_by_fields(lookups, spec, CLASS_FIELDS),
            reach=reach,
        )
        sizes = classes.select(F.col(index.fields.key).alias("doc"), "group", "size")
        return _add_remaining_capacity(
            posting_search(class_lookups, index.over(classes), spec).join(sizes, "doc")
        )

    if spec.weights.get(PRICE):
        price_members = tables["members"].withColumn(
            "group", F.concat("group", F.unhex(F.hex("term")))
        )
        by_class, by_price = run_concurrently(
            classes.sparkSession,
            rank_classes,
            lambda: _add_remaining_capacity(
                _rank_price_groups(lookups, price_members, index, spec)
            ),
        )
        top_groups = by_class.union(by_price)
        members = members.union(price_members.select(*members.columns))
    else:
        top_groups = rank_classes()
    top_members = top_k(
        prefilter(members, top_groups, "group"),
        ["group"],
        ["doc"],
        lookups.most_hits,
        "place",
    )
    expanded = (
        top_groups.join(top_members, "group")
        .filter(F.col("place") <= F.col("room"))
        .repartition("query_id")
    )
    score_aggs = (F.max(name).alias(name) for name in ("points", "matched_fields"))
    return best_pairs(
        expanded.groupBy("query_id", "doc", "hits_wanted").agg(*score_aggs),
        1,
        lookups.most_hits,
    )


def class_search(
    lookups: Lookups,
    index: SearchIndex,
    spec: SearchSpec,
    posting_search: PostingSearch,
) -> DataFrame:
    """Return the same hits as ``posting_search`` over the offers of ``index``, by running it on their classes."""
    if not supports_class_search(index, spec):
        allowed = ", ".join([PRICE, *CLASS_FIELDS])
        raise ValueError(
            f"a search by class needs min_fields=1, no free-text categories and weight only on {allowed}"
        )
    hits = _find_scoring_hits(lookups, index, spec, posting_search)
    if all(spec.weights.values()):
        return hits
    hits = materialize(hits, "scoring-hits")
    complete_queries = hits.filter(
        (F.col("hit_rank") == F.col("hits_wanted")) & (F.col("points") > 0)
    ).select("query_id")
    ranks = hits.join(complete_queries, "query_id", "left_semi").select(
        "query_id", "doc", "hit_rank"
    )
    rescored = score_pairs(ranks, lookups.by_query(), index, spec.scoring, "hit_rank")
    fallback_lookups = Lookups.measure(
        lookups.rows.join(complete_queries, "query_id", "left_anti")
    )
    return (
        rescored.unionByName(posting_search(fallback_lookups, index, spec))
        if fallback_lookups.bytes
        else rescored
    )
