"""Market price statistics and catalog-to-market price comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.prices import positive_price, price_key
from shelfmatch.functions.text import null_to_empty
from shelfmatch.operators.categories import admitted_categories
from shelfmatch.operators.sequences import add_previous_value
from shelfmatch.sources.scratch import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def count_equal_prices(catalog: DataFrame, offers: DataFrame) -> DataFrame:
    """Count the offers at exactly each priced catalog row's price, overall and within its category filter.

    Offers are pre-aggregated by price and category, so common prices do not cause join fan-out.
    """
    price = price_key(F.col("preco_medio")).alias("price")
    offer_counts = offers.groupBy(
        price, null_to_empty("categoria").alias("categoria")
    ).count()
    offer_counts = materialize(offer_counts, "prices")
    items = catalog.select(
        "query_id",
        "sku",
        "preco_medio",
        price,
        null_to_empty("categoria").alias("scope"),
    )
    category_pairs = admitted_categories(catalog, offer_counts).select(
        F.col("catalog_categoria").alias("scope"),
        F.col("offer_categoria").alias("categoria"),
        F.lit(True).alias("admitted"),
    )
    counts = (
        items.select("price", "scope")
        .distinct()
        .join(offer_counts, "price")
        .join(category_pairs, ["scope", "categoria"], "left")
        .groupBy("price", "scope")
        .agg(
            F.sum("count").alias("equal_offers"),
            F.sum(F.when(F.col("admitted"), F.col("count"))).alias(
                "equal_offers_in_category"
            ),
        )
    )
    count_cols = ["equal_offers", "equal_offers_in_category"]
    joined = items.filter(F.col("price").isNotNull()).join(
        materialize(counts, "counts"), ["price", "scope"], "left"
    )
    return joined.select("query_id", "sku", "preco_medio", *count_cols).fillna(
        0, count_cols
    )


def price_position(catalog: DataFrame, matches: DataFrame) -> DataFrame:
    """Compare each catalog row's price with its competitors, i.e. hits with a positive score and price.

    ``price_index`` is 100 at the competitor median. Each row has at most k hits, so the median is computed exactly.
    """
    items = catalog.select(
        "query_id", "sku", F.col("preco_medio").alias("catalog_price")
    )
    competitors = matches.filter((F.col("score") > 0) & (F.col("preco_medio") > 0))
    catalog_price = positive_price(F.col("catalog_price"))
    offer_price = F.col("preco_medio")
    return (
        items.join(
            competitors.select("query_id", "id_product", offer_price),
            "query_id",
            "left",
        )
        .groupBy(*items.columns)
        .agg(
            F.count(offer_price).cast("int").alias("competitors"),
            F.min(offer_price).alias("min_price"),
            F.median(offer_price).alias("median_price"),
            F.max(offer_price).alias("max_price"),
            F.min_by("id_product", F.struct(offer_price, "id_product")).alias(
                "cheapest_offer"
            ),
            F.sum((offer_price < catalog_price).cast("int"))
            .cast("int")
            .alias("cheaper_offers"),
        )
        .withColumn("price_index", 100 * catalog_price / F.col("median_price"))
    )


def price_bands(offers: DataFrame) -> DataFrame:
    """Compute the count, range and approximate quantiles of positive prices per category."""
    price = F.col("price")
    bands = (
        offers.select(
            null_to_empty("categoria").alias("categoria"),
            positive_price(F.col("preco_medio")).alias("price"),
        )
        .groupBy("categoria")
        .agg(
            F.count(price).alias("offers"),
            F.min(price).alias("min_price"),
            F.percentile_approx(
                price, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
            F.max(price).alias("max_price"),
        )
    )
    quantiles = (
        F.get("quantiles", position).alias(name)
        for position, name in enumerate(QUANTILES)
    )
    return bands.filter(F.col("offers") > 0).select(
        "categoria", "offers", "min_price", *quantiles, "max_price"
    )


def price_changes(offers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the prepared updates that changed an offer's price, comparing prices in event-time order.

    Late-arriving updates are ordered by ``captured_at``. Updates without an id, a capture time
    or a positive price are skipped. An offer's first update is compared with its initially loaded price.
    """
    price_updates = updates.select(
        "update_id",
        "id_product",
        "captured_at",
        positive_price(F.col("preco_medio")).alias("new_price"),
    )
    price_updates = price_updates.distinct().dropna()
    history = add_previous_value(
        price_updates,
        ["id_product"],
        ["captured_at", "update_id"],
        "new_price",
        "previous",
    )
    initial_prices = offers.select(
        "id_product", positive_price(F.col("preco_medio")).alias("old_price")
    )
    first_updates = (
        history.filter(F.col("previous").isNull())
        .drop("previous")
        .join(initial_prices, "id_product")
    )
    transitions = history.withColumnRenamed("previous", "old_price").unionByName(
        first_updates
    )
    old, new = F.col("old_price"), F.col("new_price")
    change_pct = (100 * (new - old) / old).alias("change_pct")
    return transitions.filter(old != new).select(
        "update_id", "id_product", "captured_at", old, new, change_pct
    )
