"""Apply allow and block rules to URLs using only built-in Spark functions.

Each URL is expanded into lookup expressions: every combination of a host suffix and a path prefix.
Expressions are equi-joined to rules on the first four bytes of their SHA-256, matches are verified
against the full digest, and the longest verified rule determines the verdict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.operators.joins import fits_broadcast, table_bytes
from shelfmatch.sources.scratch import materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

# A rule table too large to broadcast is replicated once per salt bucket, spreading a skewed host across tasks.
SALT_BUCKETS = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased. Empty if absent."""
    return _lower_ascii(
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 1)
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_PATTERN, 2)


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` rules."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rules_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            )
        )
    )


def _add_hash_columns(df: DataFrame) -> DataFrame:
    digest = F.unhex(
        F.sha2(F.concat("host", F.lit("#"), "path"), 256)
    )  # "#" is a safe delimiter: no URL host contains it.
    return df.withColumn("digest", digest).withColumn(
        "prefix", F.substring("digest", 1, PREFIX_BYTES)
    )


def _generate_lookup_expressions(
    urls_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Generate host suffixes and path prefixes only at sizes used by a rule, which bounds the fan-out of long URLs."""
    parsed_df = urls_df.select(
        "key",
        F.split(url_host("key.url"), r"\.").alias("labels"),
        url_path("key.url").alias("path"),
    )
    counts = F.filter(
        F.lit(label_counts).cast("array<int>"), lambda count: count <= F.size("labels")
    )
    lengths = F.filter(
        F.lit(path_lengths).cast("array<int>"),
        lambda length: length <= F.length("path"),
    )
    suffixes = F.transform(
        counts, lambda count: F.array_join(F.slice("labels", -count, count), ".")
    )
    prefixes = F.transform(lengths, lambda length: F.left("path", length))
    hosts_df = parsed_df.select(
        "key", prefixes.alias("paths"), F.explode(suffixes).alias("host")
    )
    return hosts_df.select("key", "host", F.explode("paths").alias("path"))


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, key: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to each row based on its ``url``. ``rules_df`` has ``verdict, host, path``.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The longest
    ``rule`` (host plus path) wins; ties go to the longer host and then to ``block``. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an empty host
    and path. A null rule path is treated as empty; a rule without a host or valid verdict raises ``ValueError``.

    ``key`` only reduces skew from frequent URLs; it may be null or non-unique, and every row is returned exactly
    once. Other columns are preserved unless they collide with the four new names. Empty input returns no rows.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"the default verdict must be {ALLOW} or {BLOCK}, got {default}"
        )
    normalized_rules_df = rules_df.select(
        "verdict",
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    hashed_rules_df, metrics = materialize_with_metrics(
        _add_hash_columns(normalized_rules_df.distinct()),
        "url-rules",
        bytes=table_bytes("host", "path"),
        label_counts=F.collect_set(
            F.size(F.split("host", r"\."))
        ),  # Both set sizes are bounded by the longest rule's length.
        path_lengths=F.collect_set(F.length("path")),
        unusable=F.count("*")
        - F.count_if(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")),
    )
    if metrics["unusable"]:
        raise ValueError(
            f"{metrics['unusable']} rules lack a host or a verdict of {ALLOW} or {BLOCK}"
        )

    rule = F.concat("host", "path")
    decision = F.struct(
        F.length(rule).alias("size"),
        F.length("host").alias("depth"),
        "verdict",
        rule.alias("rule"),
    )
    rule_lookup_df = hashed_rules_df.select(
        "prefix", F.col("digest").alias("rule_digest"), decision.alias("decision")
    )
    keyed_df = pages_df.drop("host", "path", "rule", "verdict").select(
        F.struct(F.col(key).alias("id"), "url").alias("key"), F.struct("*").alias("row")
    )
    expressions_df = _add_hash_columns(
        _generate_lookup_expressions(
            keyed_df, sorted(metrics["label_counts"]), sorted(metrics["path_lengths"])
        )
    )
    if fits_broadcast(metrics["bytes"]):
        joined_df = expressions_df.join(F.broadcast(rule_lookup_df), "prefix")
    else:
        salted_rules_df = rule_lookup_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
        )
        joined_df = expressions_df.withColumn(
            "salt", F.pmod(F.hash("key"), SALT_BUCKETS)
        ).join(salted_rules_df.hint("merge"), ["prefix", "salt"])
    verified_decision = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("decision")
    )
    decisions_df = joined_df.groupBy("key").agg(
        F.max(verified_decision).alias("decision")
    )
    return keyed_df.join(decisions_df, "key", "left").select(
        "row.*",
        url_host("key.url").alias("host"),
        url_path("key.url").alias("path"),
        F.col("decision.rule").alias("rule"),
        F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
    )
