"""The search index: three ordinary tables and a few totals.

``entries``     one row per document: its stored columns and its counted ``terms``
``term_stats``  ``field, term, df, total_tf``
``postings``    one row per document and hashed ``term``, with all that a search needs of the document

No table holds a score, and all statistics are plain sums. So an update can adjust them by difference
and leaves the rows of other documents as they are.
"""

from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.columns import TEXT_FIELDS
from shelfmatch.functions import bloom, bm25
from shelfmatch.functions.lookup import lookup
from shelfmatch.functions.prices import price_key
from shelfmatch.functions.text import null_to_empty
from shelfmatch.functions.tokens import count_terms, stored_length, tokenize
from shelfmatch.operators.joins import join_with_prefilter
from shelfmatch.sources.scratch import materialize, materialize_with_metrics

BLOOM_FILTER_COLUMNS = [f"filter_{word}" for word in range(bloom.BLOOM_WORD_COUNT)]

# Entries are the largest table of an index, and stay on disk through every step that uses it.
ENTRY_COMPRESSION = "zstd"


@dataclass(frozen=True)
class IndexFields:
    """What an index searches.

    ``text`` fields match by shared tokens and score by BM25. ``prices`` match by equality and then
    score 1; a price is indexed as a single term, so both kinds go through the same joins.
    ``category`` names the column that the category filter reads.
    """

    key: str
    text: tuple[str, ...]
    prices: tuple[str, ...] = ()
    category: str | None = None

    @property
    def searchable(self) -> tuple[str, ...]:
        return (*self.text, *self.prices)

    def check(self, names: Collection[str]) -> None:
        unknown = [name for name in names if name not in self.searchable]
        if unknown:
            raise ValueError(
                f"{', '.join(unknown)} is not indexed; the index has {', '.join(self.searchable)}"
            )

    def terms(self, names: Collection[str]) -> Column:
        """The counted terms of the named fields of a document or a query."""
        self.check(names)
        text, prices = (
            [name for name in kind if name in names]
            for kind in (self.text, self.prices)
        )
        words = F.transform(F.array(*text).cast("array<string>"), tokenize)
        amounts = F.array(
            *(
                F.array_compact(F.array(price_key(F.col(name)).cast("string")))
                for name in prices
            )
        )
        return count_terms(F.lit(text + prices), F.concat(words, amounts))


DESCRIPTION_INDEX = IndexFields("id_product", ("desc_product",))
ATTRIBUTE_INDEX = IndexFields("id_product", TEXT_FIELDS, ("preco_medio",), "categoria")


def with_terms(documents: DataFrame, fields: IndexFields) -> DataFrame:
    return documents.withColumn("terms", fields.terms(fields.searchable))


def count_term_stats(entries: DataFrame) -> DataFrame:
    postings = entries.select(F.inline("terms"))
    return postings.groupBy("field", "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )


def term_hash(field: Column | str = "field", term: Column | str = "term") -> Column:
    """Searches compare terms by this 64-bit hash, which keeps joined and shuffled rows narrow."""
    return F.xxhash64(field, term)


def build_postings(
    entries: DataFrame,
    fields: IndexFields,
    mean_lengths: Mapping[str, float],
    *carried: str,
) -> DataFrame:
    """The postings of some entries, without a shuffle: ``term, tf, token_count, doc, category``.

    Each also bounds what the rest of its document can score: it has a Bloom filter of the document's
    terms, and their ``peak`` impact under the default scoring and the given ``mean_lengths``. A document
    that would overfill its filter is taken to hold every term, and its peak is bounded by its extremes.
    """
    scoring = bm25.Bm25()

    def of_each_term(value: Callable[[Column], Column]) -> Column:
        return F.when(
            F.size("terms") <= 2 * bloom.CAPACITY, F.transform("terms", value)
        )

    impacts = of_each_term(
        lambda term: scoring.impact(
            term.tf, term.token_count, lookup(mean_lengths, term.field)
        )
    )
    longest_mean = F.lit(max(mean_lengths.values(), default=1.0))
    extreme = scoring.impact(
        F.array_max("terms.tf"), F.array_min("terms.token_count"), longest_mean
    )
    # The terms of a single field all have the same length, so the extremes are those of one term.
    peak = (
        extreme
        if len(fields.searchable) == 1
        else F.coalesce(F.array_max(impacts), extreme)
    )
    hashed = entries.withColumn(
        "hashes", of_each_term(lambda term: F.hash(term_hash(term.field, term.term)))
    )
    words = (
        F.coalesce(bloom.build_bloom_word(F.col("hashes"), word), F.lit(-1))
        for word in range(bloom.BLOOM_WORD_COUNT)
    )
    documents = hashed.select(
        F.col(fields.key).alias("doc"),
        null_to_empty(fields.category or F.lit("")).alias("category"),
        peak.alias("peak"),
        *(word.alias(name) for word, name in zip(words, BLOOM_FILTER_COLUMNS)),
        *carried,
        "terms",
    )
    return (
        documents.select("*", F.inline("terms"))
        .withColumn("term", term_hash())
        .drop("terms", "field")
    )


@dataclass(frozen=True)
class Totals:
    """The number of documents, and by field the number of those that have tokens in it and of their tokens."""

    size: int
    n_docs: Mapping[str, int]
    tokens: Mapping[str, int]

    @staticmethod
    def aggregates(
        fields: IndexFields, counted: Column | bool = True
    ) -> dict[str, Column]:
        """What to observe of entries while they are written, for ``from_observed``."""
        places = (
            F.array_position("terms.field", name).cast("int") - 1
            for name in fields.searchable
        )
        lengths = [
            F.when(F.lit(counted), F.get("terms", place)["token_count"])
            for place in places
        ]
        return {
            "size": F.count_if(F.lit(counted)),
            "n_docs": F.array(*map(F.count, lengths)),
            "tokens": F.array(*map(F.sum, lengths)),
        }

    @classmethod
    def from_observed(
        cls, fields: IndexFields, observed: Mapping[str, Any]
    ) -> "Totals":
        def by_field(name: str) -> dict[str, int]:
            return {
                field: count
                for field, count in zip(fields.searchable, observed[name])
                if count
            }

        return cls(observed["size"], by_field("n_docs"), by_field("tokens"))

    @property
    def mean_lengths(self) -> dict[str, float]:
        return {
            field: self.tokens[field] / count for field, count in self.n_docs.items()
        }

    def tokens_in(self, names: Collection[str]) -> int:
        return sum(self.tokens.get(name, 0) for name in names)

    def adjusted(self, added: "Totals", removed: "Totals") -> "Totals":
        return Totals(
            self.size + added.size - removed.size,
            dict(
                Counter(self.n_docs) + Counter(added.n_docs) - Counter(removed.n_docs)
            ),
            dict(
                Counter(self.tokens) + Counter(added.tokens) - Counter(removed.tokens)
            ),
        )


@dataclass(frozen=True)
class IndexChanges:
    """How a stored index differs from an earlier state, found without reading the entries that stayed.

    ``added`` has the entries that were written since, with their addresses. ``split`` parts rows that carry
    addresses of that state into those whose document is still there and those whose document is gone or has moved.
    """

    added: DataFrame
    split: Callable[[DataFrame], tuple[DataFrame, DataFrame]]


@dataclass(frozen=True)
class Supplement:
    """Tables that were derived from an index and stored with it.

    ``newer`` has the entries that were stored after them. It is None while the index has not changed at all.
    So are the ``changes``, and also once the whole index has been rewritten.
    """

    tables: dict[str, DataFrame]
    newer: DataFrame | None = None
    changes: IndexChanges | None = None


class IndexTables(Protocol):
    """Where an index lies. The ``for`` methods take a table of one column, and may leave out rows of other values."""

    entries: DataFrame
    term_stats: DataFrame
    postings: DataFrame

    def for_terms(self, hashes: DataFrame) -> "IndexTables": ...

    def for_keys(self, keys: DataFrame) -> "IndexTables": ...

    def join_entries(self, rows: DataFrame, key: str) -> DataFrame: ...

    def supplement(self, name: str) -> Supplement | None: ...


@dataclass(frozen=True)
class _TempIndexTables:
    """The tables of a short-lived index. They have no partitions to leave out."""

    entries: DataFrame
    term_stats: DataFrame
    postings: DataFrame

    def for_terms(self, hashes: DataFrame) -> IndexTables:
        return self

    def for_keys(self, keys: DataFrame) -> IndexTables:
        return self

    def join_entries(self, rows: DataFrame, key: str) -> DataFrame:
        return join_with_prefilter(rows, self.entries, key)

    def supplement(self, name: str) -> None:
        return None


@dataclass(frozen=True)
class SearchIndex:
    fields: IndexFields
    totals: Totals
    tables: IndexTables

    @property
    def size(self) -> int:
        return self.totals.size

    @property
    def entries(self) -> DataFrame:
        return self.tables.entries

    @property
    def term_stats(self) -> DataFrame:
        return self.tables.term_stats

    def for_queries(self, queries: DataFrame, names: Collection[str]) -> "SearchIndex":
        """The index with only those partitions of its terms that the named fields of these queries need."""
        hashes = queries.select(F.inline(self.fields.terms(names))).select(term_hash())
        return replace(self, tables=self.tables.for_terms(hashes))

    def for_keys(self, rows: DataFrame, key: str | None = None) -> "SearchIndex":
        """The index with only those partitions of its entries that hold the keys of these rows."""
        return replace(
            self, tables=self.tables.for_keys(rows.select(key or self.fields.key))
        )

    def over(self, entries: DataFrame) -> "SearchIndex":
        """An index of other entries, which score by the statistics of this one."""
        postings = build_postings(entries, self.fields, self.totals.mean_lengths)
        return replace(
            self, tables=_TempIndexTables(entries, self.term_stats, postings)
        )

    @property
    def documents(self) -> DataFrame:
        return self.entries.drop("terms")

    def with_documents(self, rows: DataFrame) -> DataFrame:
        """Add to each row the stored columns of the document with its key. Rows with an unknown key are dropped."""
        return self.tables.join_entries(rows, self.fields.key).drop("terms")

    def text_postings(self) -> DataFrame:
        """The inverted index of the text fields, one row per field, term and document."""
        postings = self.entries.select(self.fields.key, F.inline("terms"))
        length = stored_length(F.col("token_count")).alias("stored_length")
        return postings.filter(self._is_text).select(
            "field", "term", self.fields.key, "tf", "token_count", length
        )

    def with_statistics(self, terms: DataFrame) -> DataFrame:
        """Add ``df``, ``idf`` and ``avgdl`` to rows with a ``field`` and a ``term``. Unknown terms are dropped."""
        idf = F.when(self._is_text, self._idf).otherwise(1.0).alias("idf")
        avgdl = lookup(self.totals.mean_lengths, "field").alias("avgdl")
        return terms.join(self.term_stats, ["field", "term"]).select(
            *terms.columns, "df", idf, avgdl
        )

    def term_statistics(self) -> DataFrame:
        """Every term of the text fields with its counts and its rarity weight."""
        return self.term_stats.filter(self._is_text).withColumn("idf", self._idf)

    def field_statistics(self) -> DataFrame:
        """One row per text field, also for a field that no document fills."""
        declared = self.term_stats.sparkSession.range(1).select(
            F.explode(F.lit(list(self.fields.text))).alias("field")
        )
        sizes = self.term_stats.groupBy("field").agg(
            F.count("*").alias("distinct_terms")
        )
        totals = {"n_docs": self.totals.n_docs, "total_tokens": self.totals.tokens}
        counts = declared.withColumns(
            {
                name: lookup(values, "field").cast("long")
                for name, values in totals.items()
            }
        )
        avgdl = F.try_divide("total_tokens", "n_docs").alias("avgdl")
        return (
            counts.join(sizes, "field", "left")
            .fillna(0)
            .select(*counts.columns, avgdl, "distinct_terms")
        )

    @property
    def _idf(self) -> Column:
        return bm25.idf(F.col("df"), lookup(self.totals.n_docs, "field"))

    @property
    def _is_text(self) -> Column:
        return F.col("field").isin(*self.fields.text)


def build_index(documents: DataFrame, fields: IndexFields) -> SearchIndex:
    """Index documents with distinct keys for this application. ``IndexStore`` keeps one for later jobs."""
    entries, observed = materialize_with_metrics(
        with_terms(documents, fields),
        "entries",
        ENTRY_COMPRESSION,
        **Totals.aggregates(fields),
    )
    totals = Totals.from_observed(fields, observed)
    term_stats = materialize(count_term_stats(entries), "term-stats")
    postings = build_postings(entries, fields, totals.mean_lengths)
    return SearchIndex(fields, totals, _TempIndexTables(entries, term_stats, postings))


def sum_term_stats(changes: DataFrame) -> DataFrame:
    """Add up counts and differences of counts. Terms for which they cancel out leave the table."""
    sums = changes.groupBy("field", "term").agg(
        F.sum("df").alias("df"), F.sum("total_tf").alias("total_tf")
    )
    return sums.filter((F.col("df") != 0) | (F.col("total_tf") != 0))


def compute_term_stat_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """How the term statistics move when some entries are added and others removed."""
    negated = count_term_stats(removed).withColumns(
        {count: -F.col(count) for count in ("df", "total_tf")}
    )
    return sum_term_stats(count_term_stats(added).union(negated))
