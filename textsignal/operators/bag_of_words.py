"""Bag-of-words term counts, vocabularies and feature vectors for labelled documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from textsignal.core.joins import Lookup
from textsignal.core.ordering import with_row_index
from textsignal.core.storage import materialize, create_scratch_folder
from textsignal.functions.splits import (
    assign_fold_by_date,
    is_train,
    assign_fold_by_hash,
    split_by_hash,
)


@dataclass(frozen=True)
class BagOfWords:
    """A sparse document-term matrix as ``rows`` of ``keys..., label, split, term, occurrences``.

    Each document also has exactly one sentinel row with a null term, to preserve empty documents.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    # Set for a random split. Otherwise the split and folds are assigned by date.
    seed: int | None = None

    @classmethod
    def count(
        cls, texts: DataFrame, keys: Sequence[str], terms: Column | str
    ) -> BagOfWords:
        """Count ``terms`` per document and materialize them. A document may span multiple texts."""
        return cls(materialize(count_terms(texts, keys, terms)), tuple(keys))

    @classmethod
    def from_counts(cls, term_counts: DataFrame, keys: Sequence[str]) -> BagOfWords:
        """Build a bag of words for the documents in a stored table of term counts."""
        documents = term_counts.select(*keys, "label", "split").distinct()
        sentinel_rows = explode_term_occurrences(documents, documents.columns, array())
        return cls(term_counts.unionByName(sentinel_rows), tuple(keys))

    @classmethod
    def uncounted(
        cls, documents: DataFrame, keys: Sequence[str], terms: str
    ) -> BagOfWords:
        """Explode single-row documents into one row per term occurrence, without a shuffle.

        A term can then have several rows in a document. Naive Bayes accepts that, whereas
        ``vocabulary`` and ``vectors`` need the aggregated rows from ``count``.
        """
        return cls(
            explode_term_occurrences(documents, [*keys, "label", "split"], terms),
            tuple(keys),
        )

    def at_random(self, train_fraction: float, seed: int) -> BagOfWords:
        """Return a copy with the split and folds assigned by a seeded hash of the document keys."""
        split = split_by_hash(struct(*self.keys), train_fraction, seed)
        return replace(self, rows=self.rows.withColumn("split", split), seed=seed)

    @property
    def fold(self) -> Column:
        """The cross-validation fold for training documents, and ``TEST_FOLD`` otherwise."""
        if self.seed is None:
            return assign_fold_by_date("day")
        return assign_fold_by_hash(struct(*self.keys), self.seed)

    @property
    def documents(self) -> DataFrame:
        """One row of ``keys..., label, split`` per document."""
        return self.rows.filter(col("term").isNull()).select(
            *self.keys, "label", "split"
        )

    @property
    def term_counts(self) -> DataFrame:
        """The rows with a non-null term."""
        return self.rows.filter(col("term").isNotNull())

    def vocabulary(self, min_doc_freq: int = 2) -> DataFrame:
        """Return ``term, n_documents, occurrences, term_index``, fitted on training documents only.

        Indices are 0-based, ordered by descending frequency with ties broken alphabetically.
        """
        frequent_terms = (
            self.term_counts.filter(is_train())
            .groupBy("term")
            .agg(
                F.count("*").alias("n_documents"),
                F.sum("occurrences").alias("occurrences"),
            )
            .filter(col("n_documents") >= min_doc_freq)
        )
        return with_row_index(
            frequent_terms, [desc("occurrences"), "term"], "term_index"
        )

    def vectors(
        self, term_lookup: Lookup, extra_features: DataFrame | None = None
    ) -> DataFrame:
        """Return a sparse vector per document as ``keys..., label, split, indices, values``.

        The non-key columns of ``extra_features`` are appended after the terms, in column order.
        They must be non-negative, and missing values are treated as 0.
        """
        doc_cols = [*self.keys, "label", "split"]
        counts = term_lookup.join(self.rows, "left").select(
            *doc_cols, "term_index", "occurrences"
        )
        if extra_features is not None:
            extra_rows = self.extra_entries(extra_features, term_lookup.size).filter(
                col("value") != 0
            )
            counts = counts.union(
                extra_rows.select(*doc_cols, "feature_index", "value")
            )
        entry = when(col("term_index").isNotNull(), struct("term_index", "occurrences"))
        entries = counts.groupBy(doc_cols).agg(
            sort_array(collect_list(entry)).alias("entries")
        )
        return entries.select(
            *doc_cols,
            col("entries.term_index").cast("array<int>").alias("indices"),
            col("entries.occurrences").cast("array<double>").alias("values"),
        )

    def extra_entries(self, extra_features: DataFrame, start_index: int) -> DataFrame:
        """Unpivot extra features to ``keys..., label, split, feature, feature_index, value``."""
        feature_names = [
            name for name in extra_features.columns if name not in self.keys
        ]
        entries = [
            struct(
                lit(name).alias("feature"),
                lit(index).cast("bigint").alias("feature_index"),
                zeroifnull(col(name).cast("double")).alias("value"),
            )
            for index, name in enumerate(feature_names, start_index)
        ]
        joined = self.documents.join(extra_features, list(self.keys), "left")
        return joined.select(*self.documents.columns, inline(array(entries)))


def with_ml_vector(vectors: DataFrame, size: int) -> DataFrame:
    """Replace ``indices, values`` with ``features``, a sparse vector for Spark ML's estimators."""
    # No built-in converts a struct to a vector, so round-trip via Parquet, which stores both alike.
    sparse_type = lit(0).cast("byte").alias("type")
    vector_struct = struct(sparse_type, lit(size).alias("size"), "indices", "values")
    base_df = vectors.drop("indices", "values")
    path = f"{create_scratch_folder(vectors.sparkSession)}/vectors"
    vectors.select(*base_df.columns, vector_struct.alias("features")).write.parquet(
        path
    )
    features = StructField(
        "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": size}}
    )
    return vectors.sparkSession.read.schema(
        StructType([*base_df.schema, features])
    ).parquet(path)


def build_term_index_lookup(vocabulary: DataFrame) -> Lookup:
    """Build a ``term, term_index`` lookup from a vocabulary, with ``term`` as the join key."""
    return Lookup(vocabulary.select("term", "term_index"), ["term"])


def count_terms(
    texts: DataFrame, keys: Sequence[str], terms: Column | str
) -> DataFrame:
    """Aggregate texts with ``keys..., label, split`` into ``BagOfWords`` term count rows."""
    doc_cols = [*keys, "label", "split"]
    occurrences = explode_term_occurrences(texts, doc_cols, terms)
    return occurrences.groupBy(*doc_cols, "term").agg(F.count("*").alias("occurrences"))


def explode_term_occurrences(
    texts: DataFrame, keys: Sequence[str], terms: Column | str
) -> DataFrame:
    """Explode to ``keys..., term, occurrences`` with counts of 1, plus a null-term row per text."""
    terms_with_sentinel = concat(terms, array(lit(None).cast("string")))
    occurrences = lit(1).cast("bigint").alias("occurrences")
    return texts.select(*keys, explode(terms_with_sentinel).alias("term"), occurrences)
