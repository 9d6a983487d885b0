"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitmill.llm.texts import TextBatch, chunk_slices

MAX_DOC_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col(name), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def non_null_doc_id() -> Column:
    """Return ``doc_id`` with null replaced by ``MAX_DOC_ID``, for use in comparisons and joins."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element in nested lambdas."""
    return F.transform(F.array(value), body)[0]


def map_texts(
    func: Callable[..., pa.Array], return_type: str, data: Column, *extra_cols: Column
) -> Column:
    """Apply ``func(TextBatch, *Arrow arrays)`` to size-bounded row chunks; ``data`` is binary."""

    def apply_in_chunks(data_array: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = [
            func(
                TextBatch.of(data_array[row_slice]),
                *(array[row_slice] for array in extra_arrays),
            )
            for row_slice in chunk_slices(data_array)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)(data, *extra_cols)


def with_lookup_columns(
    docs: DataFrame,
    lookup_df: DataFrame,
    join_keys: Mapping[str, Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` and add the columns ``derive_columns`` builds from the matching row.

    The row is passed as a struct, which is null for unmatched documents. ``join_keys`` maps the
    lookup table's key columns to expressions over ``docs``. Column names on the two sides cannot
    collide. The lookup table grows with the corpus, so it is never broadcast, however small its
    compressed files are.
    """
    struct_name = unique_column_name()
    lookup_row = F.col(struct_name)
    join_conditions = [expr == lookup_row[key] for key, expr in join_keys.items()]
    joined = docs.join(
        lookup_df.select(F.struct("*").alias(struct_name)).hint("merge"),
        join_conditions,
        "left",
    )
    return joined.withColumns(dict(derive_columns(lookup_row))).drop(struct_name)


def unique_column_name() -> str:
    """Generate a random column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().int}"


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for at most ``limit`` documents, sampled by id hash.

    Null labels and labels of documents missing from ``docs`` are ignored. Multiple labels for one
    document are aggregated to their rounded mean.
    """
    doc_labels = (
        labels.filter(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.round(F.avg(F.col(label_col).cast("int"))).cast("int").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    # Pre-filter so that the total number of rows all tasks send to the limit stays near ``limit``.
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1)))
    return (
        doc_labels.filter(sample_key < 2 * limit)
        .orderBy(sample_key, "doc_id")
        .limit(limit)
    )
