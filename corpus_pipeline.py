"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages
except the last return only the columns of the documents table. IDs and metadata may be null or
duplicated, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.language import fit_language_model, identify_language
from hitmill.llm.near_duplicates import drop_near_duplicates
from hitmill.llm.packing import pack_documents
from hitmill.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILENAME, NUM_TOXIC_GRADES
from hitmill.llm.suffix_array import remove_repeated_bytes
from hitmill.llm.tables import DOCUMENT_COLUMNS, read_documents, read_labels
from hitmill.llm.tokenizer import resolve_tokenizer_path
from hitmill.llm.toxicity import fit_severity_model, score_severity
from hitmill.plans.lineage import write_and_reload

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one corpus language.

    The language model is trained on ``lang``. If no row is labeled, all texts containing a letter
    are kept.
    """
    scored_df = identify_language(docs, fit_language_model(docs))
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than clean, scoring null texts as empty.

    The model is trained on the labels and corresponding documents stored in ``sf_dir``.
    """
    training_data = read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    scored_df = score_severity(
        docs, fit_severity_model(*training_data, split_flags_into=NUM_TOXIC_GRADES)
    )
    return scored_df.filter(~F.col("is_toxic")).select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID in each cluster.

    Repeated rows count as duplicates, and all null and empty texts are duplicates of each other.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and drop documents left empty as a result.

    Documents with no such substring, including null and empty ones, are returned unchanged.
    """
    is_unchanged = F.size("removed") == 0
    remaining_text = F.col("kept_bytes").cast("string")
    updated_cols = {"text": remaining_text, "n_chars": F.length(remaining_text)}
    output_cols = (
        F.when(is_unchanged, F.col(name))
        .otherwise(updated_cols.get(name, F.col(name)))
        .alias(name)
        for name in DOCUMENT_COLUMNS
    )
    # Avoid a filter here: predicate pushdown would evaluate the substring removal twice.
    output_rows = F.when(
        is_unchanged | (remaining_text != ""), F.array(F.struct(*output_cols))
    )
    return remove_repeated_bytes(docs, whole_characters=True).select(
        F.inline(output_rows)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all texts with ``pack_documents``, treating null texts as empty."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), EOS_TOKEN_ID
    )


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, writing each stage's output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), name)
    return docs
