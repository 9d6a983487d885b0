"""Test the corpus pipeline by running its stages in sequence."""

import pytest

import corpus_pipeline
from hitmill.llm.tables import DOCUMENT_COLUMNS
from hitmill.plans.lineage import write_and_reload
from tests.helpers import make_df
from tests.llm.corpora import (
    LABELS_SCHEMA,
    SYLLABLES,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
)

CLEAN_ROWS = [
    (n, generate_text(n, 120, list(SYLLABLES)[n % 3]), list(SYLLABLES)[n % 3])
    for n in range(90)
]
# The insults are synthetic test data.
TOXIC_ROWS = [(n, f"{generate_text(n, 80)} dolt oaf", "en") for n in range(100, 130)]
DUPLICATE_ROWS = [
    (200, CLEAN_ROWS[0][1], "en"),
    (201, replace_random_words(CLEAN_ROWS[0][1], 0, 1), None),
]
SHARED_PASSAGE_ROWS = [
    (n, f"{generate_text(n, 100)}{n}{generate_text(399, 60)}", "en") for n in (300, 301)
]


@pytest.fixture
def write_tables(spark, tmp_path):
    def write(rows, labels):
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, LABELS_SCHEMA, labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write


def test_each_stage_removes_only_targeted_content(spark, write_tables):
    rows = [
        *CLEAN_ROWS,
        *TOXIC_ROWS,
        *DUPLICATE_ROWS,
        *SHARED_PASSAGE_ROWS,
        *((*row, "en") for row in edge_case_rows()),
    ]
    data_dir = write_tables(rows, [(n, 1, int(n >= 100)) for n in range(120)])
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        filtered_df = write_and_reload(
            stage(spark, documents(spark, rows), data_dir), name
        )
        assert filtered_df.columns == list(DOCUMENT_COLUMNS)
        input_rows, rows = rows, filtered_df.collect()
        dropped_ids[name] = {row[0] for row in input_rows} - {
            row.doc_id for row in rows
        }
    periodic_ids = {909, 910, 911}
    assert dropped_ids["language_id"] - periodic_ids == {900, 901, 902, 903}
    assert dropped_ids["toxicity"] == {row[0] for row in TOXIC_ROWS}
    assert dropped_ids["near_dedup"] == {200, 201}
    assert (
        dropped_ids["suffix_array_dedup"] == periodic_ids - dropped_ids["language_id"]
    )
    texts = {row.doc_id: row.text for row in rows}
    assert all(texts[doc_id] == text for doc_id, text, _ in CLEAN_ROWS)
    assert texts[300] == f"{generate_text(300, 100)}300"
    assert all(row.n_chars == len(row.text) for row in rows)
    chunks = pack_stage(spark, documents(spark, rows), data_dir).collect()
    assert sum(chunk.start == 0 for chunk in chunks) == len(rows)


def test_substring_deduplication_preserves_null_and_empty_texts(spark):
    rows = corpus_pipeline.cut_repeats(
        spark, documents(spark, [(1, None), (2, "")]), ""
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {1: None, 2: ""}


def test_empty_input_returns_no_chunks(spark, write_tables):
    assert corpus_pipeline.run(spark, write_tables([], [])).collect() == []
