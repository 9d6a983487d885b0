"""Small test corpora. All texts, words and insults are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.llm.texts import TextBatch
from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

SYLLABLES = {
    "en": "th er on an ing ed ly wh ou sh",
    "de": "sch ung keit ie ü ö pf tz ver ach",
    "es": "ción ñ ado ue rr os ja mente í que",
}
# Column names that the operators use internally, included to expose name collisions.
CONFLICTING_COLUMNS = (
    "id tag data node label keys size score spans removed kept_bytes kept_text n_words grade draw "
    "is_toxic lang_pred ids task signatures fingerprint content place rank shard set odd.name"
).split()

Row = tuple[int | None, str | None]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words; texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows() -> list[Row]:
    """Return edge-case rows.

    Covers null and duplicate IDs, duplicate rows, and null, blank, repetitive, non-Latin and very
    long texts.
    """
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (903, "12 34 !!"),
        (None, generate_text(904, 60)),
        (None, generate_text(905, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(906, 60)),
        (906, generate_text(907, 60)),
        (-908, generate_text(904, 60) + " tail"),
        (909, "a" * 3000),
        (910, "la " * 1500),
        (911, "日本語のテキスト😀\x00 é" * 30),
        (2**62 + 1, generate_text(912, 30_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns from (id, text[, lang[, source]]) rows."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return (
        make_df(spark, DOCUMENTS_SCHEMA, padded_rows)
        .repartition(3)
        .select("*", *extra_columns)
    )


def make_texts(values: Iterable[str | bytes]) -> TextBatch:
    """Build a ``TextBatch``, the representation of texts inside a Spark task."""
    return TextBatch.of(pa.array(values, pa.binary()))
