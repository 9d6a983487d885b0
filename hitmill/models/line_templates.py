"""Log template mining for lines that no report accepts: unknown formats and server errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.joins import Lookup
from hitmill.plans.lineage import checkpoint
from hitmill.sources.parsing import (
    REPORT_FIELDS,
    accepted_by,
    get_required_fields,
    parse_logs,
)
from hitmill.sources.tables import read_access_log

WILDCARD = "<*>"

# (pattern, replacement) pairs that mask variable text anywhere in a line, applied in this order.
_MASKS = (
    (r"[\x00-\x08\x0e-\x1f\x7f]+", "<control>"),
    (r"\s+", " "),
    (r"(?<![^ ])(\w+)=[^ ]*", f"$1={WILDCARD}"),
    (r"\[\d[^\]\[]*", "[<time>"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b|\b[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}", "<ip>"),
    (r'(?<![^ "(])(?:https?:/)?/[^ ")]*', "<path>"),
    (r"\d[\d.]*", "<n>"),
)

# A token is a word, a mask, or any other single character.
_TOKEN = r"(?s)\p{L}+|<[a-z*]+>|."


def unparsed_line_templates(lines: DataFrame, max_variants: int = 3) -> DataFrame:
    """Return each ``template`` with its line and server counts, time range and earliest line.

    IP addresses, timestamps, paths and numbers are masked first. Masked lines with the same first
    token and punctuation are then grouped into a family, and any token position with more than
    ``max_variants`` distinct values within its family is replaced with a wildcard.
    """
    is_accepted = F.greatest(*(accepted_by(report) for report in REPORT_FIELDS))
    tokens = F.regexp_extract_all("masked", F.lit(_TOKEN), 0)
    family_key = F.xxhash64(
        F.get(tokens, 0), F.regexp_replace("masked", r"\p{L}+", "w")
    )
    masked_lines = checkpoint(
        parse_logs(lines, get_required_fields(list(REPORT_FIELDS)))
        .filter(~is_accepted)
        .groupBy(_mask_line(F.col("line")).alias("masked"), "server_name")
        .agg(
            F.count("*").alias("line_count"),
            F.min(F.struct("shipped_at", "line_id", "line")).alias("first"),
            F.max("shipped_at").alias("last_shipped_at"),
        )
        .withColumns({"tokens": tokens, "family": family_key})
    )
    wildcard_positions = (
        masked_lines.select("family", F.posexplode("tokens").alias("place", "token"))
        .groupBy("family", "place")
        .agg(F.count_distinct("token").alias("variants"), F.count("*").alias("shapes"))
        .filter(F.col("variants") > max_variants)
        .groupBy("family")
        .agg(F.collect_list("place").alias("places"), F.max("shapes").alias("shapes"))
    )
    template_tokens = F.transform(
        "tokens",
        lambda token, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            token
        ),
    )
    return (
        Lookup(wildcard_positions, ["family"], weight="shapes")
        .attach(masked_lines, spread_by="masked", how="left")
        .groupBy(F.array_join(template_tokens, "").alias("template"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("server_name").alias("servers"),
            F.min("first")["shipped_at"].alias("first_shipped_at"),
            F.max("last_shipped_at").alias("last_shipped_at"),
            F.min("first")["line_id"].alias("example_id"),
            F.min("first")["line"].alias("example"),
        )
    )


def _mask_line(line: Column) -> Column:
    for pattern, mask in _MASKS:
        line = F.regexp_replace(line, pattern, mask)
    text = F.coalesce(F.nullif(F.trim(line), F.lit("")), F.lit("<blank>"))
    # Sort lines that contain only key=value pairs, since the order of the pairs is irrelevant.
    is_kv_only = ~text.rlike("(?<![^ ])[^ =]+(?![^ ])")
    return F.when(
        is_kv_only, F.array_join(F.sort_array(F.split(text, " ")), " ")
    ).otherwise(text)


def query_unparsed_line_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message templates of the access log lines that no report accepts."""
    return unparsed_line_templates(read_access_log(spark, data_dir))
