"""Parsing of URLs that have no leading slash. Nothing is percent-decoded or case-folded."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_path(url: Column) -> Column:
    """The URL without query and fragment."""
    return F.substring_index(F.substring_index(url, "#", 1), "?", 1)


def path_pieces(url: Column) -> Column:
    """Split the URL path into its non-empty segments."""
    return F.array_remove(F.split(url_path(url), "/"), "")


def path_template(url: Column) -> Column:
    """Return the path with every all-digit segment replaced by ``{id}``."""
    return F.regexp_replace(url_path(url), r"(?<![^/])\d+(?![^/])", "{id}")


def query_parameter_names(url: Column) -> Column:
    """Return the sorted, distinct, non-empty parameter names in the query string."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    names = F.regexp_extract_all(query, F.lit("(?:^|&)([^&=]+)"), 1)
    return F.sort_array(F.array_distinct(names))


def url_template(url: Column) -> Column:
    """Normalize a URL by masking IDs and dropping query values, e.g. ``item/{id}?page&sort``."""
    names = F.nullif(F.array_join(query_parameter_names(url), "&"), F.lit(""))
    return F.when(url.isNotNull(), F.concat_ws("?", path_template(url), names))
