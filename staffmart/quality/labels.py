"""Detect spelling variants that split one label into several values in dimensions and reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    min_by,
    regexp_replace,
    struct,
    trim,
)

from staffmart.operators.edit_distance import find_closest_targets
from staffmart.operators.joins import lookup_join
from staffmart.runtime import pin
from staffmart.schema import LABEL_COLUMNS

# Matches runs of spaces, tabs, line breaks and non-breaking spaces.
_WHITESPACE_PATTERN = r"[ \t\v\x{A0}\x{2007}\x{202F}]+"


def normalize_label(column: str) -> Column:
    """Lowercase a label, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(column), _WHITESPACE_PATTERN, " "))


def build_canonical_labels(records: DataFrame) -> DataFrame:
    """Map each label to the most frequent spelling of its normalized form, or null if blank."""
    label_counts = pin(
        records.unpivot([], list(LABEL_COLUMNS), "column_name", "label")
        .dropna(subset="label")
        .groupBy("column_name", "label")
        .agg(count("*").alias("records"))
        .withColumn("form", normalize_label("label"))
    )
    canonical_labels = (
        label_counts.filter(col("form") != "")
        .groupBy("column_name", "form")
        .agg(min_by("label", struct(-col("records"), "label")).alias("standard_label"))
    )
    return lookup_join(label_counts, canonical_labels, ["column_name", "form"]).select(
        "column_name", "label", "standard_label", "records"
    )


def find_role_typos(records: DataFrame, min_frequency_ratio: int = 10) -> DataFrame:
    """Suggest a correction for each job role within edit distance 2 of a much more common role."""
    counts = records.dropna(subset="job_role").groupBy("job_role").count()
    roles = pin(counts.toDF("text", "weight"))
    max_count = roles.agg(F.max("weight")).first()[0] or 0
    rare_roles = roles.filter(col("weight") * min_frequency_ratio <= max_count)
    common_roles = roles.filter(col("weight") >= min_frequency_ratio)
    return find_closest_targets(rare_roles, common_roles, min_frequency_ratio).toDF(
        "job_role", "suggested_role", "distance", "records", "suggested_records"
    )
