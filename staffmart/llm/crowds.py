"""Split skewed candidate groups into small buckets without missing any matching pair.

An *unlinked* member is not yet known to be connected to the centre of its group (``home``).
Comparing many unlinked members with a large group is quadratic, so such groups are split with a
positional prefix filter (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008) over each member's difference from the centre.

A member's *excess* is the size of its difference minus ``(1 - t) / (1 + t)`` times its own size.
Two members meet the threshold ``t`` if and only if their differences overlap by at least half their
combined excess, which for an unlinked member is at least one shingle. A pair therefore only needs
comparing in the bucket of its rarest shared shingle, and only if both members have enough
higher-frequency shingles left to reach that overlap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    row_number,
    size,
    when,
    xxhash64,
)

from staffmart.operators.joins import lookup_join
from staffmart.runtime import materialize_as_table

# Relax bounds by far more than their rounding error so that they never exclude a match.
_TOLERANCE = 1e-3
# Below this many tiles, direct comparison is faster than running the jobs to split the group.
_CROWDED_TILES = 1024


def find_skewed_groups(members_df: DataFrame, block_size: int) -> DataFrame:
    """Return the groups worth splitting. All others have few tiles, or only one tile per block."""
    num_unlinked = count_if(~col("linked"))
    is_skewed = (num_unlinked > block_size) & (
        num_unlinked / block_size**2 * count("*") > _CROWDED_TILES
    )
    return (
        members_df.groupBy("home")
        .agg(is_skewed.alias("crowded"))
        .filter("crowded")
        .select("home")
    )


def prefix_filter_candidates(
    members_df: DataFrame, threshold: float, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return unlinked members and their candidates, one row per member and bucket (``place``).

    ``members_df`` is a materialized table of ``home``, ``doc_id``, ``size``, ``difference`` and
    ``linked``. A group stays in one bucket unless splitting it would shuffle fewer rows into tiles
    of ``block_size`` sets per side.
    """
    excess = size("difference") - (1 - threshold) / (1 + threshold) * col("size")
    group_stats_df = materialize_as_table(
        members_df.groupBy("home").agg(
            F.min(when(~col("linked"), excess)).alias("least_stray_excess"),
            _estimate_shuffle_rows(
                count_if(~col("linked")), count("*"), block_size
            ).alias("unsplit"),
        )
    )
    postings_df = _assign_probe_roles(
        _build_postings(members_df.withColumn("excess", excess)), group_stats_df
    )
    split_costs_df = (
        postings_df.groupBy("home", "place")
        .agg(
            _estimate_shuffle_rows(
                count_if("seeks"), count_if("offers"), block_size
            ).alias("moved")
        )
        .groupBy("home")
        .agg(F.sum("moved").alias("split"))
    )
    unsplit_groups_df = materialize_as_table(
        group_stats_df.join(split_costs_df, "home")
        .filter("split >= unsplit")
        .select("home")
    )

    split_postings_df = lookup_join(
        postings_df, unsplit_groups_df, ["home"], "left_anti"
    )
    unsplit_members_df = lookup_join(
        members_df, unsplit_groups_df, ["home"], "left_semi"
    ).withColumns(
        {"place": xxhash64("home"), "seeks": ~col("linked"), "offers": lit(True)}
    )
    bucketed_df = materialize_as_table(
        members_df.join(split_postings_df, ["home", "doc_id"]).unionByName(
            unsplit_members_df
        )
        # Differences are only comparable within a group, so prefix the key to prevent collisions.
        .withColumn("place", concat_ws("/", "home", "place"))
    )
    return bucketed_df.filter("seeks"), bucketed_df.filter("offers")


def _build_postings(members_df: DataFrame) -> DataFrame:
    """Return one row per member and difference shingle (``place``) shared with another member.

    ``reach`` is the maximum excess a match can have if the pair shares no rarer shingle.
    """
    postings_df = members_df.select(
        "home", "doc_id", "linked", "excess", explode("difference").alias("place")
    )
    shared_df = materialize_as_table(
        postings_df.groupBy("home", "place").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("home", "doc_id").orderBy(
        desc("count"), "place"
    )
    max_excess = 2 * row_number().over(frequency_window) - col("excess") + _TOLERANCE
    return lookup_join(postings_df, shared_df, ["home", "place"], "inner").withColumn(
        "reach", max_excess
    )


def _assign_probe_roles(postings_df: DataFrame, group_stats_df: DataFrame) -> DataFrame:
    """Flag postings for the index side (``offers``) and probe side (``seeks``) of the join.

    Only unlinked members probe. If both members are unlinked, the one with greater excess probes.
    """
    required_excess = greatest(
        "least_stray_excess", when(~col("linked"), col("excess"))
    )
    postings_df = materialize_as_table(
        lookup_join(postings_df, group_stats_df.dropna(), ["home"], "inner")
        .withColumn("offers", col("reach") >= required_excess)
        .filter(col("offers") | ~col("linked"))
        .select("home", "place", "doc_id", "linked", "excess", "reach", "offers")
    )
    index_bounds_df = materialize_as_table(
        postings_df.filter("offers")
        .groupBy("home", "place")
        .agg(F.max("reach").alias("most_reach"), F.min("excess").alias("least_excess"))
    )
    is_probe = expr("NOT linked AND excess <= most_reach AND reach >= least_excess")
    return materialize_as_table(
        lookup_join(postings_df, index_bounds_df, ["home", "place"], "inner")
        .select("home", "place", "doc_id", "offers", is_probe.alias("seeks"))
        .filter("seeks OR offers")
    )


def _estimate_shuffle_rows(
    left_count: Column, right_count: Column, block_size: int
) -> Column:
    """Estimate the rows shuffled when every left block is paired with every right block."""
    left_blocks, right_blocks = (
        ceil(n / block_size) * 1.0 for n in (left_count, right_count)
    )
    return left_count * right_blocks + right_count * left_blocks
