"""Raking (iterative proportional fitting) weights that make AI adoption levels comparable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, struct

from staffmart.functions.workforce import age_group
from staffmart.operators.iteration import estimate_num_partitions
from staffmart.operators.joins import lookup_join_for
from staffmart.runtime import pin
from staffmart.schema import LEVELS

_LEVEL = "ai_adoption_level"
_INDUSTRY, _EDUCATION, _AGE = _MARGINS = ("industry", "education_level", "age_group")
_PROFILE = (_LEVEL, _EDUCATION, _AGE)


def adoption_weights(records: DataFrame, sweeps: int = 20) -> DataFrame:
    """Weight each adoption level to the workforce's industry, education and age marginals.

    Records in the same cell share a weight, the product of one factor per margin. Each sweep scans
    the cells and updates the factors: two lookup tables, plus nine literals for the age groups.
    """
    if sweeps < 1:
        raise ValueError("raking takes at least one sweep")
    cell_counts = pin(
        records.filter(col(_LEVEL).isin(*LEVELS))
        .select("*", age_group())
        .groupBy(_LEVEL, *_MARGINS)
        .agg(F.count("*").alias("records"))
    )
    # No lookup table is larger than cell_counts, so use its size to choose the join strategy.
    join = lookup_join_for(cell_counts)
    total_records = cell_counts.agg(F.sum("records")).first()[0]
    cells = cell_counts
    for name in (_LEVEL, *_MARGINS):
        marginal_counts = cell_counts.groupBy(name).agg(
            F.sum("records").alias(f"all_{name}")
        )
        cells = join(cells, marginal_counts, [name], "left")
    level_share = col(f"all_{_LEVEL}") / total_records
    targets = struct(
        *((level_share * col(f"all_{name}")).alias(name) for name in _MARGINS)
    )
    cells = pin(cells.select(*cell_counts.columns, targets.alias("due"))).coalesce(
        estimate_num_partitions(cell_counts)
    )

    with_education = cells.withColumn("by_education", lit(1.0))
    age_factor = lit(1.0)
    count, industry_factor, education_factor = map(
        col, ("records", "by_industry", "by_education")
    )
    for _ in range(sweeps):
        industry_lookup = with_education.groupBy(_LEVEL, _INDUSTRY).agg(
            (
                _target_total(_INDUSTRY) / F.sum(count * education_factor * age_factor)
            ).alias("by_industry")
        )
        with_industry = join(cells, industry_lookup, [_LEVEL, _INDUSTRY], "left")
        education_total = F.sum(count * age_factor).over(
            Window.partitionBy(_LEVEL, _EDUCATION)
        )
        profiles = pin(
            with_industry.groupBy(*_PROFILE)
            .agg(
                F.sum(count * industry_factor).alias("records"),
                _target_total(_EDUCATION),
                _target_total(_AGE),
            )
            .withColumn("by_education", col(f"due_{_EDUCATION}") / education_total)
        )
        age_factor = _age_factors(profiles)
        education_lookup = profiles.select(*_PROFILE, "by_education")
        with_education = join(cells, education_lookup, _PROFILE, "left")
    weight = (industry_factor * education_factor * age_factor).alias("record_weight")
    return join(with_industry, education_lookup, _PROFILE, "left").select(
        *cell_counts.columns, weight
    )


def _target_total(margin: str) -> Column:
    """Return the target sum of weights for one adoption level and one category of ``margin``."""
    return F.max(f"due.{margin}").alias(f"due_{margin}")


def _age_factors(profiles: DataFrame) -> Column:
    group_key = concat_ws("/", _LEVEL, _AGE)
    factor = F.max(f"due_{_AGE}") / F.sum(col("records") * col("by_education"))
    factors = dict(profiles.groupBy(group_key).agg(factor).collect())
    entries_sql = ", ".join(f"'{key}', {value!r}D" for key, value in factors.items())
    return expr(f"map({entries_sql})").cast("map<string, double>")[group_key]
