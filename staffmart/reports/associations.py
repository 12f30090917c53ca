"""Association analysis: correlations, chi-square, matched comparisons and association rules."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    avg,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    grouping_id,
    isnotnull,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from staffmart.functions.numbers import finite_or_null, is_finite, sum_or_zero
from staffmart.functions.workforce import (
    comparable_change_percent,
    experience_level,
    is_replaced,
)
from staffmart.runtime import cached, create_local_df, pin
from staffmart.schema import JOB_STATUSES, LABEL_COLUMNS, NUMBER_COLUMNS

_ATTRIBUTES = sorted(name for name in LABEL_COLUMNS if name != "job_status")


def measure_correlations(records: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures over pairwise-complete records.

    All pairs are aggregated together in two passes. The first finds each measure's maximum absolute
    value within each pair, and the second scales by it so that squaring an outlier cannot overflow.
    """
    measures = {name: finite_or_null(name).cast("double") for name in NUMBER_COLUMNS}
    measures["salary_change_percent"] = comparable_change_percent()
    pairs = list(combinations(sorted(measures), 2))

    def build_scale_sql(column: str, other: str) -> str:
        paired = f"if({other} IS NOT NULL, {column}, NULL)"
        return f"if(min({paired}) < max({paired}), greatest(-min({paired}), max({paired})), NULL)"

    def build_corr_sql(
        a: str, b: str, scale_a: float | None, scale_b: float | None
    ) -> str:
        if scale_a is None or scale_b is None:
            return "max(double(NULL))"
        return f"corr({a} / {scale_a!r}D, {b} / {scale_b!r}D)"

    with cached(records.withColumns(measures).select(*measures)) as measures_df:
        stats_exprs = (
            f"struct(count({a}, {b}), ({build_scale_sql(a, b)}, {build_scale_sql(b, a)}))"
            for a, b in pairs
        )
        counts, scales = zip(*measures_df.selectExpr(*stats_exprs).first())
        correlations = measures_df.selectExpr(
            *(build_corr_sql(*p, *s) for p, s in zip(pairs, scales))
        ).first()
    return create_local_df(
        records.sparkSession,
        [
            (*pair, count, corr)
            for pair, count, corr in zip(pairs, counts, correlations)
        ],
        "measure_a string, measure_b string, records bigint, correlation double",
    )


def status_association(records: DataFrame) -> DataFrame:
    """Compute chi-square and Cramer's V between each attribute and job status."""
    status = col("job_status")
    observed_df = pin(
        records.filter(status.isin(*JOB_STATUSES))
        .unpivot("job_status", _ATTRIBUTES, "attribute", "value")
        .dropna(subset="value")
        .groupBy("attribute", "value")
        .agg(
            F.count("*").alias("row_total"),
            *(count_if(status == label).alias(label) for label in JOB_STATUSES),
        )
    )
    # One row per attribute, so small enough to broadcast.
    marginals_df = observed_df.groupBy("attribute").agg(
        F.sum("row_total").alias("records"),
        F.count("*").alias("values"),
        sum((F.sum(label) > 0).cast("int") for label in JOB_STATUSES).alias("statuses"),
        *(F.sum(label).alias(f"all_{label}") for label in JOB_STATUSES),
    )

    def compute_chi_square_term(label: str) -> Column:
        expected = (
            col("row_total").cast("double") * col(f"all_{label}") / col("records")
        )
        return coalesce(try_divide((col(label) - expected) ** 2, expected), lit(0.0))

    min_dim = least("values", "statuses")
    chi_square = when(
        min_dim > 1, F.sum(sum(map(compute_chi_square_term, JOB_STATUSES)))
    )
    degrees_of_freedom = when(min_dim > 1, (col("values") - 1) * (col("statuses") - 1))
    cramers_v = sqrt(try_divide(chi_square, col("records") * (min_dim - 1)))
    stats_df = (
        observed_df.join(broadcast(marginals_df), "attribute")
        .groupBy("attribute", "records", "values", "statuses")
        .agg(
            chi_square.alias("chi_square"),
            degrees_of_freedom.alias("degrees_of_freedom"),
            cramers_v.alias("cramers_v"),
        )
        .drop("values", "statuses")
    )
    attributes_df = create_local_df(
        records.sparkSession, zip(_ATTRIBUTES), "attribute string"
    )
    return attributes_df.join(stats_df, "attribute", "left").fillna({"records": 0})


def matched_adoption_effect(records: DataFrame) -> DataFrame:
    """Compare productivity under high and low AI adoption in matched strata, per industry.

    Records are stratified by role and experience level. The low-adoption mean is reweighted to the
    high-adoption group's distribution, and strata present in only one group are excluded.
    """
    level = col("ai_adoption_level")
    productivity = col("productivity_change_pct")
    strata_df = (
        records.filter(level.isin("High", "Low") & is_finite(productivity))
        .filter(isnotnull("industry") & isnotnull("job_role"))
        .groupBy("industry", "job_role", experience_level())
        .agg(
            count_if(level == "High").alias("high"),
            count_if(level == "Low").alias("low"),
            F.sum(when(level == "High", productivity)).alias("high_sum"),
            avg(when(level == "Low", productivity)).alias("low_mean"),
        )
        .filter((col("high") > 0) & (col("low") > 0))
    )
    return strata_df.groupBy("industry").agg(
        F.count("*").alias("strata"),
        F.sum("high").alias("high_records"),
        F.sum("low").alias("low_records"),
        (F.sum("high_sum") / F.sum("high")).alias("high_mean"),
        (F.sum(col("low_mean") * col("high")) / F.sum("high")).alias(
            "matched_low_mean"
        ),
    )


def replacement_rules(
    records: DataFrame,
    *,
    max_conditions: int = 3,
    min_replaced: int = 5,
    min_percent_of_replaced: int = 1,
    min_lift: int = 2,
) -> DataFrame:
    """Mine association rules for job replacement that meet the support and lift thresholds."""
    sum_exprs = [F.sum(name).alias(name) for name in ("records", "replaced")]
    counts_df = pin(
        records.groupBy(*_ATTRIBUTES).agg(
            F.count("*").alias("records"), count_if(is_replaced()).alias("replaced")
        )
    )
    total_records, total_replaced = counts_df.agg(
        sum_or_zero("records"), sum_or_zero("replaced")
    ).first()
    min_support = max(min_replaced, -(-total_replaced * min_percent_of_replaced // 100))

    grouping_sets = [
        list(columns)
        for size in range(1, max_conditions + 1)
        for columns in combinations(_ATTRIBUTES, size)
    ]
    condition_count = lit(len(_ATTRIBUTES)) - bit_count(grouping_id())
    candidates_df = (
        _mask_rare_values(counts_df, _ATTRIBUTES, min_support)
        .groupBy(*_ATTRIBUTES)
        .agg(*sum_exprs)
        .groupingSets(grouping_sets, *_ATTRIBUTES)
        .agg(condition_count.alias("conditions"), *sum_exprs)
    )

    antecedent = array_compact(
        array(*(concat(lit(f"{name}="), name) for name in _ATTRIBUTES))
    )
    replaced_count, record_count = (
        col(name).cast("decimal(19,0)") for name in ("replaced", "records")
    )
    confidence = col("replaced") / col("records")
    return candidates_df.filter(
        (col("replaced") >= min_support)
        & (replaced_count * total_records >= record_count * (min_lift * total_replaced))
        & (F.size(antecedent) == col("conditions"))
    ).select(
        array_join(antecedent, ";").alias("profile"),
        "conditions",
        "records",
        "replaced",
        confidence.alias("confidence"),
        try_divide(confidence * total_records, lit(total_replaced)).alias("lift"),
    )


def _mask_rare_values(
    counts_df: DataFrame, attributes: Sequence[str], min_support: int
) -> DataFrame:
    """Null out values with too few replaced records for any rule to reach ``min_support``.

    The threshold is at least a fixed share of all replaced records, which bounds the number of
    values collected to the driver: at 1% there are at most 100 per attribute.
    """
    frequent_rows = (
        counts_df.unpivot("replaced", list(attributes), "attribute", "value")
        .dropna(subset="value")
        .groupBy("attribute", "value")
        .agg(F.sum("replaced").alias("replaced"))
        .filter(col("replaced") >= min_support)
        .collect()
    )
    frequent_values = {
        name: [row.value for row in frequent_rows if row.attribute == name]
        for name in attributes
    }
    return counts_df.withColumns(
        {
            name: when(col(name).isin(values), col(name))
            for name, values in frequent_values.items()
        }
    )
