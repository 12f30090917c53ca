"""Mix sources to target weights using weighted sampling without replacement.

Based on Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006). Each source
first contributes as many full epochs as fit its target. To fill the remainder, each document gets
an exponential sampling key divided by its quality, and documents are selected in key order until
their cumulative size reaches the target.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    nanvl,
    regexp_count,
    regexp_replace,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from staffmart.llm.words import WORD_PATTERN
from staffmart.operators.joins import lookup_join, null_safe_join
from staffmart.operators.ordering import with_running_total
from staffmart.runtime import materialize_as_table

_MIN_QUALITY = 1e-9


def word_count(text_col: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def prose_ratio(text_col: str = "text") -> Column:
    """Return the fraction of characters that are letters or whitespace, a cheap quality weight."""
    non_prose_length = length(regexp_replace(text_col, r"[\p{L}\s]+", ""))
    return 1 - try_divide(non_prose_length, length(text_col))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target``, and the number of ``copies`` to emit.

    ``weights`` has a ``weight`` per ``source``; null is treated as a regular source. The budget,
    ``budget_share`` of the total corpus size, is allocated to sources by weight. Each target is
    capped at ``max_epochs`` times the source size, and the excess is redistributed to the other
    sources. A source's sampled size is within half a document of its target. ``size`` defaults to
    the word count and ``quality`` to :func:`prose_ratio`.

    Every row is returned, and sampling is deterministic for a given seed regardless of
    partitioning. Sources without a positive weight contribute nothing. A null or negative size
    counts as 0, and documents without a positive quality are sampled last. Rows with the same
    source, id, size and quality are sampled together as one document. Existing columns with the
    output names are overwritten. ``docs`` is scanned twice.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget cannot be negative, and a source needs room for some epochs"
        )
    quality = (prose_ratio() if quality is None else quality).cast("double")
    rows = docs.select(
        "source",
        greatest(word_count() if size is None else size, lit(0))
        .cast("long")
        .alias("size"),
        greatest(nanvl(quality, lit(0.0)), lit(_MIN_QUALITY)).alias("quality"),
        struct("*").alias("row"),
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "row.doc_id", "size"), 12)
    rows = rows.withColumn("key", -log((hash_bits + 0.5) / 2.0**52) / col("quality"))

    key_sizes = rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
    running_totals = with_running_total(key_sizes, ["source"], "key", "size")
    sizes = running_totals.groupBy("source").agg(F.max("total").alias("source_size"))
    targets = materialize_as_table(
        _compute_source_targets(sizes, weights, budget_share, max_epochs)
    )

    remainder = col("target") - col("epochs") * col("source_size")
    cutoff_keys = (
        lookup_join(running_totals, targets, ["source"])
        .filter(col("below") + col("size") / 2 < remainder)
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    source_plans = materialize_as_table(
        null_safe_join(targets, cutoff_keys, ["source"], "left")
    )
    extra_copy = when(col("key") <= col("last_key"), 1).otherwise(0)
    row = col("row")
    for name in ("size", "source_size", "target"):
        row = row.withField(name, col(name))
    planned = row.withField("copies", (col("epochs") + extra_copy).cast("int"))
    return (
        lookup_join(rows, source_plans, ["source"])
        .select(planned.alias("row"))
        .select("row.*")
    )


def expand_mix_plan(mix_plan: DataFrame) -> DataFrame:
    """Repeat each planned row ``copies`` times, adding a zero-based ``epoch`` column."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return mix_plan.filter(col("copies") > 0).withColumn("epoch", epochs)


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Return each source's ``source_size``, its ``target`` and the full ``epochs`` that fit it."""
    valid_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    weights = weights.groupBy("source").agg(F.sum(valid_weight).alias("weight"))
    sources = materialize_as_table(
        null_safe_join(sizes, weights, ["source"], "left").fillna({"weight": 0})
    )

    # The size per unit of weight only increases as sources hit their cap, so the loop terminates.
    cap = max_epochs * col("source_size")
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = size_per_weight * col("weight") > cap
        num_capped, next_size_per_weight = sources.agg(
            count_if(is_capped),
            try_divide(
                F.sum("source_size") * budget_share
                - F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, col("weight"))),
            ),
        ).first()
        if num_capped == prev_num_capped or next_size_per_weight is None:
            break
        size_per_weight = max(size_per_weight, next_size_per_weight)
        prev_num_capped = num_capped

    target = least(size_per_weight * col("weight"), cap)
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )
