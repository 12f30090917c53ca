"""Fuzzy-match each label to its best target within edit distance two, without a cross join.

Signatures act as blocking keys: a label is compared with a target only if they share one, and
strings within two edits always do.

* Short strings: deleting at most two characters from each yields a common string. The number of
  deletion signatures is quadratic in the length.
* Long strings: two edits affect at most two of a target's quarters, and shift the others by at most
  two positions (based on Li et al., "Pass-Join", 2011). A signature hashes everything outside the
  chosen quarters.

A signature shared by many targets is not selective, so it is refined using the quarters it
excluded, the *remainder* (column ``rest``). Two chosen quarters have one edit each, so a remainder
never has more than two segments. Segments shrink fourfold per iteration, and a region where many
targets differ gives each of them a number of signatures proportional to its length.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    isnull,
    least,
    levenshtein,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from staffmart.operators.frames import union_all
from staffmart.operators.joins import lookup_join, lookup_join_for
from staffmart.runtime import materialize_as_table, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2

_QUARTERS = 4
_SHORT_TEXT_LENGTH = 64
_SHORT_REMAINDER_LENGTH = 8
_SKEW_THRESHOLD = 16


def find_closest_targets(
    labels: DataFrame, targets: DataFrame, min_ratio: int
) -> DataFrame:
    """Find each label's best target within two edits with at least ``min_ratio`` times its weight.

    Both inputs need a unique, non-null ``text`` and a positive ``weight``. Edits apply to single
    code points. Targets are ranked by lowest distance, then highest weight, then text order.
    The result has ``label``, ``target``, ``distance``, ``label_weight`` and ``target_weight``.
    """
    sort_key = struct("distance", (-col("target_weight")).alias("lightness"), "target")
    return (
        candidate_pairs(labels, targets)
        .filter(col("target_weight") >= col("label_weight") * min_ratio)
        .withColumn("distance", levenshtein("label", "target", MAX_EDIT_DISTANCE))
        .filter(col("distance") >= 0)
        .groupBy("label", "label_weight")
        .agg(
            min_by(struct("target", "distance", "target_weight"), sort_key).alias(
                "best"
            )
        )
        .select(
            "label",
            "best.target",
            "best.distance",
            "label_weight",
            "best.target_weight",
        )
    )


def candidate_pairs(labels: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct ``label`` and ``target`` pairs that share a signature, with weights."""
    labels = _with_ids(labels)
    targets = _with_ids(targets)
    probes, index = _signatures(labels, targets)
    # Force a sort-merge join: Spark's size estimate ignores the number of signatures per string.
    index = index.toDF("target_id", "signature").hint("merge")
    matches = (
        probes.toDF("label_id", "signature").join(index, "signature").drop("signature")
    )
    pairs = materialize_as_table(
        matches.distinct().repartition(get_shuffle_partitions(matches.sparkSession))
    )
    for side, texts in (("label", labels), ("target", targets)):
        renamed = texts.toDF(f"{side}_id", side, f"{side}_weight")
        pairs = lookup_join(pairs, renamed, [f"{side}_id"], "inner").drop(f"{side}_id")
    return pairs


def _with_ids(texts: DataFrame) -> DataFrame:
    """Repartition and add a unique ``id``, so signature rows need not carry the full text."""
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "text"
    )
    row_id = monotonically_increasing_id().alias("id")
    return materialize_as_table(repartitioned.select(row_id, "text", "weight"))


def _signatures(labels: DataFrame, targets: DataFrame) -> list[DataFrame]:
    """Return the distinct ``id`` and ``signature`` pairs for the labels and for the targets."""
    initial_columns = {"rest": col("text"), "signature": lit(0).cast("long")}
    short_labels = [
        labels.filter(
            F.length("text") <= _SHORT_TEXT_LENGTH + MAX_EDIT_DISTANCE
        ).withColumns(initial_columns)
    ]
    short_targets = [
        targets.filter(F.length("text") <= _SHORT_TEXT_LENGTH).withColumns(
            initial_columns
        )
    ]
    labels = _long_texts(labels, slack=MAX_EDIT_DISTANCE)
    targets = _long_texts(targets, slack=0)
    probes = []
    index = []
    is_short = col("length") <= _SHORT_REMAINDER_LENGTH
    while True:
        labels = _refine_signatures(labels.filter(~is_short), slack=1)
        targets = _refine_signatures(targets.filter(~is_short), slack=0)
        hot_signatures = materialize_as_table(
            targets.groupBy("signature").count().filter(col("count") > _SKEW_THRESHOLD)
        )
        join = lookup_join_for(hot_signatures)
        probes.append(labels)
        index.append(
            join(
                targets.select("id", "signature"),
                hot_signatures,
                ["signature"],
                "left_anti",
            )
        )
        if hot_signatures.isEmpty():
            break
        labels = materialize_as_table(
            join(labels, hot_signatures, ["signature"], "left_semi")
        )
        targets = materialize_as_table(
            join(targets, hot_signatures, ["signature"], "left_semi")
        )
        short_labels.append(labels.filter(is_short))
        short_targets.append(targets.filter(is_short))

    probes.append(_deletion_signatures(union_all(short_labels)))
    index.append(_best_per_pattern(_deletion_signatures(union_all(short_targets))))
    return [
        union_all(df.select("id", "signature") for df in dfs).distinct()
        for dfs in (probes, index)
    ]


def _best_per_pattern(signatures: DataFrame) -> DataFrame:
    """Keep the top-ranked target among those that differ only in their deleted characters.

    Matching through this signature takes the same number of edits for all of them, so the others
    cannot be a label's best match. This bounds the candidates per label, however many targets are
    similar.
    """
    # These targets differ only in their remainders, so sorting by remainder equals sorting by text.
    best_id = min_by("id", struct(-col("weight"), "rest"))
    return signatures.groupBy("signature", "deleted").agg(best_id.alias("id"))


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _delete_char(text: Column, position_col: str) -> Column:
    """Delete the character at a 1-based position. Position 0 deletes nothing."""
    position = col(position_col)
    return concat(substr(text, lit(1), position - 1), substr(text, position + 1))


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Generate a signature for each choice of up to two ``deleted`` positions in the remainder."""
    deletion_variant = _delete_char(_delete_char(col("rest"), "later"), "earlier")
    return (
        texts.withColumn("later", _explode_range(0, F.length("rest")))
        .withColumn("earlier", _explode_range(0, greatest(col("later") - 1, lit(0))))
        .select(
            "id",
            "weight",
            "rest",
            xxhash64("signature", deletion_variant).alias("signature"),
            struct("earlier", "later").alias("deleted"),
        )
    )


def _long_texts(texts: DataFrame, slack: int) -> DataFrame:
    """Emit each text as a one-segment remainder per long target ``length`` within ``slack``."""
    return (
        texts.withColumn(
            "length", _explode_range(F.length("text") - slack, F.length("text") + slack)
        )
        .filter(col("length") > _SHORT_TEXT_LENGTH)
        .select(
            "id",
            "weight",
            col("length").cast("long").alias("signature"),
            col("text").alias("rest"),
            "length",
            lit(None).cast("int").alias("border"),
            (F.length("text") - col("length")).alias("shift"),
        )
    )


def _quarter_bounds(start: Column, end: Column, quarter: Column) -> list[Column]:
    """Return the start and end offsets of a segment's 0-based ``quarter``."""
    return [
        start + floor((end - start) * (quarter + n) / _QUARTERS).cast("int")
        for n in (0, 1)
    ]


def _refine_signatures(remainders: DataFrame, slack: int) -> DataFrame:
    """Generate a new signature and remainder for each choice of quarters containing the edits.

    A target's remainder has ``length`` characters, and its second segment, if any, starts at
    ``border``. A label's first segment is ``shift`` characters longer than the target's. With two
    segments, each may differ in length by up to ``slack``: one for a label's single edit, zero for
    a target.
    """
    length, first, second, shift = map(col, ("length", "first", "second", "shift"))
    is_single_segment = isnull("border")
    length_diff = col("surplus")
    should_split = is_single_segment & (first < second)
    stays_single = is_single_segment & (first == second)
    start, end = _quarter_bounds(lit(0), coalesce("border", length), first)
    next_start, next_end = _quarter_bounds(coalesce("border", lit(0)), length, second)
    next_start = greatest(next_start, end)
    min_shift = when(
        should_split, greatest(length_diff - slack, lit(-slack))
    ).otherwise(shift)
    max_shift = when(should_split, least(length_diff + slack, lit(slack))).otherwise(
        shift
    )
    offsets = (
        lit(0),
        start,
        end + shift,
        next_start + shift,
        next_end + length_diff,
        length + length_diff,
    )
    prefix, segment, middle, next_segment, suffix = (
        substr("rest", low + 1, high - low) for low, high in pairwise(offsets)
    )
    return (
        remainders.withColumn("surplus", F.length("rest") - length)
        .withColumn("first", _explode_range(0, _QUARTERS - 1))
        .withColumn(
            "second",
            _explode_range(when(is_single_segment, first).otherwise(0), _QUARTERS - 1),
        )
        .withColumn("shift", _explode_range(min_shift, max_shift))
        .filter((start <= end + shift) & (next_start + shift <= next_end + length_diff))
        .select(
            "id",
            "weight",
            xxhash64("signature", first, second, prefix, middle, suffix).alias(
                "signature"
            ),
            concat(segment, next_segment).alias("rest"),
            (end - start + next_end - next_start).alias("length"),
            when(~stays_single, end - start).alias("border"),
            "shift",
        )
    )
