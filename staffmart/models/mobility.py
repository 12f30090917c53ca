"""PageRank of job roles over the graph of employee role transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from staffmart.functions.numbers import sum_or_zero
from staffmart.operators.changes import CHANGE_ORDER, upserts
from staffmart.operators.frames import union_all
from staffmart.operators.iteration import Links
from staffmart.operators.ordering import with_previous_row
from staffmart.runtime import pin

_STEPS_PER_CHECKPOINT = 6


def count_role_transitions(changes: DataFrame) -> DataFrame:
    """Count transitions (``moves``) per ``from_role`` and ``to_role`` pair in the change feed."""
    role_history = (
        upserts(changes)
        .dropna(subset=["employee_id", "job_role"])
        .select("employee_id", *CHANGE_ORDER, "job_role")
        .distinct()
    )
    return (
        with_previous_row(role_history, ["employee_id"], CHANGE_ORDER, ["job_role"])
        .select(
            col("previous.job_role").alias("from_role"),
            col("job_role").alias("to_role"),
        )
        .filter(col("from_role") != col("to_role"))
        .groupBy("from_role", "to_role")
        .agg(count("*").alias("moves"))
    )


def stationary_role_distribution(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute each role's weighted PageRank from the output of :func:`count_role_transitions`."""
    edges = pin(
        transitions.select("from_role", "to_role", "moves").toDF(
            "source", "target", "weight"
        )
    )
    endpoint_weights = [
        edges.select(col(endpoint).alias("node"), col("weight").alias(name))
        for endpoint, name in (("target", "moves_in"), ("source", "moves_out"))
    ]
    roles = pin(
        union_all(endpoint_weights)
        .groupBy("node")
        .agg(
            sum_or_zero("moves_in").alias("moves_in"),
            sum_or_zero("moves_out").alias("moves_out"),
        )
    )
    transition_probs = edges.join(roles, col("source") == col("node")).select(
        "source", "target", (damping * col("weight") / col("moves_out")).alias("weight")
    )
    teleport_prob = (
        when(col("moves_out") > 0, 1 - damping).otherwise(1.0).alias("jump_chance")
    )
    ranks = _solve_stationary(
        roles.select("node", teleport_prob), Links(roles, transition_probs), tolerance
    )
    return roles.join(ranks, "node").withColumnRenamed("node", "job_role")


def _solve_stationary(roles: DataFrame, links: Links, tolerance: float) -> DataFrame:
    """Solve ``visits = 1 + links @ visits`` and normalize to get the stationary distribution.

    Between checkpoints, visits are rescaled to balance teleport inflow and outflow. This removes
    the slowest-decaying error component.
    """
    state = roles.withColumn("visits", 1 / col("jump_chance"))
    while True:
        state = state.withColumn("before", col("visits"))
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = links.gather(state, "visits", "arriving").selectExpr(
                "node", "jump_chance", "before", "arriving + 1 AS visits"
            )
        state = pin(state)
        total, l1_delta, mean_teleports = state.agg(
            F.sum("visits"),
            F.sum(F.abs(col("visits") - col("before"))),
            avg(col("visits") * col("jump_chance")),
        ).first()
        if total is None or l1_delta <= tolerance * total:
            return state.select("node", (col("visits") / total).alias("long_run_share"))
        state = state.withColumn("visits", col("visits") / mean_teleports)
