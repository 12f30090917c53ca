"""Estimate the effects of job role and industry on pay."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, exp, lit, ln

from staffmart.functions.numbers import is_positive, sum_or_zero
from staffmart.operators.iteration import Links
from staffmart.runtime import pin

_ATTRIBUTES = ["job_role", "industry"]


def role_industry_factors(
    records: DataFrame, penalty: float = 10.0, tolerance: float = 1e-10
) -> DataFrame:
    """Estimate a pay multiplier for each role and industry by ridge regression on log salaries.

    The count and sum per (role, industry) pair are sufficient statistics, so the records are
    scanned only once. Each effect is within ``tolerance`` of the exact solution.
    """
    pair_stats = pin(
        records.dropna(subset=_ATTRIBUTES)
        .filter(is_positive("salary_after_ai"))
        .groupBy(*_ATTRIBUTES)
        .agg(count("*").alias("records"), F.sum(ln("salary_after_ai")).alias("log_pay"))
    )
    mean_log_pay = pair_stats.agg(F.sum("log_pay") / F.sum("records")).first()[0] or 0.0
    nodes = pin(
        pair_stats.unpivot(["records", "log_pay"], _ATTRIBUTES, "attribute", "label")
        .groupBy("attribute", "label")
        .agg(
            _node_id(col("attribute"), "label").alias("node"),
            F.sum("records").alias("records"),
            (F.sum("records") + penalty).alias("diagonal"),
            F.sum(col("log_pay") - col("records") * mean_log_pay).alias("residual"),
        )
    )
    role, industry = (_node_id(lit(name), name) for name in _ATTRIBUTES)
    edges = pair_stats.select(role, industry, "records").union(
        pair_stats.select(industry, role, "records")
    )

    # The penalty is a lower bound on the eigenvalues, so error <= residual norm / penalty.
    effects = _conjugate_gradients(
        nodes.select("node", "diagonal", "residual"),
        Links(nodes, edges.toDF("source", "target", "weight")),
        tolerance * penalty,
    )
    return nodes.join(effects, "node").select(
        "attribute", "label", "records", exp("effect").alias("pay_factor")
    )


def _node_id(attribute: Column, category_col: str) -> Column:
    return concat(attribute, lit("="), category_col)


def _conjugate_gradients(
    nodes: DataFrame, links: Links, max_residual_norm: float
) -> DataFrame:
    """Solve ``(diagonal + links) @ effect = residual`` with a Jacobi preconditioner.

    The Chronopoulos and Gear (1989) variant needs only one global reduction per iteration.
    """
    residual = col("residual")
    z = col("residual") / col("diagonal")
    az = col("linked") + residual
    state = nodes.withColumns(dict.fromkeys(("effect", "direction", "image"), lit(0.0)))
    alpha, prev_r_dot_z = 1.0, math.inf
    while True:
        state = pin(links.gather(state, "residual / diagonal", "linked"))
        dot_products = map(sum_or_zero, (residual * residual, residual * z, az * z))
        r_dot_r, r_dot_z, az_dot_z = state.agg(*dot_products).first()
        if math.sqrt(r_dot_r) <= max_residual_norm:
            return state.select("node", "effect")
        beta = r_dot_z / prev_r_dot_z
        alpha = r_dot_z / (az_dot_z - beta * r_dot_z / alpha)
        prev_r_dot_z = r_dot_z
        p = z + beta * col("direction")
        ap = az + beta * col("image")
        state = state.withColumns(
            {
                "direction": p,
                "image": ap,
                "effect": col("effect") + alpha * p,
                "residual": residual - alpha * ap,
            }
        ).drop("linked")
