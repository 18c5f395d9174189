"""Compute centrality on an undirected graph by propagating values until convergence."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwatch.sources.scratch import ScratchTable, scratch_table

_MAX_STEPS = 300

# Absolute residual tolerance. If every equation meets it, it also bounds each value's relative error.
_TOLERANCE = 4e-4
# Additional relative tolerance for hub nodes, whose equations have very large terms.
_HUB_TOLERANCE = 2e-6


def solve_centrality(
    degrees: DataFrame,
    compute_messages: Callable[[DataFrame], DataFrame],
    damping: float,
) -> ScratchTable:
    """Solve `degree * value = 1 + damping * sum of the neighbours' values`, to within 0.05%.

    `degrees` has `(node, degree)` plus any node attributes that `compute_messages` needs, which
    avoids a join per iteration. Given those columns and `value`, `compute_messages` returns
    `(node, amount)` rows that sum to the values of each node's neighbours. The result has `node`
    and `value`, and its `total` metric is the sum of the left-hand sides.

    The graph must be undirected, as the solver uses the conjugate gradient method. In this variant
    (Chronopoulos and Gear, 1989) both inner products are computed while the state is written, so
    each iteration takes one Spark job.
    """
    value = F.col("value")
    residual = F.col("residual")
    degree = F.col("degree")
    scaled_residual = residual / degree
    metrics = {
        "size": F.sum(scaled_residual * residual),
        "curvature": F.sum(scaled_residual * F.col("effect")),
        "n_off": F.count_if(
            F.abs(residual) > _TOLERANCE + _HUB_TOLERANCE * degree * value
        ),
        "total": F.coalesce(F.sum(degree * value), F.lit(0.0)),
    }
    initial_state = {
        "value": 0.0,
        "residual": 1.0,
        "direction": 0.0,
        "direction_effect": 0.0,
    }
    nodes = degrees.withColumns(
        {name: F.lit(initial) for name, initial in initial_state.items()}
    )
    passthrough_aggs = [
        F.max(name).alias(name) for name in nodes.columns if name != "node"
    ]
    matvec = (F.max(residual) - damping * F.sum("amount")).alias("effect")
    state, prev_norm_sq, alpha = None, math.inf, 1.0
    for _ in range(_MAX_STEPS):
        messages = compute_messages(nodes.withColumn("value", scaled_residual))
        by_node = nodes.unionByName(messages, allowMissingColumns=True).groupBy("node")
        prev_state = state
        state = scratch_table(by_node.agg(*passthrough_aggs, matvec), **metrics)
        if prev_state:
            prev_state.drop()
        if not state.metrics["n_off"]:
            return state

        norm_sq = state.metrics["size"]
        curvature = state.metrics["curvature"]
        beta = norm_sq / prev_norm_sq
        prev_norm_sq = norm_sq
        alpha = norm_sq / (curvature - beta * norm_sq / alpha)
        beta_lit = _codegen_safe_literal(beta)
        alpha_lit = _codegen_safe_literal(alpha)
        direction = scaled_residual + beta_lit * F.col("direction")
        direction_matvec = F.col("effect") + beta_lit * F.col("direction_effect")
        updates = value + alpha_lit * direction, residual - alpha_lit * direction_matvec
        nodes = state.rows.withColumns(
            dict(zip(initial_state, (*updates, direction, direction_matvec)))
        )
    raise RuntimeError(
        "the values do not settle; are the links those of an undirected network?"
    )


def _codegen_safe_literal(value: float) -> Column:
    """Return a literal that codegen does not inline, so all iterations reuse one compiled stage.

    Spark inlines numeric literals in generated code but passes array literals by reference. The
    index is always 0, but the optimiser cannot constant-fold it.
    """
    return F.get(F.lit([value]), F.isnull("degree").cast("int"))
