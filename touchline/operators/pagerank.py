"""Weighted PageRank, run to convergence."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stack, when

from touchline.functions.numbers import sum_or_zero
from touchline.runtime import materialize

DAMPING = 0.85
TOLERANCE = 1e-10
STEPS_PER_JOB = 5
# After these jobs the residual error decays mostly by the damping factor, so the limit can be extrapolated.
EXTRAPOLATED_JOBS = (3, 6, 9)


def page_rank(
    links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return one row per ``node`` with its ``incoming`` and ``outgoing`` link counts and PageRank ``score``.

    ``links`` has one row per link, with ``source`` and ``target``; parallel links add weight. A dangling
    node (no outgoing links) distributes its score across all nodes, and the scores sum to 1.

    Links are first aggregated into weighted edges, the only step that scales with the number of links.
    Each job then runs several join-and-sum iterations and materializes the result, until the total
    absolute change in scores over a job is below ``tolerance``.
    """
    edges = materialize(
        links.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    weight = col("weight")
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "target", weight, zero, "source", zero, weight)
    nodes = materialize(
        edges.select(endpoints.alias("node", "incoming", "outgoing"))
        .groupBy("node")
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )
    out_degrees = nodes.select(col("node").alias("source"), "outgoing")
    transitions = edges.join(out_degrees, "source").select(
        "source", "target", (weight / col("outgoing")).alias("share")
    )
    transitions = materialize(transitions)
    num_nodes = max(nodes.count(), 1)

    scores = nodes.withColumns({"score": lit(1 / num_nodes), "before": lit(0.0)})
    for job in count(1):
        score = col("score")
        dangling_score = when(col("outgoing") == 0, col("score"))
        total_mass, dangling_mass, delta = scores.agg(
            *map(sum_or_zero, [score, dangling_score, F.abs(score - scores.before)])
        ).first()
        scores = scores.select(*nodes.columns, (score / total_mass).alias("score"))
        if delta < tolerance:
            return scores
        # The contribution from teleportation and dangling nodes is held constant within a job.
        base_score = (1 - damping + damping * dangling_mass / total_mass) / num_nodes
        next_scores = scores.select("node", "score")
        for _ in range(STEPS_PER_JOB):
            contributions = transitions.join(
                next_scores.toDF("source", "score"), "source", "left"
            ).fillna({"score": base_score})
            next_scores = contributions.groupBy("target").agg(
                base_score + damping * F.sum(col("share") * score)
            )
        joined = scores.withColumnRenamed("score", "before").join(
            next_scores.toDF("node", "score"), "node", "left"
        )
        scores = materialize(joined.fillna({"score": base_score}))
        if job in EXTRAPOLATED_JOBS:
            decay = damping**STEPS_PER_JOB
            scores = scores.withColumn(
                "score", (score - decay * scores.before) / (1 - decay)
            )
