"""The scoring and evaluation queries for the reference models, in DuckDB SQL."""

SCORED_ROWS = """
    SELECT *, 2.1e0 * x[1] + 0.4e0 * x[2] - 0.5e0 * x[3] + 1 AS prediction,
           2.7e0 * x[1] - 2.3e0 * x[2] + 0.3e0 * x[3] + 1 AS margin,
           1 / (1 + exp(-margin)) AS probability
    FROM (SELECT *, CASE WHEN len(features) = 3 AND len([v FOR v IN features IF isfinite(v)]) = 3
                         THEN features END AS x
          FROM feature_rows)
"""

_LABELLED_SCORES = f"""
    SELECT segment, outcome, round(margin, 6) + 0 AS score
    FROM ({SCORED_ROWS}) WHERE x IS NOT NULL AND outcome IN (0, 1)
"""

LINEAR_PREDICTIONS = f"SELECT row_id, label, prediction FROM ({SCORED_ROWS})"

LOGISTIC_PROBABILITIES = f"SELECT row_id, soft_label, probability FROM ({SCORED_ROWS})"

SEGMENT_SCORES = f"""
    SELECT segment, count(*) AS n_rows, count(x) AS n_scored,
           avg(prediction) AS mean_prediction, avg(probability) AS mean_probability
    FROM ({SCORED_ROWS}) GROUP BY segment
"""

MEAN_GRADIENTS = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, unnest(['x1', 'x2', 'x3', 'bias']) AS term, count(*) AS n_used,
           unnest([avg(x[1] * r), avg(x[2] * r), avg(x[3] * r), avg(r)]) AS gradient
    FROM (SELECT x, {residual} AS r FROM ({SCORED_ROWS}) WHERE x IS NOT NULL AND {has_valid_label})
    """
    for model, residual, has_valid_label in (
        ("linear", "prediction - label", "isfinite(label)"),
        ("logistic", "probability - soft_label", "soft_label BETWEEN 0 AND 1"),
    )
)

ROC_AUC_BY_SEGMENT = f"""
    SELECT segment, count(*) FILTER (outcome = 1) AS n_positive,
           count(*) FILTER (outcome = 0) AS n_negative,
           (sum(outcome * mid_rank) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY segment ORDER BY score)
                    + (count(*) OVER (PARTITION BY segment, score) - 1) / 2 AS mid_rank
          FROM ({_LABELLED_SCORES}))
    GROUP BY segment
"""

ROC_CURVE = f"""
    SELECT row_number() OVER higher AS point, score,
           (sum(positives) OVER higher)::BIGINT AS true_positives,
           (sum(negatives) OVER higher)::BIGINT AS false_positives,
           true_positives / nullif(sum(positives) OVER (), 0) AS tpr,
           false_positives / nullif(sum(negatives) OVER (), 0) AS fpr
    FROM (SELECT score, sum(outcome) AS positives, sum(1 - outcome) AS negatives
          FROM ({_LABELLED_SCORES}) GROUP BY score)
    WINDOW higher AS (ORDER BY score DESC)
"""
