"""DuckDB reference SQL for the challenge queries with exact results, over views named after the tables."""

_FEATURES = "[" + ", ".join(f"c{position}" for position in range(128)) + "]"

_CONFUSION_COUNTS = """count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label < prediction) AS fp,
    count(*) FILTER (label > prediction) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn"""

_DERIVED_METRICS = """tp + fp + fn + tn AS n_rows, (tp + tn) / n_rows AS accuracy,
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
        / n_rows AS weighted_f1,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc"""

CHALLENGES = f"""
WITH challenges AS (
    SELECT 'train' AS dataset, row_id, {_FEATURES} AS features, c128 FROM challenge_train
    UNION ALL SELECT 'test', row_id, {_FEATURES}, c128 FROM challenge_test
), complete AS (
    SELECT *, CASE WHEN c128 = -1 THEN 0 ELSE c128 END AS label FROM challenges WHERE list_count(features) = 128
), usable AS (
    SELECT * FROM complete WHERE label IN (0, 1)
), cells AS (
    SELECT dataset, row_id, label, unnest(range(128)) AS position, CAST(unnest(features) AS BIGINT) AS value
    FROM usable
), weights AS (
    SELECT position, sum(value * (2 * label - 1)) AS weight FROM cells WHERE dataset = 'train' GROUP BY position
), scored AS (
    SELECT dataset, label, CAST(coalesce(sum(weight * value), 0) AS BIGINT) AS score,
        CAST(score > 0 AS INTEGER) AS prediction
    FROM cells LEFT JOIN weights USING (position) GROUP BY dataset, row_id, label
), measured AS (
    SELECT *, {_DERIVED_METRICS} FROM (SELECT dataset, {_CONFUSION_COUNTS} FROM scored GROUP BY dataset)
)
"""

CHALLENGE_QUALITY = CHALLENGES + """
SELECT dataset, 'c' || position AS column_name, count(*) FILTER (value = -1) AS n_minus,
    count(*) FILTER (value = 0) AS n_zero, count(*) FILTER (value = 1) AS n_plus,
    count(row_id) - count(value) AS n_null, count(*) FILTER (value NOT IN (-1, 0, 1)) AS n_other
FROM (SELECT dataset, unnest(range(129)) AS position FROM (SELECT unnest(['train', 'test']) AS dataset))
LEFT JOIN (
    SELECT dataset, row_id, unnest(range(129)) AS position, unnest(features || [c128]) AS value FROM challenges
) USING (dataset, position)
GROUP BY dataset, position
"""

LABELLED_CHALLENGES = "SELECT * EXCLUDE (c128), c128 AS label FROM challenge_train"

RECODED_LABELS = "SELECT row_id, CASE WHEN c128 = -1 THEN 0 ELSE c128 END AS label FROM challenge_train"

ASSEMBLED_FEATURES = CHALLENGES + """
SELECT row_id, CAST(features AS DOUBLE[]) AS features, CAST(label AS DOUBLE) AS label
FROM complete WHERE dataset = 'train'
"""

SAMPLED_ROWS = CHALLENGES + """
SELECT dataset, row_id, c128 FROM challenges
WHERE CAST('0x' || md5('sample:123:' || row_id)[1:8] AS BIGINT) < 0.1 * 4294967296
"""

FEATURE_RULE_METRICS = CHALLENGES + f"""
SELECT 'c' || position AS feature, {_DERIVED_METRICS}
FROM (
    SELECT position, {_CONFUSION_COUNTS}
    FROM (SELECT *, CAST(value > 0 AS INTEGER) AS prediction FROM cells WHERE dataset = 'train') GROUP BY position
)
"""

BASELINE_ACCURACY = CHALLENGES + "SELECT dataset, accuracy FROM measured"

BASELINE_WEIGHTED_F1 = CHALLENGES + "SELECT dataset, weighted_f1 FROM measured"

BASELINE_CLASSIFIER_METRICS = (
    CHALLENGES + "SELECT dataset, tp, fp, fn, tn, accuracy, weighted_f1 FROM measured"
)

# Compute the AUC with the rank-sum formula, giving tied scores their mean rank.
AREA_UNDER_ROC = CHALLENGES + """, ranked AS (
    SELECT dataset, label,
        rank() OVER (PARTITION BY dataset ORDER BY score) + (count(*) OVER (PARTITION BY dataset, score) - 1) / 2 AS r
    FROM scored
)
SELECT dataset, tp + fn AS n_positive, fp + tn AS n_negative, auc,
    (rank_sum - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc_score
FROM measured JOIN (SELECT dataset, sum(r * label) AS rank_sum FROM ranked GROUP BY dataset) USING (dataset)
"""

ROC_CURVE = CHALLENGES + """
SELECT score AS threshold, CAST(sum(sum(label)) OVER from_top AS BIGINT) AS tp,
    CAST(sum(sum(1 - label)) OVER from_top AS BIGINT) AS fp,
    tp / nullif(sum(sum(label)) OVER (), 0) AS tpr, fp / nullif(sum(sum(1 - label)) OVER (), 0) AS fpr
FROM scored WHERE dataset = 'test' GROUP BY score WINDOW from_top AS (ORDER BY score DESC)
"""
