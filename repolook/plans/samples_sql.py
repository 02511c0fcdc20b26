"""Reference SQL (DuckDB dialect) for the sample-monitor plans."""

PARSED = r"""
WITH s AS (SELECT DISTINCT ON (line_id) * FROM sample_lines),
h AS (SELECT *, strpos(value, '#') AS hp FROM s),
f AS (SELECT *, list_transform(string_split(substr(value, 1, hp - 1), ','), lambda x: trim(x)) AS feats,
             trim(substr(value, hp + 1)) AS lab FROM h),
g AS (SELECT *, list_append(feats, lab) AS fields FROM f),
v AS (SELECT *,
        list_bool_and(list_transform(fields, lambda x:
          regexp_full_match(x, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)'))) AS numeric,
        list_transform(fields, lambda x: TRY_CAST(x AS DOUBLE)) AS vals
      FROM g),
p AS (SELECT line_id, producer_id, recv_at, value, feats, vals,
        CASE WHEN hp = 0 THEN 'no_label'
             WHEN NOT numeric THEN 'not_number'
             WHEN list_bool_or(list_transform(vals, lambda y: y IS NULL OR isnan(y) OR isinf(y))) THEN 'not_finite'
             WHEN len(feats) <> 4 THEN 'dimension' END AS error
      FROM v),
parsed AS (SELECT line_id, producer_id, recv_at,
             CASE WHEN error IS NULL THEN vals[1:4] END AS features,
             CASE WHEN error IS NULL THEN vals[5] END AS label, error,
             CAST(timezone('UTC', recv_at) AS DATE) AS day, epoch_us(recv_at) AS recv_us
           FROM p),
ok AS (SELECT *, features[1] AS x1, features[2] AS x2, features[3] AS x3, features[4] AS x4, label AS y
       FROM parsed WHERE error IS NULL),
models AS (SELECT model_id, weights[1] AS w1, weights[2] AS w2, weights[3] AS w3, weights[4] AS w4, bias
           FROM linear_models WHERE len(weights) = 4 AND bias IS NOT NULL)
"""

PARSE_SAMPLES = PARSED + "SELECT line_id, producer_id, recv_at, features, label, error FROM parsed"

BATCH_GRADIENT = PARSED + """
SELECT timezone('UTC', make_timestamp(recv_us - (recv_us % 2000000))) AS batch_start, count(*) AS n,
       [avg(-y * x1), avg(-y * x2), avg(-y * x3), avg(-y * x4)] AS grad_w, avg(-y) AS grad_b, avg(y * y) / 2 AS loss
FROM ok GROUP BY 1"""

GRADIENT_STREAM = BATCH_GRADIENT

BATCH_GRADIENT_BY_MODEL = PARSED + """,
e AS (SELECT m.model_id, o.day, o.x1, o.x2, o.x3, o.x4,
             m.w1 * o.x1 + m.w2 * o.x2 + m.w3 * o.x3 + m.w4 * o.x4 + m.bias - o.y AS e
      FROM ok o, models m)
SELECT model_id, day, count(*) AS n, [avg(e * x1), avg(e * x2), avg(e * x3), avg(e * x4)] AS grad_w,
       avg(e) AS grad_b, avg(e * e) / 2 AS loss
FROM e GROUP BY 1, 2"""

BEST_MODEL_PER_DAY = PARSED + """,
e AS (SELECT m.model_id, o.day, m.w1 * o.x1 + m.w2 * o.x2 + m.w3 * o.x3 + m.w4 * o.x4 + m.bias - o.y AS e
      FROM ok o, models m),
l AS (SELECT model_id, day, avg(e * e) / 2 AS loss FROM e GROUP BY 1, 2)
SELECT day, arg_min(model_id, [loss, model_id]) AS model_id, min(loss) AS loss, count(*) AS n_models
FROM l GROUP BY day"""

LINEAR_RESIDUALS = PARSED + """,
m AS (SELECT weights[1] AS w1, weights[2] AS w2, weights[3] AS w3, weights[4] AS w4, bias FROM linear_models
      WHERE model_id = 2),
r AS (SELECT o.*, m.w1 * x1 + m.w2 * x2 + m.w3 * x3 + m.w4 * x4 + m.bias AS prediction FROM ok o, m)
SELECT line_id, prediction, prediction - y AS residual,
       [(prediction - y) * x1, (prediction - y) * x2, (prediction - y) * x3, (prediction - y) * x4] AS grad_w,
       (prediction - y) * (prediction - y) / 2 AS half_sq_error
FROM r"""

RESIDUAL_OUTLIERS = PARSED + """,
m AS (SELECT weights[1] AS w1, weights[2] AS w2, weights[3] AS w3, weights[4] AS w4, bias FROM linear_models
      WHERE model_id = 2),
r AS (SELECT o.line_id, o.producer_id, o.recv_at, m.w1 * x1 + m.w2 * x2 + m.w3 * x3 + m.w4 * x4 + m.bias - y AS residual
      FROM ok o, m)
SELECT * FROM r WHERE abs(residual) > 2.0"""

FEATURE_SUMS = PARSED + """
SELECT producer_id, count(*) AS n, [sum(x1), sum(x2), sum(x3), sum(x4)] AS feature_sum, sum(y) AS label_sum,
       sum(y * y) AS label_sq_sum
FROM ok GROUP BY 1"""

SAMPLE_FEATURE_STATS = PARSED + """
SELECT 'x1' AS variable, count(*) AS n, avg(x1) AS mean, stddev_samp(x1) AS stddev, min(x1) AS min, max(x1) AS max FROM ok
UNION ALL SELECT 'x2', count(*), avg(x2), stddev_samp(x2), min(x2), max(x2) FROM ok
UNION ALL SELECT 'x3', count(*), avg(x3), stddev_samp(x3), min(x3), max(x3) FROM ok
UNION ALL SELECT 'x4', count(*), avg(x4), stddev_samp(x4), min(x4), max(x4) FROM ok
UNION ALL SELECT 'y', count(*), avg(y), stddev_samp(y), min(y), max(y) FROM ok"""

SAMPLE_BATCH_COUNTS = PARSED + """
SELECT timezone('UTC', make_timestamp(recv_us - (recv_us % 2000000))) AS batch_start, count(*) AS n_lines,
       count(*) FILTER (WHERE error IS NULL) AS n_accepted, count(*) FILTER (WHERE error IS NOT NULL) AS n_rejected
FROM parsed GROUP BY 1"""

PRODUCER_REJECT_RATES = PARSED + """
SELECT producer_id, day, count(*) AS n_lines, count(error) AS n_rejected,
       count(*) FILTER (WHERE error = 'no_label') AS n_no_label,
       count(*) FILTER (WHERE error = 'not_number') AS n_not_number,
       count(*) FILTER (WHERE error = 'not_finite') AS n_not_finite,
       count(*) FILTER (WHERE error = 'dimension') AS n_dimension,
       count(error) / count(*) AS reject_share
FROM parsed GROUP BY 1, 2"""
