"""DuckDB SQL stating id codes, the training table, class weights and evaluation metrics."""

from stopwise.operators.delays_sql import LABELLED_CTES
from stopwise.operators.features import FEATURES

CODES_CTES = LABELLED_CTES + """,
rd AS (SELECT route_id, CAST(row_number() OVER (ORDER BY route_id) - 1 AS INTEGER) AS code, n AS freq
       FROM (SELECT route_id, count(*) AS n FROM events WHERE route_id IS NOT NULL GROUP BY route_id)),
sd AS (SELECT stop_id, CAST(row_number() OVER (ORDER BY stop_id) - 1 AS INTEGER) AS code, n AS freq
       FROM (SELECT stop_id, count(*) AS n FROM events WHERE stop_id IS NOT NULL GROUP BY stop_id)),
coded AS (
  SELECT l.*, coalesce(rd.code, -1) AS route_id_code, coalesce(sd.code, -1) AS stop_id_code,
    CAST(coalesce(rd.freq, 0) AS BIGINT) AS route_freq, CAST(coalesce(sd.freq, 0) AS BIGINT) AS stop_freq,
    l.stop_sequence AS stop_sequence_f,
    CAST(coalesce(trip_length_category = 'medium', false) AS INTEGER) AS trip_length_medium,
    CAST(coalesce(trip_length_category = 'long', false) AS INTEGER) AS trip_length_long,
    CAST(coalesce(trip_length_category = 'very_long', false) AS INTEGER) AS trip_length_very_long
  FROM labelled l LEFT JOIN rd ON l.route_id = rd.route_id LEFT JOIN sd ON l.stop_id = sd.stop_id)"""

ID_CODES_FREQUENCIES_SQL = "WITH " + CODES_CTES + """
SELECT trip_id, stop_sequence, route_id_code, stop_id_code, route_freq, stop_freq FROM coded"""

_FEATURE_LIST = ", ".join(f"coalesce(CAST({f} AS DOUBLE), 0.0) AS {f}" for f in FEATURES)

TRAINING_TABLE_SQL = "WITH " + CODES_CTES + f"""
SELECT trip_id, stop_sequence, {_FEATURE_LIST}, CAST(delay_target AS INTEGER) AS delay_target FROM coded"""

ALIGN_FEATURES_SQL = "WITH " + CODES_CTES + """
SELECT trip_id, stop_sequence, [""" + ", ".join(f"coalesce(CAST({f} AS DOUBLE), 0.0)" for f in FEATURES) + """] AS features
FROM coded"""

CLASS_WEIGHTS_SQL = "WITH " + LABELLED_CTES + """,
c AS (SELECT count(*) FILTER (WHERE delay_target = 0) AS n0, count(*) FILTER (WHERE delay_target = 1) AS n1 FROM labelled)
SELECT 0 AS delay_target, n0 AS n, 1.0 AS weight FROM c
UNION ALL
SELECT 1, n1, CASE WHEN n0 = 0 OR n1 = 0 THEN 1.0 ELSE n0 / n1 END FROM c"""

PAIRS_CTES = LABELLED_CTES + """,
cuts AS (SELECT quantile_cont(total_stops, 0.5) AS median_stops,
                quantile_cont(dwell_time_seconds, 0.75) AS dwell_p75 FROM events),
pairs AS (
  SELECT CASE WHEN e.is_peak_hour = 1 AND e.is_bus = 1 AND e.total_stops > c.median_stops
              AND e.dwell_time_seconds > c.dwell_p75 THEN 0.15 * 3
         WHEN (e.is_peak_hour = 1 AND e.is_bus = 1)
              OR (e.total_stops > c.median_stops AND e.dwell_time_seconds > c.dwell_p75) THEN 0.15 * 2
         ELSE 0.15 END AS score, e.delay_target AS actual
  FROM labelled e CROSS JOIN cuts c),
per AS (SELECT score AS threshold, count(*) FILTER (WHERE actual = 1) AS pos, count(*) FILTER (WHERE actual <> 1) AS neg
        FROM pairs GROUP BY score),
cum AS (SELECT threshold, pos, neg,
          sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pos_ge,
          sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_ge,
          (SELECT count(*) FILTER (WHERE actual = 1) FROM pairs) AS P,
          (SELECT count(*) FILTER (WHERE actual <> 1) FROM pairs) AS N
        FROM per),
pr AS (SELECT threshold, pos_ge / (pos_ge + neg_ge) AS precision,
          CASE WHEN P = 0 THEN 0.0 ELSE pos_ge / P END AS recall, pos, P FROM cum),
cm AS (SELECT count(*) FILTER (WHERE actual <> 1 AND NOT score > 0.5) AS tn,
          count(*) FILTER (WHERE actual <> 1 AND score > 0.5) AS fp,
          count(*) FILTER (WHERE actual = 1 AND NOT score > 0.5) AS fn,
          count(*) FILTER (WHERE actual = 1 AND score > 0.5) AS tp FROM pairs)"""

_P = "WITH " + PAIRS_CTES + "\n"

CONFUSION_MATRIX_SQL = _P + """
SELECT * FROM (
  SELECT 0 AS actual, 0 AS predicted, tn AS count FROM cm UNION ALL SELECT 0, 1, fp FROM cm
  UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm) x
CROSS JOIN (SELECT (tn + tp) / (tn + fp + fn + tp) AS accuracy FROM cm) a"""

CLASS_REPORT_SQL = _P + """, k AS (
  SELECT CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS p0,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS r0,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p1,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r1,
         tn + fp AS s0, fn + tp AS s1 FROM cm),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
          CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, s0 + s1 FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1), (r0 * s0 + r1 * s1) / (s0 + s1),
  (f0 * s0 + f1 * s1) / (s0 + s1), s0 + s1 FROM f"""

ROC_CURVE_SQL = _P + """SELECT threshold, CASE WHEN N = 0 THEN NULL ELSE neg_ge / N END AS fpr,
  CASE WHEN P = 0 THEN NULL ELSE pos_ge / P END AS tpr FROM cum"""

ROC_AUC_SQL = _P + """SELECT CASE WHEN max(P) > 0 AND max(N) > 0
  THEN sum(pos * (N - neg_ge + 0.5 * neg)) / (max(P) * max(N)) END AS roc_auc,
  (SELECT count(*) FILTER (WHERE actual = 1) FROM pairs) AS n_pos,
  (SELECT count(*) FILTER (WHERE actual <> 1) FROM pairs) AS n_neg FROM cum"""

PR_CURVE_SQL = _P + "SELECT threshold, precision, recall FROM pr"

AVERAGE_PRECISION_SQL = _P + """SELECT coalesce(sum(CASE WHEN P = 0 THEN 0.0 ELSE pos / P END * precision), 0.0)
  AS average_precision FROM pr"""

BEST_F1_THRESHOLD_SQL = _P + """, f AS (SELECT *, 2 * precision * recall / greatest(precision + recall, 1e-9) AS f1 FROM pr)
SELECT coalesce(max(threshold), 0.5) AS threshold, max(f1) AS f1, max(precision) AS precision, max(recall) AS recall
FROM (SELECT * FROM f ORDER BY f1 DESC, threshold ASC LIMIT 1)"""

BRIER_SCORE_SQL = _P + "SELECT avg(pow(score - actual, 2)) AS brier, count(*) AS n FROM pairs"

RELIABILITY_CURVE_SQL = _P + """SELECT CAST(greatest(ceil(score * 10) - 1, 0) AS INTEGER) AS bin,
  avg(score) AS mean_score, avg(actual) AS positive_rate, count(*) AS n FROM pairs GROUP BY 1"""
