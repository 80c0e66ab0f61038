"""DuckDB reference queries for the exact evaluations of logged scores."""

from txrisk.plans.inputs_sql import FOLD_CUTS

_LEARNERS = "(VALUES ('a'), ('b')) AS learners(learner)"
_WEIGHTS = "(VALUES (0), (10), (20), (30), (40), (50)) AS weights(weight_pct)"

_WITH_SCORES = f"""
WITH scored AS (
    SELECT cuts.cut, h.*, log.id IS NOT NULL AS logged, coalesce(p_a, 0) AS p_a, coalesce(p_b, 0) AS p_b
    FROM tx_history h CROSS JOIN {FOLD_CUTS}
    LEFT JOIN (SELECT DISTINCT * FROM learner_scores) log
        ON log.id = CASE WHEN h.operation = 'op_03' THEN h.id END AND log.cut = cuts.cut),
by_learner AS (SELECT *, CASE learner WHEN 'a' THEN p_a ELSE p_b END AS score FROM scored, {_LEARNERS})"""


def _average_precision_sql(source: str, group_by: str) -> str:
    """Build a subquery for average precision: the mean precision using each fraud row's score as the threshold."""
    return f"""(
    SELECT {group_by}, count(*) AS n, sum(fraud_flag)::BIGINT AS frauds,
           coalesce(avg(precision) FILTER (fraud_flag = 1), 0) AS ap
    FROM (SELECT *, avg(fraud_flag) OVER (PARTITION BY {group_by} ORDER BY score DESC) AS precision FROM {source})
    GROUP BY {group_by})"""


AVERAGE_PRECISION = f"""{_WITH_SCORES}
SELECT cut, learner, coalesce(n, 0) AS n, coalesce(frauds, 0) AS frauds, coalesce(ap, 0) AS ap
FROM {FOLD_CUTS} CROSS JOIN {_LEARNERS}
LEFT JOIN {_average_precision_sql("by_learner WHERE period >= cut", "cut, learner")} USING (cut, learner)"""

PRECISION_RECALL_CURVE = f"""{_WITH_SCORES}
SELECT DISTINCT cut, learner, score AS threshold,
       count(*) OVER at_least AS flagged,
       (sum(fraud_flag) OVER at_least)::BIGINT AS caught,
       avg(fraud_flag) OVER at_least AS precision,
       sum(fraud_flag) OVER at_least / nullif(sum(fraud_flag) OVER (PARTITION BY cut, learner), 0) AS recall
FROM by_learner WHERE period >= cut
WINDOW at_least AS (PARTITION BY cut, learner ORDER BY score DESC)"""

ALERT_THRESHOLDS = f"""
SELECT cut, learner, target_pct, threshold, flagged, caught, precision, recall
FROM ({PRECISION_RECALL_CURVE}), (VALUES (25), (50), (75), (90)) AS targets(target_pct)
WHERE precision >= target_pct / 100
QUALIFY row_number() OVER (PARTITION BY cut, learner, target_pct ORDER BY caught DESC, flagged) = 1"""

_WITH_PERIODS_AFTER_CUT = "(SELECT *, (period - cut) // 5 * 5 AS periods_after FROM by_learner WHERE period >= cut)"
PRECISION_DECAY = f"{_WITH_SCORES} FROM {_average_precision_sql(_WITH_PERIODS_AFTER_CUT, 'cut, learner, periods_after')}"

BLEND_SCORES = f"""{_WITH_SCORES}
SELECT cut, id, least(3e-1 * p_a + (1 - 3e-1) * p_b, 1) AS target FROM scored WHERE period >= cut"""

BLEND_WEIGHT_SEARCH = f"""{_WITH_SCORES},
blended AS (
    SELECT *, (weight_pct / 100) * p_a + (1 - weight_pct / 100) * p_b AS score
    FROM scored, {_WEIGHTS} WHERE period >= cut),
measured AS (
    SELECT cut, weight_pct, coalesce(ap, 0) AS ap, coalesce(max(ap) OVER (PARTITION BY cut), 0) AS top
    FROM {FOLD_CUTS} CROSS JOIN {_WEIGHTS} LEFT JOIN {_average_precision_sql("blended", "cut, weight_pct")} USING (cut, weight_pct))
SELECT cut, weight_pct, ap,
       weight_pct = CASE WHEN top = 0 THEN 50
                         ELSE min(weight_pct) FILTER (top - ap <= 1e-12) OVER (PARTITION BY cut) END AS best
FROM measured"""

QUALITY_GATE = f"""
SELECT avg(ap) AS mean_ap, avg(weight_pct / 100) AS weight, avg(ap) >= 361e-3 AS passed
FROM ({BLEND_WEIGHT_SEARCH}) WHERE best"""

OVERFIT_GAP = f"""{_WITH_SCORES}
SELECT cut, learner, coalesce(train.ap, 0) AS train_ap, coalesce(holdout.ap, 0) AS holdout_ap,
       train_ap - holdout_ap AS gap
FROM {FOLD_CUTS} CROSS JOIN {_LEARNERS}
LEFT JOIN {_average_precision_sql("by_learner WHERE period < cut - 15", "cut, learner")} train USING (cut, learner)
LEFT JOIN {_average_precision_sql("by_learner WHERE period >= cut", "cut, learner")} holdout USING (cut, learner)"""

COLD_START_PRECISION = f"""{_WITH_SCORES},
flagged AS (
    SELECT *,
           (NOT EXISTS (FROM tx_history h WHERE h.origin_account = s.origin_account AND h.period < s.cut - 15))::INTEGER
               AS orig_is_new,
           (NOT EXISTS (FROM tx_history h
                        WHERE h.destination_account = s.destination_account AND h.period < s.cut - 15))::INTEGER
               AS dest_is_new
    FROM by_learner s WHERE logged AND period >= cut)
SELECT cut, orig_is_new, dest_is_new, n, frauds,
       max(ap) FILTER (learner = 'a') AS ap_a, max(ap) FILTER (learner = 'b') AS ap_b
FROM {_average_precision_sql("flagged", "cut, orig_is_new, dest_is_new, learner")} GROUP BY ALL"""

CALIBRATION_TABLE = f"""{_WITH_SCORES}
SELECT cut, learner, least(floor(10 * score), 9)::INTEGER AS bin, count(*) AS n, sum(fraud_flag)::BIGINT AS frauds,
       avg(score) AS mean_score, avg(fraud_flag) AS fraud_rate, avg(pow(score - fraud_flag, 2)) AS brier
FROM by_learner WHERE logged AND period >= cut GROUP BY ALL"""

EARLY_STOPPING = f"""
WITH RECURSIVE stages AS (
    SELECT cut, learner, fraud_flag, unnest(scores) AS score, (10 * generate_subscripts(scores, 1))::INTEGER AS trees
    FROM (SELECT DISTINCT * FROM staged_scores) JOIN tx_history USING (id)),
curve AS (
    SELECT *, row_number() OVER (PARTITION BY cut, learner ORDER BY trees) AS step
    FROM {_average_precision_sql("stages WHERE score IS NOT NULL", "cut, learner, trees")}),
walk AS (
    SELECT cut, learner, step, trees AS best_round, ap AS best_ap, trees AS last_round FROM curve WHERE step = 1
    UNION ALL
    SELECT c.cut, c.learner, c.step,
           CASE WHEN c.ap - w.best_ap > 1e-12 THEN c.trees ELSE w.best_round END,
           CASE WHEN c.ap - w.best_ap > 1e-12 THEN c.ap ELSE w.best_ap END,
           c.trees
    FROM walk w JOIN curve c ON c.cut = w.cut AND c.learner = w.learner AND c.step = w.step + 1
    WHERE w.last_round < w.best_round + 100)
SELECT cut, learner, best_round, best_ap, last_round FROM walk
QUALIFY step = max(step) OVER (PARTITION BY cut, learner)"""

TREE_BUDGET = f"""
SELECT learner, count(*) AS folds, median(best_round) AS median_round,
       greatest(floor(13 * median(best_round) / 10), 50)::INTEGER AS trees
FROM ({EARLY_STOPPING}) GROUP BY learner"""
