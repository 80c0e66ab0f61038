"""DuckDB SQL equivalents of the score file validation and audit jobs."""

_EXPECTED_IDS = "SELECT file_name, id FROM (SELECT DISTINCT file_name FROM score_files), score_template"

ID_SET_DIFFERENCE = f"""
SELECT *, 'missing' AS side FROM ({_EXPECTED_IDS} EXCEPT SELECT file_name, id FROM score_files)
UNION ALL
SELECT *, 'unknown' FROM (SELECT file_name, id FROM score_files EXCEPT {_EXPECTED_IDS})"""

VALIDATE_SCORES = f"""
SELECT *, violations = 0 AS passed
FROM (SELECT file_name, 'row_count' AS check_name, abs(count(*) - (SELECT count(*) FROM score_template)) AS violations
      FROM score_files GROUP BY file_name
      UNION ALL
      SELECT file_name, 'unique_ids', count(*) - count(DISTINCT id) FROM score_files GROUP BY file_name
      UNION ALL
      SELECT file_name, 'score_range', count(*) FILTER (target IS NULL OR isnan(target) OR target < 0 OR target > 1)
      FROM score_files GROUP BY file_name
      UNION ALL
      SELECT file_name, 'id_set', count(side)
      FROM (SELECT DISTINCT file_name FROM score_files) LEFT JOIN ({ID_SET_DIFFERENCE}) USING (file_name)
      GROUP BY file_name)"""

PUBLISH_CHECKED_SCORES = f"""
SELECT id, target, file_name FROM score_files
WHERE file_name = (SELECT max(file_name)
                   FROM (SELECT file_name FROM ({VALIDATE_SCORES}) GROUP BY file_name HAVING bool_and(passed)))"""

SCORE_SUMMARY = """
SELECT file_name, count(score) AS n, avg(score) AS mean_score, max(score) AS max_score,
       avg((score > 0.5)::INTEGER) AS share_above_half
FROM (SELECT file_name,
             CASE WHEN NOT isnan(target) AND id IN (SELECT id FROM tx_scoring WHERE operation = 'op_03')
                  THEN target END AS score
      FROM score_files)
GROUP BY file_name"""

SCORED_OPERATION_COUNTS = """
SELECT file_name, operation, count(*) AS n,
       (row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, operation NULLS LAST))::INTEGER AS place
FROM score_files JOIN tx_scoring USING (id)
WHERE target > 0 AND NOT isnan(target)
GROUP BY file_name, operation"""

SCORE_PREVIEW = """
SELECT file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY id NULLS LAST, target NULLS LAST))::INTEGER AS place,
       id, target
FROM score_files QUALIFY place <= 6"""

REVIEW_QUEUE = """
SELECT file_name, period,
       (row_number() OVER (PARTITION BY file_name, period ORDER BY target DESC, id))::INTEGER AS place,
       id, target, origin_account, destination_account
FROM (SELECT file_name, id, max(target) AS target FROM score_files
      WHERE target > 0 AND target <= 1 AND NOT isnan(target) GROUP BY ALL)
JOIN tx_scoring USING (id)
QUALIFY place <= 20"""
