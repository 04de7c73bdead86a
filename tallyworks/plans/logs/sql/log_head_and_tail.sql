SELECT *, (SELECT count(*) FROM app_logs) AS total_lines
FROM ((SELECT 'head' AS side, line_no, line FROM app_logs ORDER BY line_no LIMIT 10)
      UNION ALL
      (SELECT 'tail', line_no, line FROM app_logs ORDER BY line_no DESC LIMIT 10))
