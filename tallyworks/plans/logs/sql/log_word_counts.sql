-- uses: log_words
SELECT coalesce(nullif(regexp_extract(line, '^(ERROR|WARN|INFO|DEBUG)'), ''), 'OTHER') AS log_level,
       upper_word AS word, count(*) AS occurrences, count(DISTINCT line_no) AS line_count
FROM log_words
WHERE upper_word != ''
GROUP BY ALL
