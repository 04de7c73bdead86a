-- Every piece of every line. DuckDB maps case letter by letter, so ß is spelled out here.
SELECT *, upper(replace(word, 'ß', 'ss')) AS upper_word
FROM (SELECT line_no, line, generate_subscripts(string_split(line, ' '), 1)::INTEGER AS word_no,
             unnest(string_split(line, ' ')) AS word
      FROM app_logs)
