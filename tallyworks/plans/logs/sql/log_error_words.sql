-- uses: log_words
SELECT line_no, word_no, upper_word AS word FROM log_words WHERE starts_with(line, 'ERROR')
