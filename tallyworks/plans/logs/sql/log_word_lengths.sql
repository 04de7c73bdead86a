-- uses: log_words
SELECT line_no, word_no, word, length(word)::INTEGER AS word_length FROM log_words
