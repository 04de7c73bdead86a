"""Character, dictionary, path and context features for classifying candidate secrets."""

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    struct,
)

from tallyworks.llm.documents import get_document_text

_SHORTEST_WORD, _LONGEST_WORD = 4, 12
_DICTIONARY_WORD_PATTERN = f"[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}"

# Words common in placeholders and identifiers, added to the dictionary of every corpus.
CODE_WORDS = """
    abstract access account admin application bearer build cache change class client config
    connection content controller create data database default demo dummy email error example
    factory fake false file handler here host index input insert java library local main manager
    message model module name none null number object password path placeholder private provider
    public redacted replace request required resource response sample secret server service
    session settings source string test timeout todo token true undefined update user value
    version xxxx your
""".split()

# Keywords matched against a candidate's path or context, grouped by category.
_SAMPLE_PATH_PATTERN = "test|spec|mock|fixture|example|sample|demo|docs?/|readme"
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|secret|credential|deploy|\.ya?ml|\.ini|\.properties"
)
_GENERATED_PATH_PATTERN = r"lock|\.sum|\.min\.|vendor|dist/|\.log|\.svg"
_CREDENTIAL_WORDS_PATTERN = "passw|pwd|secret|token|key|auth|bearer|credential"
_NON_SECRET_WORDS_PATTERN = (
    r"commit|sha\d|md5|checksum|digest|hash|uuid|etag|integrity|base64|rev|[\W_]id\b"
)
_SAMPLE_WORDS_PATTERN = (
    r"(?<![a-z.@])(example|sample|dummy|fake|placeholder|e\.g\.)(?![a-z]|\.[a-z])"
)

# Prefixes of common API keys, JWTs and private keys.
_KNOWN_PREFIX_PATTERN = "^(AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN)"


def build_dictionary(docs: DataFrame, size: int = 3000) -> list[str]:
    """Return the `size` most frequent words of 4 to 12 lowercase ASCII letters in the corpus."""
    words = regexp_extract_all(
        get_document_text(), lit(rf"(?<!\S){_DICTIONARY_WORD_PATTERN}+(?![^\s.,])"), 0
    )
    word_counts_df = docs.select(explode(words).alias("word")).groupBy("word").count()
    top_words_df = word_counts_df.orderBy(desc("count"), "word").limit(size)
    return [row.word for row in top_words_df.collect()]


def build_features(dictionary: Collection[str]) -> dict[str, Column]:
    """Build features from `value`, `path`, `before` and `after`, treating nulls as empty."""
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def contains_pattern(text: Column, pattern: str) -> Column:
        return lower(text).rlike(pattern)

    columns = {
        "length": length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "vowels": match_ratio("(?i)[aeiou]"),
        "separators": match_ratio("[^A-Za-z0-9]"),
        "hex_digits": match_ratio("[0-9a-f]"),
        "case_changes": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "consonant_pairs": match_ratio("(?i)[a-z&&[^aeiou]](?=[a-z&&[^aeiou]])"),
        "doubled_characters": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": _count_dictionary_chars({*dictionary, *CODE_WORDS})
        / length,
        "known_prefix": value.rlike(_KNOWN_PREFIX_PATTERN),
        "sample_path": contains_pattern(path, _SAMPLE_PATH_PATTERN),
        "settings_path": contains_pattern(path, _CONFIG_PATH_PATTERN),
        "generated_path": contains_pattern(path, _GENERATED_PATH_PATTERN),
        "after_credential_word": contains_pattern(
            before, rf"({_CREDENTIAL_WORDS_PATTERN})\w*\W*(is )?$|://\S+:$"
        ),
        "after_harmless_word": contains_pattern(
            before, rf"({_NON_SECRET_WORDS_PATTERN})\w*\W*$"
        ),
        "near_sample_word": contains_pattern(
            concat(before, after), _SAMPLE_WORDS_PATTERN
        ),
        "assigned": before.rlike("[=:]\\s*[\"']?$"),
    }
    return {name: column.cast("double") for name, column in columns.items()}


def _count_dictionary_chars(dictionary: set[str]) -> Column:
    """Count the characters in `value` that are covered by at least one dictionary word."""
    words = sorted(
        f"'{word}'"
        for word in dictionary
        if re.fullmatch(_DICTIONARY_WORD_PATTERN, word)
    )
    # Cast the value to binary once, since bytes can be sliced in constant time.
    longest_match_lengths = expr(
        f"""transform(array(binary(lower(coalesce(value, '')))), text ->
              transform(sequence(0, length(text)), place ->
                array_max(filter(sequence({_SHORTEST_WORD}, {_LONGEST_WORD}), n ->
                  place + n <= length(text)
                  AND string(substring(text, place + 1, n)) IN ({", ".join(words)})))))[0]"""
    )

    def update_coverage(acc: Column, match_length: Column) -> Column:
        remaining = greatest(acc["ahead"] - 1, match_length)
        covered = acc["covered"] + (remaining > 0).cast("int")
        return struct(remaining.alias("ahead"), covered.alias("covered"))

    initial_state = struct(lit(0).alias("ahead"), lit(0).alias("covered"))
    return aggregate(longest_match_lengths, initial_state, update_coverage)["covered"]
