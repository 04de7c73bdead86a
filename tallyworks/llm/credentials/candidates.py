"""Extract candidate secrets from text, with their offsets and surrounding context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    inline,
    left,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    substr,
    substring_index,
    zip_with,
)

from tallyworks.llm.documents import doc_id, get_document_text
from tallyworks.operators.rows import add_columns_with_pushdown_barrier

CONTEXT_CHARS = 48

_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s\\]{16,}+(?:-----END [A-Z ]++-----)?"

# At least 16 characters from a base64-style alphabet, excluding ordinary long words.
_TOKEN_PATTERN = (
    r"(?<![\w+/-])(?=[\w+/-]{16})(?![A-Za-z][a-z]*+(?![\w+/-]))"
    r"[\w+/-]++(?:\.[\w+/-]{16,}+)*+(?:={1,2}+(?![\w+/\"'-]))?"
)

# Shorter values need a prefix: an assignment to a credential-like name, or a URL username.
_CREDENTIAL_NAME_PATTERN = "password|passwd|pwd|pass|secret|token|key|auth"
_ASSIGNMENT_PATTERN = r"[=:][ \t]{0,3}+[\"']?+"
_AFTER_NAME_PATTERN = rf"(?=[=:])(?<=(?i:{_CREDENTIAL_NAME_PATTERN})[\"']?[ \t]{{0,3}})"
_URL_USER_PATTERN = r"://[^\s:/@]{1,64}+:"

_CANDIDATE_PATTERN = "|".join(
    [
        _PRIVATE_KEY_PATTERN,
        rf"{_URL_USER_PATTERN}[^\s/@]{{4,}}+(?=@)",
        rf"{_AFTER_NAME_PATTERN}{_ASSIGNMENT_PATTERN}(?!-----BEGIN)[^\s\"',;&]{{6,}}+",
        _TOKEN_PATTERN,
    ]
)


def find_candidates(
    docs: DataFrame, path_column: str = "source", extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per candidate secret.

    The columns are `doc_id`, `path`, `start`, `value`, `before`, `after` and any
    `extra_columns`. `start` is the value's zero-based offset in code points. The `before` and
    `after` contexts stop at a line break or an adjacent candidate. Null paths become empty
    strings. Time and memory are linear in the text length, up to a logarithmic factor in the
    number of candidates.
    """
    path = coalesce(col(path_column).cast("string"), lit("")).alias("path")
    matches = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    matches_df = add_columns_with_pushdown_barrier(
        docs.select(doc_id(), path, get_document_text(), *extra_columns).withColumn(
            "matches", matches
        ),
        ["matches"],
    )
    split_df = matches_df.filter(size("matches") > 0).withColumn(
        "gaps", split("text", _CANDIDATE_PATTERN)
    )
    before, after = (F.slice("gaps", start, size("matches")) for start in (1, 2))
    lengths = zip_with(
        before, "matches", lambda gap, match: length(gap) + length(match)
    )
    candidate_structs = arrays_zip(
        col("matches").alias("match"),
        before.alias("before"),
        after.alias("after"),
        _compute_prefix_sums(lengths).alias("end"),
    )
    prefix = regexp_extract(
        "match", f"^(?:{_URL_USER_PATTERN}|{_ASSIGNMENT_PATTERN})", 0
    )
    value = substr("match", length(prefix) + 1)
    context_chars = lit(CONTEXT_CHARS)
    return split_df.select(
        "doc_id", "path", *extra_columns, inline(candidate_structs)
    ).select(
        "doc_id",
        "path",
        (col("end") - length(value)).alias("start"),
        value.alias("value"),
        substring_index(right(concat("before", prefix), context_chars), "\n", -1).alias(
            "before"
        ),
        substring_index(left("after", context_chars), "\n", 1).alias("after"),
        *extra_columns,
    )


def _compute_prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of a non-empty array with a Hillis-Steele scan."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        shifted = concat(array_repeat(lit(0), F.pow(2, exponent).cast("int")), totals)
        return zip_with(totals, F.slice(shifted, 1, size(totals)), lambda a, b: a + b)

    exponents = sequence(lit(0), log2(size(numbers)).cast("int"))
    return aggregate(exponents, numbers, add_shifted)
