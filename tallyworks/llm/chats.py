"""Conversation threading from quoted text, using only Spark SQL.

In email and forums, arrival order differs from reply order, and replies quote the messages they
answer. Quoted passages are hashed and joined to their source message to build a reply tree.
The tree is flattened into branches, in which each message replies to the previous one, and the
quotes are stripped.

Only hashes and keys are shuffled to compute the order. Message text is then shuffled once, to
the task that writes its conversation. To handle skew, every step spreads hot keys (very large
conversations and heavily quoted passages) across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_union,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    flatten,
    floor,
    inline,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from tallyworks.llm.documents import get_document_text
from tallyworks.operators.joins import lookup
from tallyworks.operators.rows import deduplicate_by_key, union_all
from tallyworks.operators.windows import (
    HOT_KEY_THRESHOLD,
    compute_running_aggregates,
    build_hot_key_predicate,
)
from tallyworks.sources.workspace import leaving_one_table, stage, stage_with_metrics

# Longer conversations are split across multiple rows.
MESSAGES_PER_ROW = 256

_MESSAGE_FIELDS = (
    "conv_id part position branch message.turn replies_to quote_level role text".split()
)

# Sentence and paragraph boundaries, and the control character used to mark them.
_SENTENCE_END_PATTERN = r"[.!?:](?=\s)|\n[ \t\r>]*+\n"
_END_MARKER = "\x1e"

# Runs of lines with the same quote prefix, or unquoted lines. Fenced code counts as unquoted.
_QUOTED_LINES_PATTERN = r"((?:[ \t]*+>)++)[^\n]*+(?:\n\1(?![ \t]*+>)[^\n]*+)*+\n?"
_ATTRIBUTION_PATTERN = (
    r"(?:[^\n>][^\n]{0,200} (?:wrote|writes|said):[ \t\r]*+\n\s*?(?=[ \t]*+>))"
)
_UNQUOTED_LINES_PATTERN = (
    rf"(?:(?![ \t]*+>|{_ATTRIBUTION_PATTERN}|\z)(?:```(?s:.*?)\n```)?[^\n]*+\n?)++"
)
_BLOCK_PATTERN = (
    f"{_ATTRIBUTION_PATTERN}?{_QUOTED_LINES_PATTERN}|{_UNQUOTED_LINES_PATTERN}"
)


def order_messages_by_reply(
    messages_df: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Strip quotes from messages (`conv_id`, `turn`, `role`, `text`) and add a reply `position`.

    A passage is a line or sentence, compared ignoring case, whitespace and quote markers. Its
    source is the first message in the conversation that contains it unquoted. A message's parent
    is the earlier source with the lowest `quote_level`, with ties broken by most quoted text,
    then by recency.

    A message's first reply directly follows it. Later replies, and messages with no matched
    quotes, start a new `branch`; branches are ordered by their first turn. Every reply therefore
    comes after its `replies_to` turn, and a conversation without quotes keeps its original
    order.

    Identical rows are deduplicated. Distinct messages with the same turn are all kept, ordered
    by hash. Null turns sort first, null ids form one conversation, and null or quote-only
    messages are kept with empty text.
    """
    return _order_and_partition_messages(messages_df, MESSAGES_PER_ROW, hot_rows).drop(
        "bundle", "part"
    )


def format_conversations(
    messages_df: DataFrame,
    messages_per_row: int = MESSAGES_PER_ROW,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with `messages` in reply order and ChatML `text`.

    `n_linked` counts the messages that have a parent. A null role is rendered as `unknown`.
    ChatML markers inside a message are escaped with a space to prevent turn injection.
    """
    message = struct("position", "turn", "replies_to", "role", "text")
    grouped_by_part = _order_and_partition_messages(
        messages_df, messages_per_row, hot_rows
    ).groupBy("bundle", "conv_id", "part")
    parts_df = grouped_by_part.agg(
        count("*").alias("n_messages"),
        count("quote_level").alias("n_linked"),
        sort_array(collect_list(message)).alias("messages"),
    ).drop("bundle")

    def format_turn(msg: Column) -> Column:
        body = concat_ws("\n", coalesce(msg["role"], lit("unknown")), msg["text"])
        escaped = replace(body, lit("<|im_"), lit("<| im_"))
        return concat(lit("<|im_start|>"), escaped, lit("<|im_end|>\n"))

    return parts_df.withColumn(
        "text", array_join(transform("messages", format_turn), "")
    )


def _order_and_partition_messages(
    messages_df: DataFrame, messages_per_row: int, hot_rows: int
) -> DataFrame:
    """Assign message positions and repartition by `bundle`, a key that co-locates each `part`.

    A regular conversation has one partition key, so its text can be shuffled without knowing the
    positions. A hot conversation has one key per part, so its text needs a join to get the part.
    """
    keyed_df = _add_message_key(messages_df)
    part = floor(col("position") / messages_per_row)
    positions_df = _reply_order(keyed_df, hot_rows).withColumn("part", part)
    texts_df = keyed_df.select(
        "message.conv_id", "message", "role", _extract_unquoted_text().alias("text")
    )
    partition_key = xxhash64("conv_id")
    is_hot_key = build_hot_key_predicate(messages_df, "conv_id", hot_rows)
    if is_hot_key is not None:
        parts_df = positions_df.filter(is_hot_key).select("message", "part")
        hot_texts_df = deduplicate_by_key(
            texts_df.filter(is_hot_key), ["message"], ["text"]
        ).join(parts_df, "message")
        texts_df = texts_df.filter(~is_hot_key).unionByName(
            hot_texts_df, allowMissingColumns=True
        )
        partition_key = xxhash64("conv_id", when(is_hot_key, col("part")))

    # A join would shuffle by message. Grouping merges text and position within each partition.
    combined_df = positions_df.unionByName(
        texts_df, allowMissingColumns=True
    ).withColumn("bundle", partition_key)
    agg_exprs = [
        F.max(field).alias(field.removeprefix("message.")) for field in _MESSAGE_FIELDS
    ]
    return (
        combined_df.repartition("bundle")
        .groupBy("bundle", "message")
        .agg(*agg_exprs)
        .drop("message")
    )


def _add_message_key(messages_df: DataFrame) -> DataFrame:
    """Add a composite `message` key that sorts by conversation and turn."""
    normalized_df = messages_df.select(
        "conv_id",
        col("turn").cast("bigint"),
        col("role").cast("string"),
        get_document_text(),
    )
    # Stored key fields are nullable. Match that type so joins on the key preserve partitioning.
    digest = try_add(xxhash64("role", "text"), lit(0)).alias("digest")
    key = struct("conv_id", "turn", digest)
    return normalized_df.select(key.alias("message"), "role", "text")


def _split_quote_blocks() -> Column:
    """Split text into blocks of equal quote level, keeping "X wrote:" with its quote."""
    return regexp_extract_all("text", lit(_BLOCK_PATTERN), 0)


def _get_quote_level(block: Column) -> Column:
    quote_prefix = regexp_extract(
        block, rf"^{_ATTRIBUTION_PATTERN}?((?:[ \t]*+>)*+)", 1
    )
    return length(translate(quote_prefix, " \t", ""))


def _extract_unquoted_text() -> Column:
    unquoted_blocks = F.filter(
        _split_quote_blocks(), lambda block: _get_quote_level(block) == 0
    )
    return btrim(array_join(unquoted_blocks, ""), lit(" \t\r\n"))


def _extract_hashed_passages() -> Column:
    """Return the hash, quote `level` and length (`chars`) of each line and sentence."""

    def normalize_block(block: Column) -> Column:
        text = lower(regexp_replace(block, _SENTENCE_END_PATTERN, f"$0{_END_MARKER}"))
        for character in " \t\r>":
            text = replace(text, lit(character))
        return struct(text.alias("text"), _get_quote_level(block).alias("level"))

    def hash_passages(block: Column) -> Column:
        def build_passage_struct(text: Column) -> Column:
            passage_hash = xxhash64("message.conv_id", text).alias("passage")
            return struct(
                passage_hash, block["level"].alias("level"), length(text).alias("chars")
            )

        lines = split(replace(block["text"], lit(_END_MARKER)), "\n")
        sentences = split(replace(block["text"], lit("\n")), _END_MARKER)
        passages = F.filter(
            array_union(lines, sentences), lambda text: text.rlike(r"[\pL\pN]")
        )
        return transform(passages, build_passage_struct)

    return flatten(
        transform(transform(_split_quote_blocks(), normalize_block), hash_passages)
    )


@leaving_one_table
def _reply_order(keyed_df: DataFrame, hot_rows: int) -> DataFrame:
    """Assign each distinct `message` a zero-based `position` in its conversation, by branch."""
    hashed_df = stage(
        keyed_df.select("message", _extract_hashed_passages().alias("passages")),
        "passages",
    )
    replies_df = stage(_link_replies(hashed_df), "replies")
    branches_df = (
        hashed_df.select("message")
        .distinct()
        .join(replies_df, "message", "left")
        .join(_compute_branch_positions(replies_df), "message", "left")
        .select(
            "message.conv_id",
            "message",
            col("parent.turn").alias("replies_to"),
            "quote_level",
            coalesce("head", "message").alias("head"),
            zeroifnull("place").alias("place"),
        )
    )
    increments_df = stage(branches_df, "branches").withColumn(
        "position", lit(1).cast("bigint")
    )
    numbered_df = compute_running_aggregates(
        increments_df, "conv_id", ["head", "place"], {"position": F.sum}, hot_rows
    )
    return numbered_df.withColumns(
        {"position": col("position") - 1, "branch": col("head.turn")}
    ).drop("head", "place")


def _link_replies(hashed_df: DataFrame) -> DataFrame:
    """Find the `parent` of each `message` that quotes an earlier one."""
    passages_df = hashed_df.select("message", inline("passages"))
    is_quote = col("level") > 0
    sources_df = passages_df.groupBy("passage").agg(
        F.min(when(~is_quote, col("message"))).alias("parent"),
        bool_or(is_quote).alias("is_quoted"),
    )
    candidates_df = (
        lookup(passages_df.filter(is_quote), sources_df.filter("is_quoted"), "passage")
        .filter(col("parent.conv_id").eqNullSafe(col("message.conv_id")))
        .filter(col("parent") < col("message"))
        .groupBy("message", "parent", "level")
        .agg(F.sum("chars").alias("chars"))
    )
    best_matches_df = deduplicate_by_key(
        candidates_df, ["message"], ["level", desc("chars"), desc("parent")]
    )
    return best_matches_df.select(
        "message", "parent", col("level").alias("quote_level")
    )


def _compute_branch_positions(replies_df: DataFrame) -> DataFrame:
    """Find each first reply's branch `head` and its offset (`place`) from that head.

    Uses pointer jumping, so a branch of n messages takes log n iterations, each processing
    only the unresolved pointers. No two of those point to the same message.
    """
    first_replies_df = replies_df.groupBy("parent").agg(
        F.min("message").alias("message")
    )
    pointers_df = stage(
        first_replies_df.selectExpr("message", "parent AS head", "1L AS place"),
        "pointers",
    )
    unresolved_df, resolved_dfs = pointers_df, []
    while True:
        next_hop_df = pointers_df.select("message", "head", "place").toDF(
            "head", "next_head", "next_place"
        )
        updated_df = unresolved_df.join(next_hop_df, "head", "left").select(
            "message",
            coalesce("next_head", "head").alias("head"),
            (col("place") + zeroifnull("next_place")).alias("place"),
            # A pointer shorter than the unresolved ones has already reached its branch head.
            col("next_place").eqNullSafe(col("place")).alias("moves"),
        )
        updated_df, metrics = stage_with_metrics(
            updated_df, "pointers", moving=count_if("moves")
        )
        pointers_df = union_all([*resolved_dfs, updated_df])
        if not metrics["moving"]:
            return pointers_df.drop("moves")
        unresolved_df = updated_df.filter("moves").drop("moves")
        resolved_dfs.append(updated_df.filter("NOT moves"))
