"""Build training texts from chat logs that store a new snapshot each time a conversation grows.

A rolling hash over each conversation's turns identifies all of its prefixes. A conversation whose
full hash matches a proper prefix of another is an earlier snapshot, and an anti-join removes it.
The rest are rendered with a chat template. Only built-in DataFrame functions are used: prefix
matching shuffles only hashes, and texts are aggregated in parts with a bounded number of turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    isnotnull,
    length,
    lit,
    lower,
    nullif,
    replace,
    sequence,
    sort_array,
    struct,
    transform,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.columns import bind, text_or_empty, hash128, with_struct_fields
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import with_row_number
from riskloom.sources.workspace import materialize

TURNS_PER_PART = 1_000
UNKNOWN_ROLE = "unknown"
# Sort order for roles with the same turn number. Unlisted roles sort first.
ROLES = ("system", "user", "assistant")

_NULL_TURN_SENTINEL = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "rank", "first_hash", "second_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """ChatML-style turn format: ``opening + role + after_role + text + closing + after_turn``."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation of (conv_id, turn, role, text) that isn't a prefix of a longer one.

    Returns ``conv_id``, ``part``, the conversation's ``n_turns`` and ``n_copies``, the part's
    ``text``, and ``trained_spans``: the start and stop character offsets of the trained role's
    content and closing delimiters. Conversations are split into parts of up to ``part_turns``
    turns, numbered from 0. Identical conversations are deduplicated, keeping the lowest id.

    Conversations are compared by the roles and texts of their turns, ignoring turn numbers.
    Duplicate rows count once, and rows with a null ``conv_id`` are dropped. Null turn numbers sort
    last; ties are broken by role, then by text hash. Roles are trimmed and lowercased, missing
    roles become ``UNKNOWN_ROLE``, and null texts become empty. Template delimiters inside a turn
    are escaped with a space after their first character, so content cannot inject another turn.
    """
    normalized = _normalize_turns(turns)
    distinct_keys = materialize(normalized.select(_TURN_KEY).distinct())
    numbered = with_row_number(
        distinct_keys, "position", _TURN_KEY[1:], within="conv_id", start=0
    )
    numbered = materialize(
        numbered.withColumn("part", floor(col("position") / part_turns))
    )
    last_part = floor((col("n_turns") - 1) / part_turns)
    maximal_parts = _find_maximal_conversations(
        _compute_prefix_hashes(numbered)
    ).withColumn("part", explode(sequence(lit(0), last_part)))

    overflow_turns = materialize(numbered.filter("part > 0").select(*_TURN_KEY, "part"))
    sorted_turns = sort_array(collect_set(struct(*_TURN_KEY[1:], "role", "text")))
    parts = (
        normalized.join(broadcast_if_small(overflow_turns), _TURN_KEY, "left")
        .groupBy("conv_id", zeroifnull("part").alias("part"))
        .agg(sorted_turns.alias("turns"))
        .join(maximal_parts, ["conv_id", "part"])
    )
    return with_struct_fields(parts, _render_turns(col("turns"), template)).drop(
        "turns"
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role = coalesce(nullif(lower(trim("role")), lit("")), lit(UNKNOWN_ROLE))
    content_hash = hash128(role, text_or_empty("text"))
    return turns.filter(isnotnull("conv_id")).select(
        "conv_id",
        coalesce(col("turn").cast("bigint"), lit(_NULL_TURN_SENTINEL)).alias("turn"),
        array_position(lit(list(ROLES)), role).alias("rank"),
        content_hash[0].alias("first_hash"),
        content_hash[1].alias("second_hash"),
        role.alias("role"),
        text_or_empty("text").alias("text"),
    )


def _compute_prefix_hashes(numbered: DataFrame) -> DataFrame:
    """Compute a 128-bit ``prefix`` hash at each turn; ``whole`` flags a conversation's last turn.

    The hash is the cumulative XOR of each turn hashed with its position. It is computed per part,
    with one value carried over from each part, so no window holds a very long conversation.
    """
    hash_cols = ("first_hash", "second_hash")
    turn_hashes = numbered.withColumns(
        {name: xxhash64(name, "position") for name in hash_cols}
    )
    part_totals = turn_hashes.groupBy("conv_id", "part").agg(
        count("*").alias("turns"), *(bit_xor(name).alias(name) for name in hash_cols)
    )
    conversation_window = Window.partitionBy("conv_id")
    preceding_window = conversation_window.orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = part_totals.select(
        "conv_id",
        "part",
        F.sum("turns").over(conversation_window).alias("n_turns"),
        *(
            zeroifnull(bit_xor(name).over(preceding_window)).alias(f"carried_{name}")
            for name in hash_cols
        ),
    )
    part_window = Window.partitionBy("conv_id", "part").orderBy("position")
    prefix_hashes = (
        bit_xor(name).over(part_window).bitwiseXOR(col(f"carried_{name}"))
        for name in hash_cols
    )
    return materialize(
        turn_hashes.join(carryover, ["conv_id", "part"]).select(
            "conv_id",
            "n_turns",
            array(*prefix_hashes).alias("prefix"),
            (col("position") + 1 == col("n_turns")).alias("whole"),
        )
    )


def _find_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Return the distinct conversations that are not a proper prefix of another.

    Both join sides are deduplicated by hash first, so a common greeting doesn't become a hot key.
    """
    # Materialize to stop the optimizer from pushing the anti-join below this aggregation.
    conversations = materialize(
        prefixes.filter("whole")
        .groupBy("prefix")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("n_turns").alias("n_turns"),
            count("*").alias("n_copies"),
        )
    )
    proper_prefixes = prefixes.filter("NOT whole").select("prefix").distinct()
    return conversations.join(proper_prefixes, "prefix", "left_anti").drop("prefix")


def _render_turns(turns: Column, template: ChatTemplate) -> Column:
    def escape_delimiters(text: Column) -> Column:
        for delimiter in (template.opening, template.closing):
            if len(delimiter.strip()) > 1:
                text = replace(
                    text, lit(delimiter), lit(f"{delimiter[0]} {delimiter[1:]}")
                )
        return text

    def format_turn(turn: Column) -> Column:
        header = concat(
            lit(template.opening),
            escape_delimiters(turn["role"]),
            lit(template.after_role),
        )
        body = concat(escape_delimiters(turn["text"]), lit(template.closing))
        is_trained = turn["role"] == template.trained_role
        return struct(
            header.alias("head"), body.alias("body"), is_trained.alias("trained")
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        stop = start + length(turn["body"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), stop.alias("stop"))
        )
        spans = when(turn["trained"], appended).otherwise(acc["spans"])
        return struct(
            (stop + len(template.after_turn)).alias("length"), spans.alias("spans")
        )

    def concat_turns(formatted_turns: Column) -> Column:
        turn_texts = transform(
            formatted_turns,
            lambda turn: concat(turn["head"], turn["body"], lit(template.after_turn)),
        )
        empty_spans = array().cast("array<struct<start: int, stop: int>>")
        initial = struct(lit(0).alias("length"), empty_spans.alias("spans"))
        spans = aggregate(formatted_turns, initial, add_span)["spans"]
        return struct(
            array_join(turn_texts, "").alias("text"), spans.alias("trained_spans")
        )

    return bind(transform(turns, format_turn), concat_turns)
