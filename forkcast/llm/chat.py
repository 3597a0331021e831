"""Convert chat transcripts to training examples, one per assistant turn, using only built-in DataFrame functions.

Turns use the ChatML format `<|im_start|>role\\ntext<|im_end|>\\n`. Within a text, any sequence of `<`, zero or more
backslashes and `|` is escaped with one extra backslash, so it cannot form a special token. All other content,
including code, is left unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forkcast.llm.tables import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
EXAMPLES_PER_TASK = 32


def build_prefix_examples(
    turns: DataFrame,
    target_role: str = "assistant",
    keep_tail: bool = False,
    train_end_marker: bool = False,
) -> DataFrame:
    """Expand turns (`conv_id`, `turn`, `role`, `text`) into one example per turn of `target_role`.

    Returns `conv_id`, `example_no` (zero-based), `is_last`, `text` (all turns up to and including the reply) and the
    loss mask as the zero-based code point range [`loss_start`, `loss_end`). The mask covers the reply text, plus its
    end marker if `train_end_marker` is set. Turns after the last reply do not contribute to the loss; `keep_tail`
    preserves them in an extra example with the full conversation and an empty mask.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows become repeated turns. Rows with a null `conv_id` are dropped. Nothing is truncated. Other
    columns are ignored, and empty input produces an empty result.

    Each example is a single string, so a conversation must fit in one. Total output size is quadratic in conversation
    length, so long conversations are repartitioned to build their examples across multiple tasks.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", role, text))
    )
    conversations = (
        turns.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )

    def get_example_end(turn: Column, index: Column) -> Column:
        return F.when(
            (turn["role"] == target_role)
            | (F.lit(keep_tail) & (index == F.size("turns") - 1)),
            index + 1,
        )

    formatted = conversations.select(
        "conv_id",
        F.transform("turns", _format_turn).alias("written"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    ).withColumn("n_examples", F.size("ends"))
    batches = formatted.filter("n_examples > 0").withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(0), F.col("n_examples") - 1, F.lit(EXAMPLES_PER_TASK))
        ),
    )
    repartitioned = batches.filter("first = 0").unionByName(
        batches.filter("first > 0").repartition("conv_id", "first")
    )
    exploded = repartitioned.select(
        "*",
        F.posexplode(F.slice("ends", F.col("first") + 1, EXAMPLES_PER_TASK)).alias(
            "at", "end"
        ),
    )
    examples = exploded.select(
        "conv_id",
        "n_examples",
        (F.col("first") + F.col("at")).alias("example_no"),
        F.array_join(F.slice("written", 1, F.col("end")), "").alias("text"),
        F.element_at("written", F.col("end")).alias("last_turn"),
    ).withColumn("length", F.length("text"))

    reply_header = _format_turn_header(F.lit(target_role))
    is_reply = F.startswith("last_turn", reply_header)
    length = F.col("length")
    loss_start = length - F.length("last_turn") + F.length(reply_header)
    loss_end = length - len("\n" if train_end_marker else f"{TURN_END}\n")
    return examples.select(
        "conv_id",
        "example_no",
        (F.col("example_no") == F.col("n_examples") - 1).alias("is_last"),
        "text",
        F.when(is_reply, loss_start).otherwise(length).alias("loss_start"),
        F.when(is_reply, loss_end).otherwise(length).alias("loss_end"),
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from its examples and compute checksums to reconcile against the source.

    Returns `conv_id`; `n_turns` and `turns_sha256` (over role, newline, text, newline per turn) from the last example;
    `loss_chars` and `loss_sha256` over all text covered by a loss mask, in order; `formatted_chars` and `n_examples`.
    """
    loss_span = F.col("text").substr(
        F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_last"), parse_turns(F.col("text")))
    ).select(
        "conv_id",
        F.length("text").alias("length"),
        F.struct("example_no", unescape(loss_span).alias("text")).alias("reply"),
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
    )
    loss_text = F.array_join(F.sort_array(F.collect_list("reply"))["text"], "")
    return parsed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        F.sum("length").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def parse_turns(example: Column) -> Column:
    """Parse an example's text back into its original turns, as an array of (`role`, `text`) structs."""

    def parse_turn(formatted: Column) -> Column:
        role = F.substring_index(formatted, "\n", 1)
        text = formatted.substr(
            F.length(role) + 2,
            F.length(formatted) - F.length(role) - len(f"\n{TURN_END}\n"),
        )
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(example, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def escape(text: Column) -> Column:
    """Escape sequences in a text that could be interpreted as special tokens."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _format_turn_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _format_turn(turn: Column) -> Column:
    return F.concat(
        _format_turn_header(turn["role"]), escape(turn["text"]), F.lit(f"{TURN_END}\n")
    )
