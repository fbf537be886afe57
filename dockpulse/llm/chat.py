"""Build one training example per assistant reply from chats, using built-in Spark functions.

A turn is serialized as ``<turn>role<text>message</turn>`` followed by a newline. If a role or text
contains one of these three delimiters, it is escaped by inserting a backslash after the ``<``, even
if backslashes are already there. All other text is unchanged, and the escaping is reversible.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.algorithms.skew import split_by_bloom_filter
from dockpulse.functions.columns import ColumnOrName
from dockpulse.llm.corpus import null_to_empty, shuffle_partitions

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
_CONTROL_SUFFIX_PATTERN = r"(\\*+(?:turn|text|/turn)>)"

# Output size is quadratic in conversation length, so examples are generated in groups of this size.
EXAMPLES_PER_GROUP = 16


def escape(text: ColumnOrName) -> Column:
    """Escape all turn delimiters in the text."""
    return F.regexp_replace(text, f"<{_CONTROL_SUFFIX_PATTERN}", r"<\\$1")


def unescape(text: ColumnOrName) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, rf"<\\{_CONTROL_SUFFIX_PATTERN}", "<$1")


def _build_transcripts(turns: DataFrame, target_role: str) -> DataFrame:
    """Build each conversation's full ``transcript`` and its example end boundaries (``cuts``)."""
    escaped_text = escape("text")
    serialized = F.concat(
        F.lit(TURN_START),
        escape("role"),
        F.lit(TEXT_START),
        escaped_text,
        F.lit(TURN_END),
    )
    turn_window = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns_with_offsets = turns.repartition("conv_id").select(
        "conv_id",
        serialized.alias("written"),
        F.sum(F.length(serialized)).over(cumulative_window).cast("int").alias("end"),
        F.when(F.col("role") == target_role, F.length(escaped_text)).alias(
            "reply_length"
        ),
        F.lead("role").over(turn_window).isNull().alias("is_last"),
    )
    is_example_end = F.col("reply_length").isNotNull() | F.col("is_last")
    boundary = F.when(is_example_end, F.struct("end", "reply_length", "is_last"))
    serialized_turns = F.sort_array(F.collect_list(F.struct("end", "written")))[
        "written"
    ]
    return turns_with_offsets.groupBy("conv_id").agg(
        F.array_join(serialized_turns, "").alias("transcript"),
        F.sort_array(F.collect_list(boundary)).alias("cuts"),
    )


def _explode_example_groups(turns: DataFrame, target_role: str) -> DataFrame:
    """Explode transcripts into one row per group of ``cuts``, with its start index in ``first``."""
    group_starts = F.sequence(F.lit(0), F.size("cuts") - 1, F.lit(EXAMPLES_PER_GROUP))
    return (
        _build_transcripts(turns, target_role)
        .withColumn("first", F.explode(group_starts))
        .withColumn("cuts", F.slice("cuts", F.col("first") + 1, EXAMPLES_PER_GROUP))
    )


def expand_replies(turns: DataFrame, target_role: str = "assistant") -> DataFrame:
    """Build one example per reply in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``; ``example``, a zero-based index; ``text``, all turns up to and including
    the reply; ``loss_start`` (zero-based) and ``loss_length``, a loss mask in code points covering
    only that reply's text; ``has_reply``; and ``is_last``, true for the example containing every
    turn. A conversation that does not end in a reply gets an extra example with an empty loss mask,
    so no turn is dropped.

    Null roles and texts are treated as empty. Turns are ordered by number (nulls first), then by
    role and text, and are not deduplicated. Rows with a null ``conv_id`` form one conversation. The
    last example is a single value, so each conversation must fit in one row.
    """
    turns = turns.select(
        "conv_id", "turn", null_to_empty("role"), null_to_empty("text")
    )
    reply_counts = turns.filter(F.col("role") == target_role).groupBy("conv_id").count()
    long_convs = reply_counts.filter(F.col("count") > EXAMPLES_PER_GROUP)
    long_conv_turns, short_conv_turns = split_by_bloom_filter(
        turns, long_convs, "conv_id"
    )
    # Reshuffle only long conversations, to distribute their groups across tasks.
    groups = (
        _explode_example_groups(long_conv_turns, target_role)
        .repartition(shuffle_partitions(turns), "conv_id", "first")
        .union(_explode_example_groups(short_conv_turns, target_role))
    )
    boundary = F.col("cut")
    loss_length = F.zeroifnull(boundary["reply_length"])
    return groups.select("*", F.posexplode("cuts").alias("place", "cut")).select(
        "conv_id",
        (F.col("first") + F.col("place")).alias("example"),
        F.left("transcript", boundary["end"]).alias("text"),
        (boundary["end"] - len(TURN_END) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
        boundary["reply_length"].isNotNull().alias("has_reply"),
        boundary["is_last"].alias("is_last"),
    )


def parse_turns(text: ColumnOrName) -> Column:
    """Parse an example into an array of turns with their original ``role`` and ``text``."""
    serialized_turns = F.filter(F.split(text, TURN_END), lambda turn: turn != "")
    return F.transform(
        F.transform(
            serialized_turns, lambda turn: F.split(turn, f"{TURN_START}|{TEXT_START}")
        ),
        lambda parts: F.struct(
            unescape(parts[1]).alias("role"), unescape(parts[2]).alias("text")
        ),
    )


def extract_loss_masked_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
