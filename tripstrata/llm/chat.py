"""Convert conversations to supervised training examples, one per reply, using only DataFrame operations."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Output size is quadratic in conversation length, so conversations above this turn count are split across tasks.
_LONG_CONVERSATION_THRESHOLD = 512
_EXAMPLES_PER_CHUNK = 64


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as `begin`, role, `separator`, text, `end`.

    These control strings and any `reserved` strings are escaped in roles and text by inserting a backslash
    after the first character: `</s>` becomes `<\/s>`, which in turn becomes `<\\/s>`. Other text is unchanged.
    """

    begin: str = "<s>"
    separator: str = "<|sep|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self._controls()
        banned_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or banned_chars & set(control[1:])
            for control in controls
        ):
            raise ValueError(
                "a control string has two or more characters, no backslash, and no opening one inside"
            )
        if sum(
            control.startswith(prefix) for control in controls for prefix in controls
        ) > len(controls):
            raise ValueError("no control string may begin with another")

    def _controls(self) -> list[str]:
        return [self.begin, self.separator, self.end, *self.reserved]

    def _after_opening(self, pattern: str) -> str:
        return "|".join(
            rf"(?<={_escape_regex(c[0])}){pattern}(?=\\*+{_escape_regex(c[1:])})"
            for c in self._controls()
        )

    def _replace(self, text: Column, pattern: str, replacement: str) -> Column:
        opening_chars = _escape_regex(
            "".join(sorted({control[0] for control in self._controls()}))
        )
        return F.regexp_replace(
            text,
            f"([{opening_chars}])(?:{self._after_opening(pattern)})",
            f"$1{replacement}",
        )

    def escape(self, text: Column) -> Column:
        """A text without control strings."""
        return self._replace(text, "", r"\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape` to restore the original text."""
        return self._replace(text, r"\\", "")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs, one per turn."""

        def parse_turn(rendered_turn: Column) -> Column:
            role, text = (
                F.substring_index(rendered_turn, self.separator, side)
                for side in (1, -1)
            )
            role = F.substring_index(role, self.begin, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, _escape_regex(self.end)), ""), parse_turn
        )


DEFAULT_TEMPLATE = ChatTemplate()


def _render_conversations(
    turns: DataFrame, template: ChatTemplate, reply_role: str
) -> DataFrame:
    """Render each conversation into its full text (`whole`) and its example boundaries (`stops`)."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    header = F.concat(
        F.lit(template.begin), template.escape(F.col("role")), F.lit(template.separator)
    )
    rendered_turns = (
        turns.select("conv_id", "turn", role, text)
        .withColumn("n_turns", F.row_number().over(turn_window).cast("long"))
        .withColumns({"header": header, "body": template.escape(F.col("text"))})
        .withColumn("written", F.concat("header", "body", F.lit(template.end)))
        .withColumn("end", F.sum(F.length("written")).over(cumulative_window))
    )
    boundary = F.struct(
        "n_turns",
        "end",
        F.length("body").alias("length"),
        (F.col("role") == reply_role).alias("has_reply"),
    )
    conversations = rendered_turns.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"], ""
        ).alias("whole"),
        F.sort_array(F.collect_list(boundary)).alias("stops"),
        F.count("*").alias("all_turns"),
    )
    example_boundaries = F.filter(
        "stops", lambda x: x["has_reply"] | (x["n_turns"] == F.col("all_turns"))
    )
    return conversations.withColumn("stops", example_boundaries)


def _repartition_in_chunks(conversations: DataFrame) -> DataFrame:
    """Split `stops` into chunks and repartition by chunk. `first` is the index of each chunk's first example."""
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.size("stops") - 1, F.lit(_EXAMPLES_PER_CHUNK))
    )
    return (
        conversations.withColumn("first", chunk_starts)
        .withColumn("stops", F.slice("stops", F.col("first") + 1, _EXAMPLES_PER_CHUNK))
        .withColumn(
            "whole", F.left("whole", F.element_at("stops", -1)["end"].cast("int"))
        )
        .repartition("conv_id", "first")
    )


def _explode_example_ends(
    turns: DataFrame, template: ChatTemplate, reply_role: str
) -> DataFrame:
    """Return one row per example boundary. Only very long conversations need a second shuffle."""
    chunks = _render_conversations(turns, template, reply_role).withColumn(
        "first", F.lit(0)
    )
    is_long = F.col("all_turns") > _LONG_CONVERSATION_THRESHOLD
    if (
        not turns.groupBy("conv_id")
        .agg(F.count("*").alias("all_turns"))
        .filter(is_long)
        .isEmpty()
    ):
        chunks = chunks.filter(~is_long).unionByName(
            _repartition_in_chunks(chunks.filter(is_long))
        )
    boundaries = chunks.select(
        "conv_id",
        "whole",
        "all_turns",
        "first",
        F.posexplode("stops").alias("place", "stop"),
    )
    return boundaries.withColumn("example", F.col("first") + F.col("place"))


def expand_replies(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    reply_role: str = "assistant",
    train_end: bool = False,
) -> DataFrame:
    """Build one training example for each `reply_role` turn in `turns` (conv_id, turn, role, text).

    Each example has `conv_id`, a zero-based `example` index, `n_turns` and `text` (all earlier turns plus the
    reply). Only the `loss_length` characters from zero-based offset `loss_start` are trainable. This span covers
    the reply, including its end marker if `train_end` is set. A conversation that does not end in a reply gets
    a final example with an empty span and `has_reply` false, so the `is_last` example always contains every turn.

    Turns are ordered by `turn` with nulls last, breaking ties by role and text. Null roles and text become empty
    strings. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one conversation. Text is
    never truncated, so each conversation must fit in a single string. Empty input returns no rows.
    """
    examples = _explode_example_ends(turns, template, reply_role)
    end, length, has_reply = (
        F.col(f"stop.{name}") for name in ("end", "length", "has_reply")
    )
    return examples.select(
        "conv_id",
        "example",
        "stop.n_turns",
        F.left("whole", end.cast("int")).alias("text"),
        F.when(has_reply, end - len(template.end) - length)
        .otherwise(end)
        .cast("int")
        .alias("loss_start"),
        F.when(has_reply, length + train_end * len(template.end))
        .otherwise(0)
        .alias("loss_length"),
        has_reply,
        (F.col("stop.n_turns") == F.col("all_turns")).alias("is_last"),
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Reconstruct each conversation from its examples and compute checksums to compare with the source.

    `turns_sha256` hashes each parsed turn as role, newline, text, newline. `loss_chars` and `loss_sha256` are the
    length and hash of the unescaped trainable text, in order. `formatted_chars` is the total length of all examples.
    """
    trainable_text = template.unescape(
        F.substring("text", F.col("loss_start") + 1, F.col("loss_length"))
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max(F.when(F.col("is_last"), F.col("text"))).alias("whole"),
        F.sort_array(
            F.collect_list(F.struct("example", trainable_text.alias("reply")))
        ).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parsed_df = conversations.withColumns(
        {
            "turns": template.parse(F.col("whole")),
            "loss": F.array_join("replies.reply", ""),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
