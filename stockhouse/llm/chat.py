"""Conversations as fine-tuning examples: one per assistant turn, with all earlier turns as its context.

Built-in functions only. Offsets count code points.
"""

import re
from dataclasses import dataclass
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockhouse.llm.documents import text_or_empty
from stockhouse.session import get_shuffle_partitions

# The examples of a conversation grow with the square of its turns; a task writes at most this many of them.
_EXAMPLES_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening + role + separator + text + closing``.

    In roles and texts, these three markers, the ``reserved`` strings and the escape character are
    each replaced by the escape character and a code. No text can then pass for a turn, and the
    original can always be read back.
    """

    opening: str = "<s>"
    separator: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    escape_character: str = "\\"

    def __post_init__(self):
        controls = self._controls
        overlapping = any(
            a.endswith(b[:size])
            for a in controls
            for b in controls
            for size in range(1, len(b))
        )
        nested = sum(a in b for a in controls for b in controls) > len(controls)
        if (
            len(self.escape_character) != 1
            or overlapping
            or nested
            or len(self._codes) < len(controls)
        ):
            raise ValueError(
                "control strings must not overlap or contain one another or the escape character"
            )

    @property
    def _controls(self) -> list[str]:
        return [
            self.escape_character,
            self.opening,
            self.separator,
            self.closing,
            *self.reserved,
        ]

    @property
    def _codes(self) -> dict[str, str]:
        unused = [
            code
            for code in "0123456789" + ascii_uppercase
            if code not in "".join(self._controls)
        ]
        return {
            control: self.escape_character + code
            for control, code in zip(self._controls, unused)
        }

    def escape(self, text: Column) -> Column:
        for control, code in self._codes.items():
            text = F.replace(text, F.lit(control), F.lit(code))
        return text

    def unescape(self, text: Column) -> Column:
        for control, code in reversed(self._codes.items()):
            text = F.replace(text, F.lit(code), F.lit(control))
        return text

    def parse(self, formatted: Column) -> Column:
        """The ``(role, text)`` turns that a formatted text was made from."""

        def turn(marked: Column) -> Column:
            role = F.substring_index(
                F.substring_index(marked, self.separator, 1), self.opening, -1
            )
            text = F.substring_index(marked, self.separator, -1)
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), turn
        )


def build_prefix_target_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    assistant: str = "assistant",
) -> DataFrame:
    """Expand rows of ``(conv_id, turn, role, text)`` into ``(conv_id, example, text, loss_start, loss_end, is_last)``.

    Example ``n`` is the conversation up to its ``n``-th assistant turn, and only that reply,
    ``text[loss_start:loss_end]``, is trainable. If turns follow the last reply, or there is no reply,
    one more example holds the whole conversation with an empty loss span, so no turn is ever lost.

    Turns are ordered by number, those without one last, and ties by role and text. A repeated row is
    a repeated turn. A null role or text is empty, and a row without ``conv_id`` is in no conversation.
    Other columns are ignored. One conversation must fit in a row, because its last example is all of it.
    """
    conversations = _format_conversations(
        turns.dropna(subset="conv_id"), template, assistant
    )
    is_long = F.size("targets") > _EXAMPLES_PER_TASK
    shares = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_TASK))
            ),
        )
        .withColumn("targets", F.slice("targets", F.col("first"), _EXAMPLES_PER_TASK))
        .repartition(get_shuffle_partitions(turns.sparkSession), "conv_id", "first")
        .drop("first")
    )
    targets = (
        conversations.filter(~is_long)
        .union(shares)
        .select("conv_id", "transcript", F.inline("targets"))
    )
    text = F.substring("transcript", 1, F.col("end").cast("int"))
    return targets.select(
        "conv_id", "example", text.alias("text"), "loss_start", "loss_end", "is_last"
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """What lies under an example's loss mask, unescaped."""
    start = F.col("loss_start").cast("int")
    end = F.col("loss_end").cast("int")
    return template.unescape(F.substring("text", start + 1, end - start))


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Read the examples back into counts and digests per conversation, to compare with their source.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and ``loss_sha256``
    all trainable text in order. ``formatted_chars`` is the length of all examples together.
    """
    parsed = examples.select(
        "conv_id",
        "example",
        F.length("text").alias("chars"),
        trainable_text(template).alias("reply"),
        F.when(F.col("is_last"), template.parse(F.col("text"))).alias("turns"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    replies = F.sort_array(F.collect_list(F.struct("example", "reply"))).reply
    return parsed.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("long").alias("n_turns"),
        F.max(F.sha2(F.array_join(lines, ""), 256)).alias("turns_sha256"),
        F.sum(F.length("reply")).alias("loss_chars"),
        F.sha2(F.array_join(replies, ""), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def _format_conversations(
    turns: DataFrame, template: ChatTemplate, assistant: str
) -> DataFrame:
    """Each conversation formatted once, with the ``targets``: where each example ends and what it trains."""
    order = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    body = template.escape(F.col("text"))
    is_reply = F.col("role") == assistant
    marked = F.concat(
        F.lit(template.opening),
        template.escape(F.col("role")),
        F.lit(template.separator),
        body,
        F.lit(template.closing),
    )
    # Shuffling before the texts are marked up sends each of them once.
    plain = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    placed = (
        plain.repartition("conv_id")
        .withColumn("marked", marked)
        .select(
            "conv_id",
            "marked",
            is_reply.alias("is_reply"),
            F.when(is_reply, F.length(body)).otherwise(0).alias("trained"),
            F.sum(F.length("marked")).over(so_far).alias("end"),
            (F.count_if(is_reply).over(so_far) - is_reply.cast("int")).alias("example"),
            F.lead("role").over(order).isNull().alias("is_last"),
        )
    )
    loss_end = F.col("end") - len(template.closing)
    target = F.struct(
        "example",
        "end",
        (loss_end - F.col("trained")).alias("loss_start"),
        loss_end.alias("loss_end"),
        "is_last",
    )
    return placed.groupBy("conv_id").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "marked"))).marked, ""
        ).alias("transcript"),
        F.sort_array(
            F.collect_list(F.when(F.col("is_reply") | F.col("is_last"), target))
        ).alias("targets"),
    )
