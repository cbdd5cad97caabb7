"""Rebuilding conversations from event logs and formatting them for training, with built-in functions alone.

A log has the columns `conv_id`, `seq` (the order of events in the conversation), `turn` (the message
concerned), `kind`, `role` and `text`. The kinds are:

- `message`: the turn is written with this text.
- `delta`: the text is appended to the turn, as when an answer is streamed.
- `edit`: the text replaces the turn's; later turns stay.
- `regenerate`: the turn starts over with this text, and later turns written before that are dropped.
- `delete`: the turn is removed.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    floor,
    greatest,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from studylake.llm.tables import text_or_empty
from studylake.operators.joins import lookup

EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is `turn_start`, role, `role_end`, text, `turn_end`. The texts of `trained_roles` carry the loss.

    Inside roles and texts, those markers and the `reserved` strings get a backslash after their first
    character. One that has backslashes there already gets one more, which makes escaping reversible
    and leaves all other text as it is.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            endings = tuple(control[start:] for start in range(1, len(control)))
            overlaps = any(
                other.startswith(endings) or control in other != control
                for other in self.controls
            )
            if len(control) < 2 or "\\" in control or overlaps:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or overlaps a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        """Every string that must not appear in an escaped text."""
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return regexp_replace(text, self._first_characters(r"\\*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        return regexp_replace(text, self._first_characters(r"\\+") + r"\\", "$1")

    def _first_characters(self, backslashes: str) -> str:
        options = (
            f"{re.escape(control[0])}(?={backslashes}{re.escape(control[1:])})"
            for control in self.controls
        )
        return f"({'|'.join(options)})"


def reconstruct_messages(
    events: DataFrame, turns_per_part: int | None = None
) -> DataFrame:
    """The final messages of a log: `conv_id`, `part`, `turn`, `role` and `text`.

    The log is sorted and folded per conversation and turn, so a busy conversation is spread over
    tasks, and only the events that make up a final text are ever held together. The messages of one
    `part` then meet in a task. That is the whole conversation, as part 0, unless `turns_per_part` cuts
    it by turn number, in which case no conversation is too long.

    A turn has the last role that its events name. Null roles and texts are empty, a null `seq` comes
    first, and a null `conv_id` or `turn` is a value like any other. Events of a null or unknown kind
    have no effect, and one that is logged twice counts once. At equal `seq`, deltas come last, and
    then kind and text decide. Other columns are ignored, and an empty log gives no messages.
    """
    kind, seq = col("kind"), col("seq")
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    log = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id", "turn", "seq", "kind", "role", "text"
    )
    log = log.withColumns(
        {"part": part, "text": text_or_empty("text"), "adds": kind == "delta"}
    )
    newest_first = Window.partitionBy("conv_id", "turn").orderBy(
        *map(desc, ("seq", "adds", "kind", "text"))
    )
    live = (
        count_if(~col("adds")).over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        == 0
    )
    fragments = sort_array(
        collect_set(when(col("live"), struct("seq", "adds", "text")))
    )
    named = F.max(when(col("role").isNotNull(), struct("seq", "role")))
    regenerated = F.max(when(kind == "regenerate", seq)).alias("regenerated")
    turns = (
        log.withColumn("live", live)
        .groupBy("conv_id", "part", "turn")
        .agg(
            coalesce(named["role"], lit("")).alias("role"),
            array_join(fragments["text"], "").alias("text"),
            bool_or(col("live") & (kind == "delete")).alias("deleted"),
            F.min(when(col("live"), seq)).alias("written"),
            regenerated,
        )
    )
    restarted = F.max("regenerated").over(
        _preceding_rows_window("turn", "conv_id", "part")
    )
    if turns_per_part:
        in_earlier_parts = (
            F.max("regenerated")
            .over(_preceding_rows_window("part", "conv_id"))
            .alias("carried")
        )
        carried = (
            log.groupBy("conv_id", "part")
            .agg(regenerated)
            .select("conv_id", "part", in_earlier_parts)
        )
        turns = lookup(turns, carried, ["conv_id", "part"], match_nulls=True)
        restarted = greatest(restarted, "carried")
    current = turns.withColumn("outdated", restarted > col("written")).filter(
        "outdated IS NOT TRUE AND NOT deleted"
    )
    return current.select("conv_id", "part", "turn", "role", "text")


def render_conversations(
    messages: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the result of `fold_events` as `conv_id`, `part`, `formatted` and `loss_spans`.

    The spans give the `start` and `length`, in UTF-8 bytes, of each trained text within `formatted`.
    A null turn comes last. Joined in order, the parts of a conversation give the text of the whole.
    """
    header = concat(
        lit(template.turn_start),
        template.escape(text_or_empty("role")),
        lit(template.role_end),
    )
    turns = messages.select(
        "conv_id",
        "part",
        "turn",
        header.alias("header"),
        template.escape(text_or_empty("text")).alias("body"),
        col("role").isin(*template.trained_roles).alias("trained"),
    )
    whole = concat("header", "body", lit(template.turn_end))
    before = coalesce(
        F.sum(octet_length(whole)).over(
            _preceding_rows_window("turn", "conv_id", "part")
        ),
        lit(0),
    )
    span = struct(
        (before + octet_length("header")).alias("start"),
        octet_length("body").alias("length"),
    )
    in_order = sort_array(
        collect_list(struct(isnull("turn"), "turn", whole.alias("whole")))
    )
    return (
        turns.withColumn("span", when(col("trained"), span))
        .groupBy("conv_id", "part")
        .agg(
            array_join(in_order["whole"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Fold a log and render it. A conversation without any final message gets no row."""
    return render_conversations(reconstruct_messages(events, turns_per_part), template)


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The `role` and `text` of each turn of a formatted conversation, unescaped."""

    def parse(turn: Column) -> Column:
        fields = split(
            substr(turn, lit(len(template.turn_start) + 1)),
            re.escape(template.role_end),
            2,
        )
        return struct(
            template.unescape(fields[0]).alias("role"),
            template.unescape(fields[1]).alias("text"),
        )

    return transform(
        F.filter(
            split(formatted, re.escape(template.turn_end)), lambda turn: turn != ""
        ),
        parse,
    )


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """The unescaped text under each loss span."""

    def under(content: Column, span: Column) -> Column:
        return template.unescape(
            substr(content, (span["start"] + 1).cast("int"), span["length"]).cast(
                "string"
            )
        )

    # Passing the bytes in as an array of one converts the text once, instead of once per span.
    as_bytes = array(formatted.cast("binary"))
    return transform(
        as_bytes,
        lambda content: transform(loss_spans, lambda span: under(content, span)),
    )[0]


def _preceding_rows_window(order: str, *group: str) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(asc_nulls_last(order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
