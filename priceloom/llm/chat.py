"""Build training texts from chat logs by replaying their events, in pure Spark SQL.

A log has one row per event: ``conv_id``, ``seq`` (the order within the conversation), the ``turn``
it applies to, ``kind``, ``role`` and ``text``. The event kinds are:

``message``, ``edit``
    Set the turn's text.
``delta``
    Appends a streamed chunk to the turn's text.
``regenerate``
    Sets the turn's text and discards all prior events of later turns.
``delete``
    Removes the turn until its text is set again.

Each conversation is split into *parts* of consecutive turns. Events are shuffled once, by
conversation and part, then folded and rendered within each partition, so even a very large
conversation is distributed across many tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    first,
    greatest,
    last,
    length,
    lit,
    rank,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from priceloom.functions.numbers import integer_divide
from priceloom.operators.ordering import preceding_rows_window

TURNS_PER_PART = 512

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text, ``closing``, newline.

    Roles and texts are escaped by doubling every backslash and inserting a backslash after the
    ``<`` of each marker. This prevents text from closing its turn or injecting another one, and is
    fully reversible.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        valid_markers = {m for m in self._markers() if re.fullmatch(r"<[^<>\\]+>", m)}
        if len(valid_markers) != 3:
            raise ValueError(
                "the markers must be three different strings of the form <...>"
            )

    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self._markers():
            text = replace(text, lit(marker), lit(f"<\\{marker[1:]}"))
        return text

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array with the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            body = substr(turn, lit(len(self.opening) + 1))
            role, text = (split_part(body, lit(self.separator), lit(k)) for k in (1, 2))
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        turns = array_remove(split(formatted, f"\\Q{self.closing}\\E\n"), "")
        return transform(turns, parse_turn)


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Replay a chat log and render it with ``template``, one row per conversation part.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans``. Concatenating the parts
    in order gives the full conversation. A loss span holds the 0-based ``start`` and the ``length``
    in code points of a message from a role in ``loss_roles``, excluding markers.

    Edge cases are handled as in ``resolve_final_messages``. Conversations with no remaining turns
    are omitted, and an empty log returns no rows.
    """
    role = template.escape(col("role"))
    header = concat(lit(template.opening), role, lit(template.separator))
    turns = _fold(events, turns_per_part).withColumns(
        {"head": header, "body": template.escape(col("text"))}
    )
    line = concat("head", "body", lit(f"{template.closing}\n"))
    offset = zeroifnull(
        F.sum(length("line")).over(preceding_rows_window(["cell"], ["turn"]))
    )
    with_offsets = turns.withColumn("line", line).select(
        "cell",
        "turn",
        "role",
        "line",
        (offset + length("head")).alias("start"),
        length("body").cast("bigint").alias("length"),
    )
    loss_span = when(col("role").isin(*template.loss_roles), struct("start", "length"))
    lines = sort_array(collect_list(struct("turn", "line")))["line"]
    parts = with_offsets.groupBy("cell").agg(
        count("*").alias("n_turns"),
        concat_ws("", lines).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )
    return parts.select("cell.*", "n_turns", "text", "loss_spans")


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final state of each turn: ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn takes its last non-null role. A null text or role becomes an empty string, null
    ``conv_id`` values form one conversation, and a null ``seq`` or ``turn`` sorts first. Ties on
    ``seq`` are broken by applying deltas last, then by kind, text and role. Events are
    deduplicated. Events with a null or unknown kind are ignored, as are extra columns.
    """
    return _fold(events, turns_per_part).select("cell.conv_id", "turn", "role", "text")


def _fold(events: DataFrame, turns_per_part: int) -> DataFrame:
    partition_key = struct(
        "conv_id", integer_divide(col("turn"), turns_per_part).alias("part")
    )
    is_delta = (col("kind") == "delta").alias("appends")
    valid_events = events.filter(col("kind").isin("delta", *_RESET_EVENT_TYPES)).select(
        partition_key.alias("cell"), "turn", "seq", is_delta, "kind", "text", "role"
    )
    turn_window = Window.partitionBy("cell", "turn")
    order_cols = ["seq", "appends", "kind", "text", "role"]
    ordered_window = turn_window.orderBy(*order_cols)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step = col("step")
    ranked_events = _drop_superseded_events(valid_events).withColumns(
        {
            "step": row_number().over(ordered_window),
            "first_copy": rank().over(ordered_window),
            "speaker": last("role", ignorenulls=True).over(full_window),
        }
    )
    last_reset = F.max(when(~col("appends"), col("first_copy"))).over(turn_window)
    active_events = ranked_events.withColumn(
        "last_reset", zeroifnull(last_reset)
    ).filter((step == col("first_copy")) & (step >= col("last_reset")))
    chunks = sort_array(collect_list(struct("step", "text")))["text"]
    turns = active_events.groupBy("cell", "turn").agg(
        coalesce(first("speaker"), lit("")).alias("role"),
        concat_ws("", chunks).alias("text"),
        bool_or(col("kind") == "delete").alias("deleted"),
    )
    return turns.filter("NOT deleted").drop("deleted")


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Drop events superseded by a later regeneration of an earlier turn, working per ``cell``."""
    last_regenerate_seq = F.max(when(col("kind") == "regenerate", col("seq")))
    earlier_parts_window = preceding_rows_window(["cell.conv_id"], ["cell.part"])
    cross_part_cutoffs = (
        events.groupBy("cell")
        .agg(last_regenerate_seq.alias("rewind"))
        .select("cell", F.max("rewind").over(earlier_parts_window).alias("carried"))
        .filter(col("carried").isNotNull())
    )
    # Rows are ordered by seq within a turn, so preceding rows of that turn cannot supersede an event.
    in_part_cutoff = last_regenerate_seq.over(
        preceding_rows_window(["cell"], ["turn", "seq"])
    )
    cutoff = greatest("within", "carried")
    return (
        events.withColumn("within", in_part_cutoff)
        .join(cross_part_cutoffs, "cell", "left")
        .filter(cutoff.isNull() | (col("seq") >= cutoff))
        .select(*events.columns)
    )
