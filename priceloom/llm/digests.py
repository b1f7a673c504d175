"""Compact digests of operator outputs, for comparing two runs without moving data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    concat_ws,
    crc32,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    trim,
)

from priceloom.functions.numbers import integer_divide
from priceloom.llm.chat import ChatTemplate
from priceloom.llm.expressions import WHITESPACE_PATTERN


def words_sha256(text: Column) -> Column:
    """Return the SHA-256 of a text after trimming and collapsing whitespace to single spaces."""
    return sha2(trim(regexp_replace(text, WHITESPACE_PATTERN, " ")), 256)


def token_digests(documents: DataFrame) -> DataFrame:
    """Replace the token ids in the output of ``read_token_shards`` with an ``ids_crc32`` checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    return documents.select("doc_id", "start", "n_tokens", checksum, "file")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Summarize each ``collapse_runs`` row: run count, longest run, and digests of runs and text.

    Ties for the longest run go to the first one, and its columns are null for a text without runs.
    ``exponent_milli`` is the length of that run divided by its period, in thousandths.
    """
    runs = col("runs")
    longest_index = array_position(runs["length"], array_max(runs["length"])) - 1
    longest_run = get(runs, longest_index.cast("int"))
    lines = transform(
        runs,
        lambda run: format_string("%d,%d,%d\n", run.start, run["length"], run.period),
    )
    return collapsed.select(
        "doc_id",
        size(runs).cast("bigint").alias("n_runs"),
        *(longest_run[name].alias(name) for name in ("start", "length", "period")),
        integer_divide(1000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(concat_ws("", lines), 256).alias("runs_sha256"),
        words_sha256(col("text")).alias("collapsed_sha256"),
    )


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests of the parsed turns and the text under the loss mask.

    ``turns_sha256`` covers the role and text of every turn, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped masked text. Partial SHA-256 digests
    cannot be merged, so unlike formatting, this collects all parts of a conversation in one task.
    """
    text = col("text")
    loss_texts = transform(
        "loss_spans", lambda span: substr(text, span.start + 1, span["length"])
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    parsed_parts = parts.withColumn("turns", template.parse(text)).select(
        "conv_id",
        "part",
        size("turns").alias("n_turns"),
        concat_ws("", serialized_turns).alias("turns"),
        template.unescape(concat_ws("", loss_texts)).alias("loss"),
        length(text).alias("formatted_chars"),
    )

    def hash_parts(col_name: str) -> Column:
        ordered_values = sort_array(collect_list(struct("part", col_name)))[col_name]
        return sha2(concat_ws("", ordered_values), 256).alias(f"{col_name}_sha256")

    return parsed_parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_parts("turns"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_parts("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
