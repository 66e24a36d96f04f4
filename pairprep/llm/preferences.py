"""Format chosen and rejected conversations for preference tuning, without Python UDFs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairprep.llm.columns import temp_column_name, with_struct_fields
from pairprep.llm.conversations import make_turn
from pairprep.operators.joins import prefilter_by_keys
from pairprep.storage import materialize, releases_scratch

UNKNOWN_ROLE = "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters (ChatML by default) and the roles included in the training loss."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    separator: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.before_role), turn["role"], F.lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return F.concat(turn["text"], F.lit(self.end_of_turn))

    def is_trained(self, turn: Column) -> Column:
        return turn["role"].isin(*self.trained_roles)

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return F.concat(self.header(turn), self.body(turn), F.lit(self.separator))

        return F.array_join(F.transform(turns, render_turn), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask: spans of rendered text covering turn bodies of trained roles.

        Offsets come from lengths, not string search, so delimiters inside a text cannot shift them.
        """

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn))
            end = start + F.length(self.body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(self.is_trained(turn), extended_spans).otherwise(
                acc["spans"]
            )
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        empty_spans = F.array().cast("array<struct<start: int, end: int>>")
        initial = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
        return F.aggregate(turns, initial, accumulate_spans)["spans"]


def _fill_null_turns(turns: str) -> Column:
    def fill_nulls(turn: Column) -> Column:
        return make_turn(
            F.nvl(turn["role"], F.lit(UNKNOWN_ROLE)), F.nvl(turn["text"], F.lit(""))
        )

    return F.coalesce(F.transform(turns, fill_nulls), F.array())


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    matches = F.zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _status(is_identical: Column, both_have_answer: Column) -> Column:
    return (
        F.when(is_identical, "identical")
        .when(both_have_answer, "ok")
        .otherwise("no_answer")
    )


def _format_pairs(
    pairs: DataFrame,
    template: ChatTemplate,
    turn_cols: tuple[str, str],
    has_diverged: Column,
) -> DataFrame:
    """Format each row. Rows where ``has_diverged`` is true add nothing to their pair's prompt."""
    chosen, rejected, prefix_len = temp_cols = (
        temp_column_name(),
        temp_column_name(),
        temp_column_name(),
    )
    df = pairs.withColumns(
        dict(zip((chosen, rejected), map(_fill_null_turns, turn_cols)))
    )
    prefix_len_expr = F.when(has_diverged, 0).otherwise(
        _common_prefix_length(F.col(chosen), F.col(rejected))
    )
    df = df.withColumn(prefix_len, prefix_len_expr)
    fields = [
        F.col(prefix_len).alias("prompt_turns"),
        template.render(F.slice(chosen, 1, F.col(prefix_len))).alias("prompt"),
    ]
    for side, turns in (("chosen", chosen), ("rejected", rejected)):
        completion_turns = F.slice(turns, F.col(prefix_len) + 1, F.size(turns))
        fields.append(template.render(completion_turns).alias(f"{side}_completion"))
        fields.append(template.mask(completion_turns).alias(f"{side}_mask"))
    status = _status(
        F.expr("chosen_completion = '' AND rejected_completion = ''"),
        F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0"),
    )
    return (
        with_struct_fields(df, F.struct(*fields))
        .withColumn("status", status)
        .drop(*temp_cols)
    )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
) -> DataFrame:
    """Split each pair of conversations, arrays of ``(role, text)``, into a prompt and completions.

    The common prefix of ``prompt_turns`` turns is rendered once as ``prompt``. The remaining turns
    become ``chosen_completion`` and ``rejected_completion``. ``chosen_mask`` and ``rejected_mask``
    list the spans ``[start, end)`` of each completion, in code points, that contribute to the loss.
    ``status`` is ``identical`` if the conversations are equal, ``no_answer`` if either loss mask is
    empty, and ``ok`` otherwise.

    All rows are kept, including duplicates, and existing columns with the same names are replaced.
    Null conversations and texts are treated as empty, and null roles as ``unknown``.
    """
    return _format_pairs(
        pairs, template, (chosen_column, rejected_column), F.lit(False)
    )


def _part_states(
    parts: DataFrame, key: str, template: ChatTemplate, turn_cols: tuple[str, str]
) -> DataFrame:
    """Materialize ``(key, part, past_fork, status)``, shuffling only a few numbers per part."""
    chosen, rejected = map(_fill_null_turns, turn_cols)

    def make_position(index: Column) -> Column:
        return F.when(index.isNotNull(), F.struct("part", index.alias("index")))

    def find_last_trained_position(turns: Column) -> Column:
        indices = F.transform(
            turns, lambda turn, index: F.when(template.is_trained(turn), index)
        )
        return make_position(F.array_max(indices))

    positions = parts.dropna(subset=[key, "part"]).select(
        F.col(key).alias("key"),
        "part",
        make_position(
            F.when(chosen != rejected, _common_prefix_length(chosen, rejected))
        ).alias("fork"),
        find_last_trained_position(chosen).alias("chosen"),
        find_last_trained_position(rejected).alias("rejected"),
    )
    positions = materialize(positions, "forks")
    first_diff = F.min("fork")
    status = _status(
        first_diff.isNull(),
        (F.max("chosen") >= first_diff) & (F.max("rejected") >= first_diff),
    )
    pairs = positions.groupBy("key").agg(
        first_diff["part"].alias("fork_part"), status.alias("status")
    )
    states = positions.select("key", "part").distinct().join(pairs, "key")
    states = states.selectExpr("key", "part", "part > fork_part AS past_fork", "status")
    return materialize(states, "part-states")


@releases_scratch
def format_preferences_in_parts(
    parts: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
) -> DataFrame:
    """Like ``format_preferences``, for pairs of any length, with one row per ``key`` and ``part``.

    Both sides must be split at the same turn boundaries, as in ``gather_in_parts``. Concatenating
    the prompts and completions in ``part`` order gives those of the full pair. Mask offsets are
    relative to each row's completion, while ``status`` applies to the full pair. A row with a null
    key or part is treated as a standalone pair.
    """
    turn_cols = (chosen_column, rejected_column)
    multipart_keys = parts.where("part > 0").select(key)
    if multipart_keys.isEmpty():
        return _format_pairs(parts, template, turn_cols, F.lit(False))
    states = _part_states(
        prefilter_by_keys(parts, multipart_keys.distinct(), [key]),
        key,
        template,
        turn_cols,
    )
    state_col = temp_column_name()
    state = F.col(state_col)
    join_condition = (F.col(key) == state["key"]) & (F.col("part") == state["part"])
    df = parts.join(
        states.select(F.struct("*").alias(state_col)), join_condition, "left"
    )
    df = _format_pairs(df, template, turn_cols, state["past_fork"])
    return df.withColumn("status", F.nvl(state["status"], "status")).drop(state_col)
