"""Formatting preference pairs for training: one shared prompt and two masked completions.

Everything here is a built-in expression. Formatting works row by row, without a shuffle.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_replace,
    repeat,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``opening + role + after_role + text + closing + after_turn``. The default is ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"

    def header(self, role: Column) -> Column:
        """What precedes the text of a turn."""
        return concat(lit(self.opening), self._defused(role), lit(self.after_role))

    def render(self, turns: Column) -> Column:
        """The text of an array of turns."""
        return _concat_turns(
            turns,
            lambda turn: [
                self.header(turn["role"]),
                self._body(turn),
                lit(self.after_turn),
            ],
        )

    def mask(self, turns: Column) -> Column:
        """A digit for each character of ``render``: 1 for the trained role's text and its closing marker, else 0."""

        def digits(turn: Column) -> list[Column]:
            trained = when(turn["role"] == self.trained_role, "1").otherwise("0")
            return [
                repeat(lit("0"), length(self.header(turn["role"]))),
                repeat(trained, length(self._body(turn))),
                lit("0" * len(self.after_turn)),
            ]

        return _concat_turns(turns, digits)

    def _body(self, turn: Column) -> Column:
        return concat(self._defused(turn["text"]), lit(self.closing))

    def _defused(self, content: Column) -> Column:
        """Put a space after the first character of each marker in the content, so that it cannot forge a turn."""
        markers = [
            re.escape(marker.strip())
            for marker in (self.opening, self.closing)
            if len(marker.strip()) > 1
        ]
        return (
            regexp_replace(content, f"(?={'|'.join(markers)})(.)", "$1 ")
            if markers
            else content
        )


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "pair_id",
    chosen_column: str = "chosen",
    rejected_column: str = "rejected",
) -> DataFrame:
    """Split each pair of conversations, two arrays of ``role, text`` structs, where they first differ.

    Returns per row: its id, ``shared_turns``, ``prompt``, ``chosen``, ``rejected``, ``chosen_mask``,
    ``rejected_mask`` and ``status``. The prompt and a completion together are that whole conversation. If both go
    on with the trained role, its header ends the prompt. The masks are those of ``ChatTemplate.mask``.

    No row is dropped. ``status`` is ``identical`` if the two are the same, ``no_prompt`` if they share no turn,
    ``no_completion`` if one has nothing to train on, and otherwise ``ok``. A null conversation has no turns, null
    turns are skipped, a null text is empty and a null role is ``unknown``.
    """
    chosen = col("chosen")
    rejected = col("rejected")
    shared = col("shared_turns")
    tidy = pairs.select(
        col(id_column).alias("id"),
        _normalize_turns(chosen_column).alias("chosen"),
        _normalize_turns(rejected_column).alias("rejected"),
    )
    agreeing = array_append(
        zip_with(chosen, rejected, lambda a, b: a.eqNullSafe(b)), False
    )
    forked = tidy.withColumn(
        "shared_turns", (array_position(agreeing, False) - 1).cast("int")
    ).select(
        "id",
        shared,
        F.slice(chosen, 1, shared).alias("prompt"),
        F.slice(chosen, shared + 1, size(chosen)).alias("chosen"),
        F.slice(rejected, shared + 1, size(rejected)).alias("rejected"),
    )

    trained = lit(template.trained_role)
    both_answer = (get(chosen, 0)["role"] == trained) & (
        get(rejected, 0)["role"] == trained
    )
    cue = when(both_answer, template.header(trained)).otherwise("")
    both_train = array_contains(chosen["role"], trained) & array_contains(
        rejected["role"], trained
    )
    status = (
        when(size(chosen) + size(rejected) == 0, "identical")
        .when(shared == 0, "no_prompt")
        .when(both_train, "ok")
        .otherwise("no_completion")
    )
    after_cue = length(cue) + 1
    return forked.select(
        col("id").alias(id_column),
        shared,
        concat(template.render(col("prompt")), cue).alias("prompt"),
        substr(template.render(chosen), after_cue).alias("chosen"),
        substr(template.render(rejected), after_cue).alias("rejected"),
        substr(template.mask(chosen), after_cue).alias("chosen_mask"),
        substr(template.mask(rejected), after_cue).alias("rejected_mask"),
        status.alias("status"),
    )


def collect_turns(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Gather rows ``turn, role, text`` into one row per conversation: its id and ``turns``, in order.

    Repeated rows count once. Turns with the same number are ordered by role and text, and turns without a number
    come last. Rows without an id belong to no conversation. Like a document, a conversation must fit in one row.
    """
    known = turns.select(col(id_column).alias("id"), "turn", "role", "text").filter(
        col("id").isNotNull()
    )
    in_order = sort_array(
        collect_set(struct(isnull("turn").alias("unnumbered"), "turn", "role", "text"))
    )
    spoken = transform(in_order, lambda turn: turn.dropFields("unnumbered", "turn"))
    return known.groupBy("id").agg(spoken.alias("turns")).toDF(id_column, "turns")


def _normalize_turns(turns: str) -> Column:
    def filled(turn: Column) -> Column:
        return struct(
            coalesce(turn["role"], lit("unknown")), coalesce(turn["text"], lit(""))
        )

    return coalesce(
        transform(array_compact(turns), filled).cast(_TURNS_TYPE),
        array().cast(_TURNS_TYPE),
    )


def _concat_turns(turns: Column, parts_of: Callable[[Column], list[Column]]) -> Column:
    return array_join(transform(turns, lambda turn: concat(*parts_of(turn))), "")
