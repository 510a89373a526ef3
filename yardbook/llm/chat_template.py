"""Render chat records as training text with loss masks, and parse them back, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from yardbook.llm.chat_layouts import LAYOUTS, Layout, normalize_turns


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `turn_start`, its role, `role_end`, its text and `turn_end`.

    Roles and texts are escaped by inserting a backslash after the first character of each marker and
    `reserved` string, and by doubling existing backslashes. This prevents text from injecting a turn
    or a model control token. Removing the escape backslashes restores the original text exactly.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: Sequence[str] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "a control string needs two characters and may hold no backslash"
            )
        markers = self.controls[:3]
        if any(
            a[0] in b[1:] or (i != j and a in b)
            for i, a in enumerate(markers)
            for j, b in enumerate(markers)
        ):
            raise ValueError("markers must not be able to overlap")

    @property
    def controls(self) -> list[str]:
        return [self.turn_start, self.role_end, self.turn_end, *self.reserved]

    def escape(self, text: Column) -> Column:
        start_patterns = [
            f"{_quote_regex(token[0])}(?={_quote_regex(token[1:])})"
            for token in self.controls
        ]
        first_characters = _quote_regex(
            "".join(sorted({token[0] for token in self.controls}))
        )
        return regexp_replace(
            text,
            rf"(?=[\\{first_characters}])(?:\\|{'|'.join(start_patterns)})",
            r"$0\\",
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of the `formatted` text and its `loss_spans`."""
        turn_end_bytes = len(self.turn_end.encode())

        def format_turn(turn: Column) -> Column:
            header = concat(
                lit(self.turn_start), self.escape(turn["role"]), lit(self.role_end)
            )
            is_trained = turn["role"].isin(list(self.trained_roles))
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("trained"),
            )

        def get_byte_length(turn: Column) -> Column:
            return (
                octet_length(turn["head"]) + octet_length(turn["body"]) + turn_end_bytes
            )

        def get_loss_span(turn: Column, end: Column) -> Column:
            length = octet_length(turn["body"])
            return when(
                turn["trained"],
                struct(
                    (end - turn_end_bytes - length).alias("start"),
                    length.alias("length"),
                ),
            )

        def concat_turns(escaped: Column) -> Column:
            texts = transform(
                escaped,
                lambda turn: concat(turn["head"], turn["body"], lit(self.turn_end)),
            )
            spans = array_compact(
                zip_with(
                    escaped,
                    _prefix_sums(transform(escaped, get_byte_length)),
                    get_loss_span,
                )
            )
            return struct(
                array_join(texts, "").alias("formatted"), spans.alias("loss_spans")
            )

        return _evaluate_once(transform(turns, format_turn), concat_turns)

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text back into its turns."""

        def parse_turn(fields: Column) -> Column:
            role = substr(fields[0], lit(len(self.turn_start) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        parts = array_remove(split(formatted, _quote_regex(self.turn_end)), "")
        return transform(
            parts,
            lambda part: _evaluate_once(
                split(part, _quote_regex(self.role_end), 2), parse_turn
            ),
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text covered by each span of the loss mask."""

        def extract_span(data: Column, span: Column) -> Column:
            return self.unescape(
                substr(data, span["start"] + 1, span["length"]).cast("string")
            )

        return _evaluate_once(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda span: extract_span(data, span)),
        )


def format_chats(
    df: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add the columns from `normalize_turns`, the `formatted` text and its `loss_spans`.

    Each span gives the `start` and `length`, in UTF-8 bytes, of the text of one turn with a trained role.
    `formatted` and `loss_spans` are null for records with an unknown layout. Rows are formatted
    independently, including duplicates, and empty input returns no rows. Existing columns with the
    output names are overwritten; all others are preserved.
    """
    rendered_df = normalize_turns(df, column, layouts).withColumn(
        "formatted", template.render(col("turns"))
    )
    return rendered_df.withColumns(
        {name: col("formatted")[name] for name in ("formatted", "loss_spans")}
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is referenced repeatedly or inside a loop."""
    return transform(array(value), func)[0]


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums in log n passes with a doubling stride. Appending one by one would be quadratic."""

    def scan_step(totals: Column, stride: Column) -> Column:
        updated = transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )
        return when(stride < size(totals), updated).otherwise(totals)

    return aggregate(lit([1 << bit for bit in range(31)]), values, scan_step)


def _quote_regex(literal: str) -> str:
    return rf"\Q{literal}\E"
