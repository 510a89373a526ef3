"""Normalize chat records with mixed layouts into canonical turns, using only built-in Spark functions.

The nested field paths of each JSON record are hashed into a schema fingerprint. The fingerprint selects
a `Layout`, which declares the fields that hold the roles and texts in that record format.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_join,
    array_remove,
    array_sort,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract_all,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from yardbook.llm.documents import get_temp_column_names
from yardbook.operators import running

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
TURNS_PER_PART = 1024

_FINGERPRINT_DIGITS = 16

# Matches a field name, or the start or end of an object or array, in a variant's schema string.
_TYPE_TOKEN = r"(?:`[^`]*+`)++: |\w++: |OBJECT<|ARRAY<|>"


@dataclass(frozen=True)
class RoleField:
    """A role read from a field, with aliases that map layout-specific names to canonical roles."""

    path: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def read(self, node: Column) -> Column:
        role = raw_role = _extract_string(node, self.path)
        for alias, canonical in self.aliases.items():
            role = when(raw_role == alias, canonical).otherwise(role)
        return coalesce(role, lit(""))


@dataclass(frozen=True)
class Turn:
    """A single turn, defined by a fixed role or a `RoleField` and the path to its text.

    Non-empty text at the `extra` path is appended after a blank line. An `optional` turn is omitted
    when its text is missing or null.
    """

    role: str | RoleField
    text: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path that this turn reads to whether it is required."""
        base_paths = (
            [self.text, self.role.path]
            if isinstance(self.role, RoleField)
            else [self.text]
        )
        return dict.fromkeys(base_paths, not self.optional) | (
            {self.extra: False} if self.extra else {}
        )

    def read(self, node: Column) -> Column:
        role = (
            self.role.read(node) if isinstance(self.role, RoleField) else lit(self.role)
        )
        texts = array(
            *(_extract_text(node, path) for path in (self.text, self.extra) if path)
        )
        turn = array(
            struct(
                role.alias("role"),
                array_join(array_remove(texts, ""), "\n\n").alias("text"),
            )
        )
        if self.optional:
            return when(_extract_string(node, self.text).isNotNull(), turn).otherwise(
                array().cast(TURNS_SCHEMA)
            )
        return turn


@dataclass(frozen=True)
class RepeatedTurns:
    """Turns that are read from every element of the array at `path`."""

    path: str
    turns: Sequence[Turn]

    def paths(self) -> dict[str, bool]:
        return {
            f"{self.path}[].{path}": is_required
            for turn in self.turns
            for path, is_required in turn.paths().items()
        }

    def read(self, node: Column) -> Column:
        elements = try_variant_get(node, f"$.{self.path}", "array<variant>")
        return flatten(
            transform(
                elements,
                lambda element: concat(*(turn.read(element) for turn in self.turns)),
            )
        )


@dataclass(frozen=True)
class Layout:
    """A chat record format. `ignored` lists paths from other layouts that may be present but are not read."""

    name: str
    parts: Sequence[Turn | RepeatedTurns]
    ignored: Sequence[str] = ()

    def paths(self) -> dict[str, bool]:
        turn_paths = {
            path: is_required
            for part in self.parts
            for path, is_required in part.paths().items()
        }
        return dict.fromkeys(self.ignored, False) | turn_paths

    def fingerprints(self) -> list[str]:
        """Return a fingerprint for the required paths combined with each subset of the optional paths."""
        required = [path for path, is_required in self.paths().items() if is_required]
        optional = [path for path in self.paths() if path not in required]
        return [
            _fingerprint([*required, *subset])
            for n in range(len(optional) + 1)
            for subset in combinations(optional, n)
        ]

    def read(self, node: Column) -> Column:
        return concat(*(part.read(node) for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Layouts of common fine-tuning dataset formats.
LAYOUTS = (
    Layout(
        "messages",
        [_SYSTEM_TURN, RepeatedTurns("messages", [Turn(RoleField("role"), "content")])],
        ignored=["prompt"],
    ),
    Layout(
        "conversations",
        [
            _SYSTEM_TURN,
            RepeatedTurns(
                "conversations", [Turn(RoleField("from", _ROLE_ALIASES), "value")]
            ),
        ],
    ),
    Layout(
        "contents",
        [
            _SYSTEM_TURN,
            RepeatedTurns(
                "contents", [Turn(RoleField("role", _ROLE_ALIASES), "parts")]
            ),
        ],
    ),
    Layout(
        "exchanges",
        [
            _SYSTEM_TURN,
            RepeatedTurns(
                "dialog.exchanges",
                [Turn("user", "user"), Turn("assistant", "assistant")],
            ),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", extra="input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def normalize_turns(
    records_df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add `field_paths`, `fingerprint`, `layout` and `turns`, derived from the JSON string or struct in `column`.

    The fingerprint only includes paths declared by some layout, so metadata and field order do not affect
    it. Records that are null, invalid JSON or match no layout are kept with null `layout` and `turns`;
    there is no best-effort matching. Text may be a list of content parts, and null texts and roles become
    empty strings. No shuffle is needed. Existing columns with these names are overwritten; others are preserved.
    """
    layout_by_fingerprint = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if (
                layout_by_fingerprint.setdefault(fingerprint, layout.name)
                != layout.name
            ):
                raise ValueError(
                    f"the layouts {layout_by_fingerprint[fingerprint]} and {layout.name} cannot be told apart"
                )
    known_paths = lit(sorted({path for layout in layouts for path in layout.paths()}))
    signature = array_join(
        array_sort(array_intersect(known_paths, "field_paths")), "\n"
    )
    layout_lookup = map_from_arrays(
        lit(list(layout_by_fingerprint)), lit(list(layout_by_fingerprint.values()))
    )

    (parsed_col,) = get_temp_column_names(records_df, "parsed")
    turns = lit(None).cast(TURNS_SCHEMA)
    for layout in layouts:
        turns = when(
            col("layout") == layout.name, layout.read(col(parsed_col))
        ).otherwise(turns)
    is_struct = records_df.schema[column].dataType.typeName() == "struct"
    return (
        records_df.withColumn(
            parsed_col,
            try_parse_json(
                to_json(column) if is_struct else col(column).cast("string")
            ),
        )
        .withColumn("field_paths", field_paths(col(parsed_col)))
        .withColumn(
            "fingerprint", substring(sha2(signature, 256), 1, _FINGERPRINT_DIGITS)
        )
        .withColumn("layout", try_element_at(layout_lookup, col("fingerprint")))
        .withColumn("turns", turns)
        .drop(parsed_col)
    )


def group_messages(
    messages_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Group rows of `conv_id`, `turn`, `role` and `text` into rows of `conv_id`, `part` and a `record` of messages.

    To limit row size, conversations longer than `turns_per_part` turns continue in parts 1, 2 and so on.
    Row numbering for a skewed conversation is also distributed across tasks. Concatenating the formatted
    text of the parts gives the text of the full conversation.

    Messages are ordered by turn (nulls last), then role and text. Duplicates are kept. Null roles and texts
    become empty strings, rows with a null `conv_id` form one conversation, and other columns are ignored.
    """
    if turns_per_part < 1:
        raise ValueError("a part holds at least one turn")
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turns_df = messages_df.select(
        "conv_id", "turn", role.alias("role"), text.alias("content")
    )
    sort_keys = [asc_nulls_last("turn"), "role", "content"]
    numbered_df = running.with_running_aggregates(
        turns_df, ["conv_id"], sort_keys, {"place": running.position()}
    )
    part = floor((col("place") - 1) / turns_per_part).alias("part")
    sorted_messages = sort_array(
        collect_list(struct("place", struct("role", "content").alias("message")))
    )
    return numbered_df.groupBy("conv_id", part).agg(
        struct(sorted_messages["message"].alias("messages")).alias("record")
    )


def field_paths(record: Column) -> Column:
    """The path of every field of a variant, at any depth, such as `messages` and `messages[].role`."""

    def build_state(parents: Column, path: Column, collected: Column) -> Column:
        return struct(parents, path, collected).cast(
            "struct<parents: array<string>, path: string, found: array<string>>"
        )

    def consume_token(acc: Column, token: Column) -> Column:
        parents = acc["parents"]
        path = acc["path"]
        collected = acc["found"]
        field_path = concat_ws(
            ".", try_element_at(parents, lit(-1)), left(token, length(token) - 2)
        )
        return (
            when(
                token == "OBJECT<",
                build_state(array_append(parents, path), path, collected),
            )
            .when(
                token == "ARRAY<",
                build_state(
                    array_append(parents, path),
                    concat_ws("", path, lit("[]")),
                    collected,
                ),
            )
            .when(
                token == ">",
                build_state(F.slice(parents, 1, size(parents) - 1), path, collected),
            )
            .otherwise(
                build_state(parents, field_path, array_append(collected, field_path))
            )
        )

    tokens = regexp_extract_all(schema_of_variant(record), lit(_TYPE_TOKEN), 0)
    return aggregate(
        tokens,
        build_state(array(), lit(None), array()),
        consume_token,
        lambda acc: acc["found"],
    )


def _fingerprint(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:_FINGERPRINT_DIGITS]


def _extract_string(node: Column, path: str) -> Column:
    return try_variant_get(node, f"$.{path}", "string")


def _extract_text(node: Column, path: str) -> Column:
    """Extract the text at `path`, concatenating it if it is a list of parts. Non-text parts, such as images, are skipped."""

    def extract_part_text(part: Column) -> Column:
        return when(schema_of_variant(part) == "STRING", part.cast("string")).otherwise(
            _extract_string(part, "text")
        )

    parts = try_variant_get(node, f"$.{path}", "array<variant>")
    return coalesce(
        array_join(transform(parts, extract_part_text), ""), _extract_string(node, path)
    )
