"""Normalize prompt, instruction and message-list records into a canonical list of turns.

The nested field paths of each JSON record are hashed into a schema fingerprint, which selects a
declarative `Layout`. Only built-in DataFrame functions are used.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beaconlake.functions import unique_column_name
from beaconlake.llm.columns import map_lookup


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed role, whose text is the values at `paths` joined by blank lines.

    An `optional` turn is omitted if all of its fields are null or missing.
    """

    role: str
    paths: Sequence[str]
    optional: bool = False

    def read(self, record: Column) -> Column:
        texts = [_text_at(record, path) for path in self.paths]
        joined = F.concat_ws("\n\n", *(F.nullif(text, F.lit("")) for text in texts))
        is_absent = F.lit(self.optional) & F.coalesce(*texts).isNull()
        return F.array_compact(
            F.array(F.when(~is_absent, _turn(F.lit(self.role), joined)))
        )


@dataclass(frozen=True)
class TurnList:
    """One turn per element of the array at `path`. `aliases` maps roles to canonical names."""

    path: str
    role: str
    text: str
    aliases: Sequence[tuple[str, str]] = ()

    def read(self, record: Column) -> Column:
        def parse_turn(message: Column) -> Column:
            role = _text_at(message, self.role)
            return _turn(
                map_lookup(dict(self.aliases), role, role), _text_at(message, self.text)
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat record schema and the rules for extracting its turns.

    A record matches if it has all `required` paths, any subset of the `optional` paths, and no
    additional paths from other layouts. Each path points to a scalar value: `.` selects an object
    field and `[]` selects the elements of an array.
    """

    name: str
    required: Sequence[str]
    optional: Sequence[str]
    turns: Sequence[Turn | TurnList]

    def path_sets(self) -> Iterator[list[str]]:
        for size in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, size):
                yield [*self.required, *optional_paths]


_SYSTEM = Turn("system", ["system"], optional=True)

LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        ["system"],
        [_SYSTEM, TurnList("messages", "role", "content")],
    ),
    Layout(
        "authored_messages",
        ["messages[].author.role", "messages[].content.text"],
        ["system"],
        [_SYSTEM, TurnList("messages", "author.role", "content.text")],
    ),
    Layout(
        "speakers",
        ["conversations[].from", "conversations[].value"],
        ["system"],
        [
            _SYSTEM,
            TurnList(
                "conversations",
                "from",
                "value",
                [("human", "user"), ("gpt", "assistant")],
            ),
        ],
    ),
    Layout(
        "instruction",
        ["instruction", "output"],
        ["system", "input"],
        [
            _SYSTEM,
            Turn("user", ["instruction", "input"]),
            Turn("assistant", ["output"]),
        ],
    ),
    Layout(
        "prompt_completion",
        ["prompt", "completion"],
        ["system"],
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["completion"])],
    ),
    Layout(
        "prompt_response",
        ["prompt", "response"],
        ["system"],
        [_SYSTEM, Turn("user", ["prompt"]), Turn("assistant", ["response"])],
    ),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record`, adding `fingerprint`, `layout` and `turns` (`role` and `text`).

    The fingerprint ignores field order and fields that no layout declares. Null roles and texts
    become empty strings. Null, malformed and unmatched records are kept with null `layout` and
    `turns`, as are records with an empty message array, which exposes no paths. If two layouts have
    the same paths, the first takes precedence. All rows are preserved, including duplicates. Other
    columns pass through unless they share a name with an output column.
    """
    known_paths = sorted(
        {path for layout in layouts for path in (*layout.required, *layout.optional)}
    )
    layout_cases = (
        F.when(F.col("fingerprint") == _fingerprint(F.lit(paths)), layout.name)
        for layout in layouts
        for paths in layout.path_sets()
    )
    temp_column = unique_column_name(records, "_parsed")
    parsed = F.col(temp_column)
    turn_cases = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(t.read(parsed) for t in layout.turns)),
        )
        for layout in layouts
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in known_paths)
    paths = F.array_intersect(
        _field_paths(parsed, F.lit(None), max_depth), F.lit(known_paths)
    )
    return (
        records.withColumn(temp_column, F.try_parse_json("record"))
        .withColumn("fingerprint", _fingerprint(paths))
        .withColumn("layout", F.coalesce(*layout_cases))
        .withColumn("turns", F.coalesce(*turn_cases))
        .drop(temp_column)
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into one `turns` array per `conv_id`.

    Turns are ordered by `turn`, nulls last, then by role and text. Null roles and texts become
    empty strings, duplicate rows are kept as separate turns, and each row with a null `conv_id`
    becomes its own conversation. Other columns are ignored.
    """
    message = _turn(F.col("role"), F.col("text")).alias("said")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("turn"), "turn", message))
    )["said"]
    grouped_df = (
        df.filter(F.isnotnull("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )
    return grouped_df.union(
        df.filter(F.isnull("conv_id")).select("conv_id", F.array(message))
    )


def _turn(role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value, F.lit("")) for value in (role, text))
    return F.struct(role.alias("role"), text.alias("text"))


def _text_at(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "string")


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.sort_array(paths))


def _field_paths(value: Column, path: Column, depth: int) -> Column:
    """Return the distinct paths to scalars nested at most `depth` levels below `value`."""
    if depth == 0:
        is_scalar = ~F.schema_of_variant(value).rlike("^(OBJECT|ARRAY)")
        return F.array_compact(F.array(F.when(value.isNull() | is_scalar, path)))
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")

    def visit_field(field: Column) -> Column:
        return _field_paths(
            field["value"], F.concat_ws(".", path, field["key"]), depth - 1
        )

    def visit_element(element: Column) -> Column:
        return _field_paths(element, F.concat_ws("", path, F.lit("[]")), depth - 1)

    child_paths = F.coalesce(
        F.transform(fields, visit_field), F.transform(elements, visit_element)
    )
    return F.coalesce(F.array_distinct(F.flatten(child_paths)), F.array(path))
