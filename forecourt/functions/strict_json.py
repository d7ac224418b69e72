"""Strict JSON parsing that preserves scalar types and literals, using Spark's built-in parser.

By default, ``from_json`` ignores trailing content, does not distinguish the string ``"1"`` from the
number ``1``, and reformats numbers. To avoid this, every scalar is first encoded as a tagged string
``"<literal>:<content>"``: the number ``1.50`` becomes ``"1.50:"`` and the string ``"a"`` becomes
``":a"``. The functions here operate on this tagged format; objects and arrays remain JSON strings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+)"'
LITERAL_TOKEN = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+|true|false)(?!\s*:)"
)
SCALAR_TOKEN = rf'(?=[-"0-9tf])(?:{STRING_TOKEN}|{LITERAL_TOKEN})'
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_json(text: Column) -> Column:
    """Parse ``text`` into a tagged value, or null unless it is exactly one valid JSON value."""
    tagged = F.regexp_replace(text, SCALAR_TOKEN, '"$2:$1"')
    # The untagged sentinel is the second element only if the input was a single complete value.
    parsed = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',"end"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return evaluate_once(
        parsed, lambda values: F.when(F.get(values, 1) == "end", F.get(values, 0))
    )


def extract_fields(value: Column, names: Sequence[str]) -> Column:
    """Extract the named fields into a struct. They are null if the value is not a JSON object."""
    tagged_schema, output_schema = (
        ", ".join(f"`{tag}{name}` string" for name in names) for tag in (":", "")
    )
    return F.from_json(value, tagged_schema).cast(f"struct<{output_schema}>")


def deduplicate_keys(pairs: Column) -> Column:
    """Deduplicate (name, value) structs by name, keeping the first position and the last value."""

    def deduplicate(entries: Column) -> Column:
        def get_last_entry(name: Column) -> Column:
            return F.element_at(
                F.filter(entries, lambda pair: pair["name"] == name), -1
            )

        names = F.array_distinct(entries["name"])
        return F.when(F.size(names) == F.size(entries), entries).otherwise(
            F.transform(names, get_last_entry)
        )

    return evaluate_once(pairs, deduplicate)


def members(value: Column) -> Column:
    """Return a JSON object's members in order as (name, value) structs, or null for other types."""
    parsed = F.from_json(value, "map<string, string>")
    pairs = F.transform(
        F.map_entries(parsed),
        lambda pair: F.struct(
            as_text(pair["key"]).alias("name"), pair["value"].alias("value")
        ),
    )
    return deduplicate_keys(pairs)


def parse_array(value: Column) -> Column:
    return F.from_json(value, "array<string>")


def as_text(value: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    return F.when(value.startswith(":"), F.substr(value, F.lit(2)))


def as_literal(value: Column) -> Column:
    """Return the original text of a JSON number or boolean, or null for other types."""
    return F.when(
        value.endswith(":") & ~value.startswith(":"), F.substring_index(value, ":", 1)
    )


def as_number(value: Column) -> Column:
    return as_literal(value).try_cast("double")
