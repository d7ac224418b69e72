"""Synthetic sentences with labelled PII, for training a detector without annotated data.

In a value format, ``#`` is any digit, ``%`` a digit from 2 to 9, ``^`` a hexadecimal digit, ``~`` a
letter and ``!`` a Luhn check digit. In a context template, ``{}`` is the placeholder for the value.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.draws import DEFAULT_SEED
from forecourt.llm.pii_candidates import luhn_sum_sql

N_EXAMPLES = 6_000


class _ExampleSpec(NamedTuple):
    """Value formats (``shapes``) and the context templates (``settings``) they can appear in.

    ``kind`` is the PII type, or None for negative examples.
    """

    kind: str | None
    shapes: Sequence[str]
    settings: Sequence[str]


_PLAIN_CONTEXTS = (
    "{}",
    "~~~ ~~~~~ {} ~~~~ ~~",
    "~~~~.\n{}, ~~~",
    "~~~~~, {}. ~~~",
    "~~ | {} | ~~",
    "~~ {}***",
)
_NUMERIC_CONTEXTS = (
    "~~~ {} ###.##.###.#",
    "###.##.#.### {} ~~~",
    "{} %###############",
    "%############### {}",
)
_EMBEDDED_CONTEXTS = (
    '"^^^^a{}f^^^^"',
    "/~~~~/{}/~~",
    "?~~={}&~",
    "~~~_{}.~~~",
    "0.{}",
    "^^^^-{}",
    '"{}c^^^^^"',
)
_NON_PII_CONTEXTS = (
    "Order {} has shipped",
    "invoice no. {}",
    "ISBN {}",
    "serial number: {}",
    "your tracking code is {}",
    "item {} ~~~",
    "timestamp {}",
    "a total of {} ~~~~",
    "~~~~ {} EUR",
    "~~ {} bytes",
)
_EMAIL_CONTEXTS = ("Email: {}", "write to {} for details", "contact {}.", "Kontakt: {}")
_IP_CONTEXTS = ("login from {}", "IP address {} was blocked", "client: {}")
_CARD_CONTEXTS = (
    "Card number: {}",
    "my Visa is {} ~~~",
    "paid by credit card {}.",
    "tarjeta {}",
)
_PHONE_CONTEXTS = (
    "Call {} today",
    "Tel.: {}",
    "my phone number is {}.",
    "Fax {}",
    "Telefon {}",
    "mobile: {}",
)

_CARD_FORMATS = (
    "4##############!",
    "5##############!",
    "%##############!",
    "37############!",
    "4### #### #### ###!",
    "5###-####-####-###!",
    "%###.####.####.###!",
    "37## ###### ####!",
)
_NONSTANDARD_CARD_FORMATS = ("4###########!", "4###############", "5### #### #### ####")
_LONG_NUMBER_FORMATS = (
    "4###############",
    "5###############",
    "%###############",
    "%##############",
    "#############",
    "1#################",
    "%### #### #### ####",
    "%###-####-####-####",
    "19## 19## 20## 20##",
)
_PHONE_FORMATS = (
    "(%##) %##-####",
    "(%##) %## ####",
    "%##-%##-####",
    "%##.%##.####",
    "(0##) #### ####",
    "0% ## ## ## ##",
    "0%.##.##.##.##",
    "00## ## #### ####",
)
_INTERNATIONAL_PHONE_FORMATS = (
    "+1 (%##) %##-####",
    "+1-%##-%##-####",
    "+%# ## #### ####",
    "+%# ### #######",
)
_BARE_NUMBER_FORMATS = (
    "%#########",
    "0##########",
    "%##-####",
    "%######",
    "%## ### ###",
    "0###/#######",
)
_QUANTITY_FORMATS = ("19##-20##", "##.######", "%#.###.###")

_EXAMPLE_SPECS = (
    _ExampleSpec(
        "email",
        (
            "~~~~.~~~~~ [at] ~~~~~~ [dot] com",
            "~~~~~(at)~~~~~~~.org",
            "~~~## at ~~~~~ dot net",
            "~~~~~~ AT ~~~~ DOT co DOT uk",
            "~~~~~ @ ~~~~~~~.de",
            "~~~~~~.##@~~~~#.~~~~~~~.com",
        ),
        _PLAIN_CONTEXTS + _EMAIL_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        (
            "~~~~~~~ at ~~~~~~.com",
            "available at www.~~~~~.org",
            "look at ~~~~~.html",
            "~~ at ~~~.io",
        ),
        _PLAIN_CONTEXTS,
    ),
    _ExampleSpec(
        "ip",
        (
            "2^^^:^^^:^^^^:^:^^^^:^^^^:^^:^^^^",
            "2^^^:^^^^::^^^^:^^^",
            "fe80::^^^^:^^^^:^^^^:^^^^",
            "2^^^:^^^::^",
            "1##[.]##[.]#[.]1##",
            "%# dot 1## dot # dot ##",
        ),
        _PLAIN_CONTEXTS + _IP_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        ("1#:##:##", "#:##:##", "##:##:##:##", "#:#:#", "a::b", "::#"),
        _PLAIN_CONTEXTS + _IP_CONTEXTS,
    ),
    _ExampleSpec("card", _CARD_FORMATS, _PLAIN_CONTEXTS + _NUMERIC_CONTEXTS),
    _ExampleSpec("card", _CARD_FORMATS + _NONSTANDARD_CARD_FORMATS, _CARD_CONTEXTS),
    _ExampleSpec(None, _LONG_NUMBER_FORMATS, _PLAIN_CONTEXTS + _NUMERIC_CONTEXTS),
    _ExampleSpec(
        None,
        _LONG_NUMBER_FORMATS + _CARD_FORMATS,
        _NON_PII_CONTEXTS + _EMBEDDED_CONTEXTS,
    ),
    _ExampleSpec("phone", _PHONE_FORMATS, _PLAIN_CONTEXTS),
    _ExampleSpec(
        "phone", _INTERNATIONAL_PHONE_FORMATS, _PLAIN_CONTEXTS + _NUMERIC_CONTEXTS
    ),
    _ExampleSpec("phone", _PHONE_FORMATS + _BARE_NUMBER_FORMATS, _PHONE_CONTEXTS),
    _ExampleSpec(
        None,
        _BARE_NUMBER_FORMATS + _QUANTITY_FORMATS,
        _PLAIN_CONTEXTS + _NUMERIC_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        ("1##.1##.1##.1##", "%#.1##.2##.#", "0#.0#.20## 1#.##", "#####-####"),
        _PLAIN_CONTEXTS,
    ),
    _ExampleSpec(
        None,
        (*_BARE_NUMBER_FORMATS, "%##-###-####"),
        _NON_PII_CONTEXTS + _EMBEDDED_CONTEXTS,
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``text`` rows with ground-truth ``spans``. About half are hard negatives with no spans."""

    def random_int_sql(salt: str, upper_bound: str | int) -> str:
        return f"int(pmod(xxhash64(id, {seed}, {salt}), {upper_bound}))"

    def fill_template_sql(template: str, alias: str) -> str:
        alphabet = """CASE mark WHEN '#' THEN '0123456789' WHEN '%' THEN '23456789'
            WHEN '^' THEN '0123456789abcdef' WHEN '~' THEN 'abcdefghijklmnopqrstuvwxyz'
            ELSE mark END"""
        char_index = random_int_sql(
            f"'{alias}', at", f"greatest(length({alphabet}), 1)"
        )
        sample_char = f"(mark, at) -> substr({alphabet}, {char_index} + 1, 1)"
        return f"array_join(transform(split({template}, ''), {sample_char}), '') AS {alias}"

    def random_choice_sql(array_col: str) -> str:
        return f"{array_col}[{random_int_sql(repr(array_col), f'size({array_col})')}]"

    specs = F.from_json(
        F.lit(json.dumps([spec._asdict() for spec in _EXAMPLE_SPECS])),
        "array<struct<kind: string, shapes: array<string>, settings: array<string>>>",
    )
    partial_luhn_sum = luhn_sum_sql("replace(value, '!', '0')")
    span = "struct(kind, length(before) AS start, length(before || value) AS end)"
    return (
        spark.range(n_examples)
        .withColumn("families", specs)
        .selectExpr("id", f"inline(array({random_choice_sql('families')}))")
        .withColumn(
            "around", F.expr(f"split({random_choice_sql('settings')}, '[{{][}}]')")
        )
        .selectExpr(
            "kind",
            fill_template_sql("around[0]", "before"),
            fill_template_sql(random_choice_sql("shapes"), "value"),
            fill_template_sql("around[1]", "after"),
        )
        .withColumn(
            "value",
            F.expr(f"replace(value, '!', string(pmod(-{partial_luhn_sum}, 10)))"),
        )
        .withColumn("spans", F.expr(f"if(kind IS NULL, array(), array({span}))"))
        .selectExpr("before || value || after AS text", "spans")
    )
