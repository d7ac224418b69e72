"""SQL expressions for generating candidate PII spans and extracting their features.

All patterns have bounded backtracking, so long runs of digits or letters are matched in linear
time without growing the stack.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from forecourt.llm.in_row import let, regex_literal_sql, running_sums

PII_TYPES = ("email", "ip", "card", "phone")
CHARS_BEFORE, CHARS_AFTER = 40, 16

DIGITS_SQL = "regexp_replace(value, '[^0-9]', '')"


def luhn_sum_sql(digits: str) -> str:
    """Build SQL for the Luhn checksum, which is a multiple of 10 for valid card numbers."""
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[ascii(digit) - 48]"
    return f"""aggregate(
        transform(regexp_extract_all(reverse({digits}), '[0-9]', 0),
            (digit, place) -> if(place % 2 = 0, ascii(digit) - 48, {doubled})),
        0, (total, term) -> total + term)"""


def _rlike_sql(expr: str, pattern: str) -> str:
    return f"{expr} RLIKE {regex_literal_sql(pattern)}"


class CandidateGenerator(NamedTuple):
    """A rule that emits each leftmost non-overlapping match whose ``value`` passes ``check``.

    ``sign`` names a cheap predicate in ``PREFILTERS`` that holds for every text with a match.
    """

    kind: str
    sign: str
    pattern: str
    check: str = "true"


PREFILTERS = {
    "has_at_sign": "contains(text, '@')",
    "has_colon": "contains(text, ':')",
    "has_digit": _rlike_sql("text", "[0-9]"),
    "has_domain": _rlike_sql("text", r"[.\[({ ](?:(?<=\.)[A-Za-z]|(?i:dot)[\])} ])"),
}

# Patterns for well-formed PII, which is always reported regardless of the model.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "has_at_sign",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "has_digit",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> nvl(try_cast(part AS int) <= 255, false))",
    ),
    CandidateGenerator(
        "card",
        "has_digit",
        r"[0-9](?:[ -]?[0-9])++",
        f"length({DIGITS_SQL}) BETWEEN 14 AND 19 AND {luhn_sum_sql('value')} % 10 = 0",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"\+[0-9][ ().0-9-]+[0-9]",
        f"length({DIGITS_SQL}) BETWEEN 10 AND 15",
    ),
)

_OBFUSCATED_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_OBFUSCATED_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"

# High-recall patterns for possible PII. Matches can overlap and include many false positives.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        "has_domain",
        rf"(?i)(?<![\w.%+-])[\w.%+-]{{1,64}}+{_OBFUSCATED_AT}[a-z0-9-]{{1,63}}+"
        rf"(?:{_OBFUSCATED_DOT}[a-z][a-z0-9-]{{1,62}}+){{1,5}}",
    ),
    CandidateGenerator(
        "ip",
        "has_colon",
        r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "ip", "has_digit", r"(?<!\d)\d{1,3}(?:(?:\[\.\]|\(\.\)| dot )\d{1,3}){3}(?!\d)"
    ),
    CandidateGenerator("card", "has_digit", r"(?<!\d)\d{13,19}+(?!\d)"),
    CandidateGenerator(
        "card",
        "has_digit",
        r"(?<!\d)\d{4}([ .-])(?:\d{6}\1\d{4,5}|\d{4}\1\d{4}\1\d{4})(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        "has_digit",
        r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{3,4}[ .-]?\d{3,4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", "has_digit", r"(?<!\d)0\d{1,4}+(?:[ .-]\d{1,4}+){3,5}(?!\d)"
    ),
    CandidateGenerator(
        "phone", "has_digit", r"(?<!\d)(?:\d{7,12}+|\d{3}[ .-]\d{4})(?!\d)"
    ),
)

# Context keywords that indicate each PII type, followed by those that indicate non-PII values.
PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|contact|write|reach|correo|courriel|kontakt",
    "ip": "ip|ipv[46]|address|client|host|server|login|from",
    "card": "card|visa|mastercard|amex|credit|debit|payment|carte|karte|kreditkarte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|whatsapp|telefon|téléphone|teléfono",
}
NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|ean|serial|tracking|ticket|reference|ref|id|sku|part|item|version|build|"
    "timestamp|total|price|population|years?|pages?|available|hosted|online|look|visit"
)
UNITS_PATTERN = "%|€|\\$|usd|eur|euros?|dollars?|km|kg|ms|bytes|people|views"

FEATURES = {
    "generator": "generator",
    "length": "length(value)",
    "digits": f"length({DIGITS_SQL})",
    "first_digit": f"ascii({DIGITS_SQL})",
    "number_groups": "regexp_count(value, '[0-9]+')",
    "last_group": "length(regexp_extract(value, '[0-9]*$', 0))",
    "passes_luhn": f"kind = {PII_TYPES.index('card')} AND {luhn_sum_sql('value')} % 10 = 0",
    "dots": "regexp_count(value, '[.]')",
    "dashes": "regexp_count(value, '[/-]')",
    "spaces": "regexp_count(value, ' ')",
    "colons": "regexp_count(value, ':')",
    "double_colon": "contains(value, '::')",
    "at_sign": "contains(value, '@')",
    "plus_or_bracket": _rlike_sql("value", r"^\+|[\[({]"),
    "spelled_dot": _rlike_sql("value", r"(?i)\Wdot\W"),
    "glued_before": _rlike_sql("before", r"(?:[\p{L}\p{N}_=/#$€£]|\w[.,-])\z"),
    "glued_after": _rlike_sql("after", r"^(?:[\p{L}\p{N}_]|[.,-]\d)"),
    "number_before": _rlike_sql("before", r"[\d)] \z"),
    "number_after": _rlike_sql("after", r"^ \d"),
    "own_cue": "CASE kind "
    + " ".join(
        f"WHEN {PII_TYPES.index(pii_type)} THEN "
        + _rlike_sql("before", rf"(?iU)\b(?:{keywords})\b\D{{0,20}}\z")
        for pii_type, keywords in PII_CONTEXT_PATTERNS.items()
    )
    + " END",
    "other_cue": _rlike_sql(
        "before || value", rf"(?i)\b(?:{NON_PII_CONTEXT_PATTERN})\b"
    ),
    "unit_after": _rlike_sql("after", rf"(?i)^ ?(?:{UNITS_PATTERN})(?![\w%$])"),
}


def features_sql(span: str) -> str:
    """Build SQL for a candidate span's format and context features, as an array of doubles."""
    fields = {
        name: f"{span}.{name}"
        for name in ("kind", "generator", "value", "before", "after")
    }
    return let(
        fields,
        f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})",
    )


def _generator_spans_sql(generator: CandidateGenerator, generator_id: int) -> str:
    """Build SQL for one generator's candidate spans.

    Offsets are prefix sums of match and gap lengths, which avoids searching the text for each match.
    """
    pattern = regex_literal_sql(generator.pattern)
    lengths = "transform(found, (value, at) -> length(gaps[at]) + length(value))"
    left_context = "concat_ws('', get(gaps, at - 1), get(found, at - 1), gaps[at])"
    span = f"""struct(
        ends[at] - length(value) AS start, {PII_TYPES.index(generator.kind)} AS kind, ends[at] AS end,
        {generator_id} AS generator, value AS value,
        right({left_context}, {CHARS_BEFORE}) AS before,
        left(concat_ws('', gaps[at + 1], get(found, at + 1)), {CHARS_AFTER}) AS after)"""
    bindings = {
        "found": f"if({generator.sign}, regexp_extract_all(text, {pattern}, 0), array())",
        "gaps": f"if(size(found) > 0, split(text, {pattern}), array())",
        "ends": running_sums(lengths),
    }
    validated_spans = (
        f"transform(found, (value, at) -> if({generator.check}, {span}, NULL))"
    )
    return let(bindings, f"filter({validated_spans}, span -> span IS NOT NULL)")


def candidate_spans_sql(generators: Sequence[CandidateGenerator]) -> str:
    """Build SQL for the candidate spans of all generators, for use inside ``bind_text_sql``."""
    return f"concat({', '.join(_generator_spans_sql(generator, i) for i, generator in enumerate(generators))})"


def bind_text_sql(text_sql: str, body: str) -> str:
    """Build SQL that evaluates ``body`` with ``text`` and the ``PREFILTERS`` results in scope."""
    return let({"text": text_sql, **PREFILTERS}, body)
