"""SQL expression builders for per-row array operations, near-linear in the array length."""

from __future__ import annotations

from collections.abc import Mapping


def let(bindings: Mapping[str, str], body: str) -> str:
    """Wrap ``body`` in let bindings, each evaluated once and in the given order.

    The optimiser inlines aliased expressions, so one used inside a lambda is re-evaluated for
    every element. Binding it as a lambda argument avoids this. A binding shadows any column with
    the same name.
    """
    for name, expr in reversed(list(bindings.items())):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def _prefix_scan(array_sql: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan that doubles its stride each pass (Hillis-Steele)."""
    strides_sql = (
        "transform(sequence(0, int(log2(size(_all) + 1))), _n -> shiftleft(1, _n))"
    )
    combine_sql = combine_template.format(own="_own", earlier="_so_far[_at - _back]")
    return let(
        {"_all": array_sql},
        f"""aggregate({strides_sql}, _all, (_so_far, _back) ->
            transform(_so_far, (_own, _at) -> if(_at < _back, _own, {combine_sql})))""",
    )


def running_sums(array_sql: str) -> str:
    return _prefix_scan(array_sql, "{own} + {earlier}")


def running_maxima(array_sql: str) -> str:
    return _prefix_scan(array_sql, "greatest({own}, {earlier})")


def regex_literal_sql(pattern: str) -> str:
    """Escape and quote a regular expression as a SQL string literal."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
