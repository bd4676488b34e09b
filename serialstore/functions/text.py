"""Text rendering as column expressions: timestamps, padding, escaping, templates.

Everything here is a built-in Spark expression, so an export of any size is
rendered on the executors inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_SECONDS_PER_DAY = 86_400


def timestamp_text(ts: Column) -> Column:
    """A timestamp as its UTC instant: ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``.

    The fraction has six digits and appears only when the microseconds are not
    zero.  The text is computed from the instant itself (microseconds since the
    epoch), so it does not depend on the session time zone.
    """
    micros = F.unix_micros(ts)
    # Dividing microseconds as doubles would round far dates up to the next second.
    seconds = F.unix_seconds(ts)
    fraction = micros - seconds * F.lit(_MICROS_PER_SECOND)
    day = F.floor(seconds / F.lit(_SECONDS_PER_DAY))
    of_day = seconds - day * F.lit(_SECONDS_PER_DAY)
    clock = F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        (of_day / 3600).cast("int"),
        ((of_day % 3600) / 60).cast("int"),
        (of_day % 60).cast("int"),
    )
    frac_text = F.when(fraction == 0, F.lit("")).otherwise(F.format_string(".%06d", fraction))
    return F.when(ts.isNull(), F.lit(None)).otherwise(F.concat(clock, frac_text, F.lit("+00:00")))


def pad_left(text: Column, width: int) -> Column:
    """Right-align in ``width`` code points; a longer value is kept whole."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def pad_right(text: Column, width: int) -> Column:
    """Left-align in ``width`` code points; a longer value is kept whole."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


# HTML special characters and their entities, replaced in this order ('&' first).
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")]


def html_escape(text: Column) -> Column:
    """Escape &, <, >, double and single quotes; nothing else changes."""
    out = text
    for char, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def text_or_empty(value: Column) -> Column:
    """The value as text, or empty text for null."""
    return F.coalesce(value.cast("string"), F.lit(""))


# Column layout of the users client's report: (header text, width, alignment),
# with two spaces after the id column and one space between the others.
USERS_REPORT_LAYOUT = [("id", 3, "right"), ("full_name", 20, "left"), ("email", 22, "left"), ("age", 3, "right")]
USERS_REPORT_RULE = "-" * 55


def fixed_width_line(values: list[Column], layout: list[tuple[str, int, str]] = USERS_REPORT_LAYOUT) -> Column:
    """Lay out one report line: each value padded to its width, never cut."""
    cells = []
    for value, (_, width, align) in zip(values, layout):
        text = text_or_empty(value)
        cells.append(pad_left(text, width) if align == "right" else pad_right(text, width))
    first, *rest = cells
    parts = [first, F.lit("  ")]
    for i, cell in enumerate(rest):
        if i:
            parts.append(F.lit(" "))
        parts.append(cell)
    return F.concat(*parts)


def html_row(cells: list[Column], tag: str = "td") -> Column:
    """``<tr><td>a</td>...</tr>`` from already escaped cell texts."""
    parts = [F.lit("<tr>")]
    for cell in cells:
        parts += [F.lit(f"<{tag}>"), cell, F.lit(f"</{tag}>")]
    parts.append(F.lit("</tr>"))
    return F.concat(*parts)
