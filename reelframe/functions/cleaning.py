"""Column rules that turn one loose raw film field into one typed clean value.

Each function maps raw string columns to a clean column.  They are plain
built-in expressions, so Catalyst can fold them, prune what a report does not
read and keep the projection in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelframe.functions.text import first_int, items, strip, whole_int

SERIES_KIND = "Phim bộ"
SINGLE_KIND = "Phim lẻ"
UPDATING_TEXT = "Đang cập nhật"
NOT_AVAILABLE = "N/A"

# The fixed lifecycle dictionary: raw state text -> condition label.
STATE_LABELS: dict[str, str] = {
    "Đang chiếu": "Ongoing",
    "Hoàn thành": "Completed",
    "Đang cập nhật": "Updating",
}
UNKNOWN_CONDITION = "Unknown"


def series_flag(kind: Column) -> Column:
    """1 when the kind is exactly the series text, else 0 (null included).

    Despite the column name IsMovies, 1 means series.
    """
    return F.when(kind == F.lit(SERIES_KIND), F.lit(1)).otherwise(F.lit(0)).cast("int")


def release_year(year_text: Column) -> Column:
    """First run of four ASCII digits, with no range check."""
    return first_int(year_text, "[0-9]{4}")


def episode_count(episodes: Column) -> Column:
    """First run of ASCII digits of the episode total."""
    return first_int(episodes, "[0-9]+")


def aired_episode(progress: Column, episodes: Column, lenient_total: bool = False) -> Column:
    """First number of the progress text when strictly below the whole-number total.

    The total must read whole as an integer ('16', ' 16 '); anything else
    ('16 Tập', '? Tập', '5/16', null) counts as 0, so no episode qualifies.
    With ``lenient_total`` the total is the episode count instead (its first
    run of digits), so '16 Tập' counts as 16.
    """
    n = first_int(progress, "[0-9]+")
    read = episode_count(episodes).cast("bigint") if lenient_total else whole_int(episodes)
    total = F.coalesce(read, F.lit(0).cast("bigint"))
    return F.when(n.cast("bigint") < total, n)


def condition_label(state: Column, labels: Mapping[str, str] | None = None) -> Column:
    """Exact dictionary lookup of the state text; everything else is Unknown."""
    labels = STATE_LABELS if labels is None else labels
    expr = None
    for text, label in labels.items():
        expr = (F.when(state == F.lit(text), F.lit(label)) if expr is None
                else expr.when(state == F.lit(text), F.lit(label)))
    if expr is None:
        return F.lit(UNKNOWN_CONDITION)
    return expr.otherwise(F.lit(UNKNOWN_CONDITION))


def genre_list(genres: Column) -> Column:
    """Comma-split, stripped genre names; order, repeats and empty items kept."""
    return items(genres)


def director_name(director: Column) -> Column:
    """The exact 'being updated' placeholder becomes Updating; anything else is stripped."""
    return F.when(director == F.lit(UPDATING_TEXT), F.lit("Updating")).otherwise(strip(director))


def actor_list(actors: Column) -> Column:
    """Comma-split, stripped cast in billing order; the exact placeholder gives null."""
    return F.when(actors == F.lit(UPDATING_TEXT), F.lit(None)).otherwise(items(actors))


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_NAN = r"(?i)^[+-]?nan$"


def rating_value(rating: Column) -> Column:
    """A decimal number, or 'nan' in any case, read as a double and stored as a 32-bit float.

    Text that is not a decimal number ('8,5', 'N/A', '', 'inf') gives null, as
    does a value beyond the float range.
    """
    t = strip(rating)
    d = F.when(t.rlike(_DECIMAL), t.try_cast("double")).when(t.rlike(_NAN), F.lit(float("nan")))
    f = d.cast("float")
    return F.when(F.isnan(f) | (F.abs(f) != F.lit(float("inf"))), f)
