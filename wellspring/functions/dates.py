"""Month parsing for series periods and report months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wellspring.functions.text import strip_edges

# The usual report month forms, 2021-04 and 2021-04-17, which a cast to a date reads at once.
DASHED_MONTH = "^[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2})?\\z"

# The other accepted forms as optional parts of one datetime pattern, so that a text is
# parsed once. A part that is the beginning of another stands after it. Spark's parser is
# strict (impossible days fail) and matches month names in any case.
MONTH_PATTERN = "".join(
    f"[{form}]"
    for form in [
        "yyyy-MM-dd'T'HH:mm:ss",   # 2021-04-17T08:30:00
        "M/d/yyyy",                # 04/17/2021
        "M/yyyy",                  # 04/2021
        "yyyy/M/d",                # 2021/04/17
        "yyyy/M",                  # 2021/04
        "MMM-yyyy",                # Apr-2021
        "MMM yyyy",                # Apr 2021
        "MMMM yyyy",               # April 2021
        "d MMMM yyyy",             # 17 April 2021
    ]
)

# The pattern above accepts longer numbers than a report may hold, so the text
# must first have one of these shapes: one- or two-digit numbers, four-digit years.
_D2 = "[0-9]{1,2}"
_Y = "[0-9]{4}"
MONTH_SHAPE = (
    "^("
    + "|".join(
        [
            f"{_D2}/{_Y}",
            f"{_Y}/{_D2}(/{_D2})?",
            f"{_D2}/{_D2}/{_Y}",
            f"{_Y}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}",
            f"[A-Za-z]{{3,9}}[- ]{_Y}",
            f"{_D2} [A-Za-z]{{3,9}} {_Y}",
        ]
    )
    + ")$"
)


def normalize_month(c: Column | str) -> Column:
    """Report month text in any accepted form to the first day of its month, else NULL."""
    text = F.col(c) if isinstance(c, str) else c
    s = strip_edges(text)
    # Most text has the usual form as it stands; only the rest is stripped.
    parsed = F.when(text.rlike(DASHED_MONTH), text.try_cast("date")).when(s.rlike(DASHED_MONTH), s.try_cast("date")).when(s.rlike(MONTH_SHAPE), F.try_to_date(s, MONTH_PATTERN))
    return F.trunc(parsed, "month")


_STRICT_PERIOD = r"^[0-9]{4}-[0-9]{1,2}$"


def parse_period(c: Column | str) -> Column:
    """Strict ``YYYY-M`` or ``YYYY-MM`` to the first of the month; anything else is NULL."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.rlike(_STRICT_PERIOD), F.try_to_date(s, "yyyy-M"))
