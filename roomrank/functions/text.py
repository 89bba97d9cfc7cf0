"""Text parsing of manifest lines and results-site fragments as Column expressions."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Leading and trailing white space of any kind, carriage returns included.
_EDGE_WS = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim every kind of white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def classify_source(url) -> Column:
    """'tabbie' when the url mentions the Tabbie site anywhere, otherwise 'tabbycat'."""
    u = _col(url)
    return F.when(u.contains("tabbie"), F.lit("tabbie")).otherwise(F.lit("tabbycat"))


def tournament_slug(url, source) -> Column:
    """Tournament label from a trimmed url.

    Tabbie: the run of ASCII letters and hyphens at the start of the path.
    Tabbycat: the same kind of run at the start of the host. The run stops at
    the first digit or dot, so editions of one series share a slug. A url not
    starting with ``https://`` or an empty run gives NULL.
    """
    u = strip_ws(url)
    tabbie = F.regexp_extract(u, r"^https://[^/]*/([A-Za-z-]+)", 1)
    tabbycat = F.regexp_extract(u, r"^https://([A-Za-z-]+)", 1)
    slug = F.when(_col(source) == F.lit("tabbie"), tabbie).otherwise(tabbycat)
    return F.nullif(slug, F.lit(""))


def page_base(url) -> Column:
    """'https://' plus the host of the trimmed url (NULL when it is not https)."""
    host = F.regexp_extract(strip_ws(url), r"^https://([^/]*)", 1)
    return F.when(strip_ws(url).startswith("https://"), F.concat(F.lit("https://"), host))


def speaker_key(name) -> Column:
    """Key ratings are stored under: the full lower-case form, untrimmed, accents kept."""
    return F.lower(_col(name))


def parse_place(text) -> Column:
    """First run of ASCII digits as int, NULL when there is none ('-')."""
    digits = F.regexp_extract(_col(text), r"([0-9]+)", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def parse_round(heading) -> Column:
    """All trailing digits of a trimmed panel heading as int ('Round 10' gives 10)."""
    digits = F.regexp_extract(strip_ws(heading), r"([0-9]+)$", 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


@pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric), Arrow-batched."""
    return s.map(lambda v: html.unescape(v) if isinstance(v, str) else v)


def team_label(piece) -> Column:
    """Bare team name from one room-popover entry.

    Removes the ``<strong>`` markers of the team's own entry, then a trailing
    seat suffix such as `` (OG)``, then decodes HTML entities. Inner white
    space and case are kept.
    """
    no_tags = F.regexp_replace(F.regexp_replace(_col(piece), "<strong>", ""), "</strong>", "")
    no_seat = F.regexp_replace(no_tags, r" \([A-Za-z]+\)$", "")
    return html_unescape(no_seat)
