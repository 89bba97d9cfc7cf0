"""Column expressions used across the package."""

from roomrank.functions.rating import expected_score, pair_change, as_column
from roomrank.functions.text import (
    classify_source,
    html_unescape,
    page_base,
    parse_place,
    parse_round,
    speaker_key,
    strip_ws,
    team_label,
    tournament_slug,
)

__all__ = [
    "as_column",
    "classify_source",
    "expected_score",
    "html_unescape",
    "page_base",
    "pair_change",
    "parse_place",
    "parse_round",
    "speaker_key",
    "strip_ws",
    "team_label",
    "tournament_slug",
]
