"""Run-time settings shared by the curation, crawl and split jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Column names that mark a category-like column, in the order they are tried.
CATEGORY_CANDIDATES = (
    "category", "categories", "cat", "tag", "tags", "topic", "topics",
    "label", "labels", "type", "types", "genre",
)

# Characters that separate labels inside one delimited category cell.
LABEL_DELIMITERS = ",|;/"

# Label given to rows without any category.
UNCATEGORIZED = "Uncategorized"

# Rejection reasons, in the order the quality gate checks them.
REASONS = ("Language", "Duplicate", "Source", "Short")
FETCH_ERROR = "FetchError"
ACCEPTED = "Accepted"


@dataclass(frozen=True)
class CurationConfig:
    """Knobs of a curation or crawl run.

    The taxonomy, allow-list and language profiles are tables, passed separately; this
    object holds the scalar settings.
    """

    target_lang: str = "en"
    min_chars: int = 100
    max_depth: int = 3
    max_articles: int | None = None
    fetch_delay_s: float = 1.0
