"""Hero lists given as parameters: nulls dropped, repeats counted once."""

from __future__ import annotations

from collections.abc import Iterable


def clean_list(values: Iterable[str | None] | None) -> list[str]:
    """Distinct non-null names in code-point order.

    A null in an ``IN`` list would make ``NOT IN`` null for every other hero, so
    nulls are dropped before any list reaches a predicate.
    """
    if not values:
        return []
    return sorted({v for v in values if v is not None})
