"""Convert column and field names to snake case."""

import re
from collections import Counter
from collections.abc import Iterable

_CAMEL_CASE_BOUNDARY = "(?<=[a-z])(?=[A-Z])"
_SEPARATORS = "[^a-z0-9]+"


def to_unique_snake_case(names: Iterable[str]) -> list[str]:
    """Convert names to snake case, suffixing duplicates with '_2', '_3' and so on.

    Words are split between a lowercase letter and a following uppercase letter, and at any
    character that is not an ASCII letter or digit.
    """
    counts: Counter[str] = Counter()
    cleaned = []
    for raw in names:
        name = re.sub(
            _SEPARATORS, "_", re.sub(_CAMEL_CASE_BOUNDARY, "_", raw).lower()
        ).strip("_")
        counts[name] += 1
        cleaned.append(name if counts[name] == 1 else f"{name}_{counts[name]}")
    return cleaned
