"""Column-name standardization."""

from __future__ import annotations

from motorstar.functions.text import WHITESPACE


def standardize_name(name) -> str:
    """Strip, lower-case, and turn each space, '-' and '/' into '_' (dots and digits stay)."""
    text = str(name).strip(WHITESPACE).lower()
    for ch in (" ", "-", "/"):
        text = text.replace(ch, "_")
    return text


def standardized_names(names) -> list[str]:
    """Standardize a list of names, failing when two would coincide."""
    seen: dict[str, str] = {}
    out = []
    for original in names:
        new = standardize_name(original)
        if new in seen:
            raise ValueError(
                f"column names {seen[new]!r} and {original!r} both standardize to {new!r}")
        seen[new] = original
        out.append(new)
    return out
