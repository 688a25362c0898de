"""Render and parse the chat template, escaping text to prevent injection of turn markers."""

import re
from collections.abc import Iterator

# Control strings. The characters that start them never appear later in any of them, so text cannot
# combine with an adjacent marker to form a control string.
BEGIN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}


def escape(text: str) -> str:
    """Double all backslashes, then insert one after the first character of each control string."""
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening marker, escaped text and closing marker.

    For a custom role, the opening marker includes the role name.
    """
    role_prefix, role_suffix, closing = _CUSTOM_ROLE_MARKERS
    opening, closing = _ROLE_MARKERS.get(role) or (
        f"{role_prefix}{escape(role)}{role_suffix}",
        closing,
    )
    return opening, escape(text), closing


def parse_turns(window: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped text of each turn in a formatted window."""
    parts = _CONTROL_PATTERN.split(window)
    role = None
    for marker, text in zip(parts[1::2], parts[2::2], strict=True):
        if marker == _CUSTOM_ROLE_MARKERS[0]:
            role = unescape(text)
        elif marker == _CUSTOM_ROLE_MARKERS[1] or marker in _ROLE_BY_MARKER:
            yield _ROLE_BY_MARKER.get(marker, role), unescape(text)
