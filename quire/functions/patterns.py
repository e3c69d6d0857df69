"""The 13 personal-data presets used by redaction.

The patterns below are heuristics written in syntax that both Java and
DuckDB accept; card numbers get no Luhn check. ``\\b`` is written as a
Unicode-aware boundary (a change between word and non-word characters,
where letters of any script count as word characters), because Java's
plain ``\\b`` treats accented letters as non-word characters.
"""

from __future__ import annotations

# Preset name -> pattern, with \b meaning a word boundary.
PRESETS: dict[str, str] = {
    "credit-card-number": r"\b(?:(?:\d{4}[ -]?){3}\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})\b",
    "date": r"\b(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/(?:\d{4}|\d{2})|\d{1,2}\.\d{1,2}\.\d{4})\b",
    "email-address": r"[\p{L}0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "international-phone-number": r"\+\d(?:[ .-]?\d){7,14}\b",
    "ipv4": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    "ipv6": r"(?i)\b(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}\b|(?:\b(?:[0-9a-f]{1,4}:){1,6}|:)(?::[0-9a-f]{1,4}){1,6}\b",
    "mac-address": r"\b(?:[0-9A-Fa-f]{2}[:-]){5}[0-9A-Fa-f]{2}\b",
    "north-american-phone-number": r"(?:\(\d{3}\) ?|\b\d{3}[ .-])\d{3}[ .-]\d{4}\b",
    "social-security-number": r"\b\d{3}-\d{2}-\d{4}\b",
    "time": r"\b(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?(?: ?[AaPp][Mm])?\b",
    "url": r"\b(?:https?://|www\.)[^\s<>\"]*[^\s<>\".,;:!?)]",
    "us-zip-code": r"\b\d{5}(?:-\d{4})?\b",
    "vin": r"\b[A-HJ-NPR-Z0-9]{17}\b",
}

# The four classes reported per tenant, with their report column names.
PII_CLASSES: dict[str, str] = {
    "email-address": "emails",
    "credit-card-number": "cards",
    "ipv4": "ipv4",
    "north-american-phone-number": "phones",
}

# Preset name -> the characters that a match can begin with. Email addresses are left out: they begin with almost any.
FIRST_CHARACTERS: dict[str, str] = {
    "credit-card-number": "[0-9]",
    "date": "[0-9]",
    "international-phone-number": "[+]",
    "ipv4": "[0-9]",
    "ipv6": "[0-9A-Fa-f:]",
    "mac-address": "[0-9A-Fa-f]",
    "north-american-phone-number": "[(0-9]",
    "social-security-number": "[0-9]",
    "time": "[0-9]",
    "url": "[hw]",
    "us-zip-code": "[0-9]",
    "vin": "[A-HJ-NPR-Z0-9]",
}

# Preset name -> strings of which every match holds at least one.
HELD_STRINGS: dict[str, tuple[str, ...]] = {
    "date": ("-", "/", "."),
    "email-address": ("@",),
    "international-phone-number": ("+",),
    "ipv4": (".",),
    "ipv6": (":",),
    "mac-address": (":", "-"),
    "social-security-number": ("-",),
    "time": (":",),
    "url": ("://", "www."),
}

_WORD_CHAR = r"[\p{L}\p{M}\p{Nd}\p{Pc}]"
UNICODE_BOUNDARY = f"(?:(?<={_WORD_CHAR})(?!{_WORD_CHAR})|(?<!{_WORD_CHAR})(?={_WORD_CHAR}))"
# A boundary before an atom that only matches word characters: the previous character is not one.
WORD_START = f"(?<!{_WORD_CHAR})"
# A boundary after such an atom: the next character is not a word character.
WORD_END = f"(?!{_WORD_CHAR})"


def java_pattern(pattern: str) -> str:
    """Rewrite ``\\b`` as a Unicode word boundary for Java's regex engine.

    In every preset each ``\\b`` touches an atom that matches only word
    characters (digits, hex digits, letters): a ``\\b`` followed by ``)``,
    ``|`` or the end of the pattern closes such an atom, any other opens one.
    Next to a word character a boundary is a single look-around on the other
    side, which is what is emitted; it matches exactly what the two-sided
    boundary would, at a fraction of the cost per position scanned.
    """
    out, i = [], 0
    while i < len(pattern):
        if pattern[i] == "\\" and i + 1 < len(pattern):
            pair = pattern[i : i + 2]
            if pair == r"\b":
                following = pattern[i + 2 : i + 3]
                out.append(WORD_END if following in ("", ")", "|") else WORD_START)
            else:
                out.append(pair)
            i += 2
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


def preset_pattern(name: str) -> str:
    """Java pattern of a named preset; unknown names are rejected before any job runs.

    The first character is tested before the look-behind of a boundary, which
    costs far more, so most places of a text are passed over quickly.
    """
    if name not in PRESETS:
        raise ValueError(f"unknown redaction preset {name!r}")
    pattern = java_pattern(PRESETS[name])
    return f"(?={FIRST_CHARACTERS[name]})(?:{pattern})" if name in FIRST_CHARACTERS else pattern
