"""Reading HTML as a stream of tags and texts, in time that grows with the length of the page alone.

Tags follow the rules of browsers: attribute values in quotes may hold ``>``, comments end at
``-->``, and nothing counts as a tag inside scripts, styles and other raw elements. A raw
element that is never closed reaches to the end of the page, a comment to the next ``>``.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

#: One attribute: a name and perhaps a value, in quotes or without. No part is ever read twice.
ATTRIBUTE = r"""[^\s/>=][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^\s>]*+))?+"""
TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/=]++|{ATTRIBUTE})*+)>")
LOOSE_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
VALUE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?+""")
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes")}
LONG_REFERENCE = re.compile(r"&#(?:[0-9]{10,}|[xX][0-9a-fA-F]{10,});?")

OPEN, CLOSE, TEXT, RAW_TEXT = range(4)


def tokens(page: str) -> Iterator[tuple[int, str, str]]:
    """(OPEN, name, attributes), (CLOSE, name, ''), (TEXT, '', text) and (RAW_TEXT, name, text), names in lower case.

    A comment comes as raw text named ``!``, a tag that the page breaks off as raw text without a name.
    """
    at, shown, size = 0, 0, len(page)
    tag, closing = TAG, True
    while (at := page.find("<", at)) >= 0:
        after = page[at + 1 : at + 3]
        if after[:1].isascii() and (after[:1].isalpha() or (after[:1] == "/" and after[1:].isascii() and after[1:].isalpha())):
            found = tag.match(page, at)
            if not found and tag is TAG:
                tag = LOOSE_TAG  # a quote is never closed; from here on a tag ends at its first ">"
                found = tag.match(page, at)
            if at > shown:
                yield TEXT, "", page[shown:at]
            if not found:
                yield RAW_TEXT, "", page[at:]
                return
            name, at = found[2].lower(), found.end()
            yield (CLOSE, name, "") if found[1] else (OPEN, name, found[3])
            if not found[1] and name in RAW:
                end = RAW[name].search(page, at)
                stop = end.start() if end else size
                yield RAW_TEXT, name, page[at:stop]
                at = stop
            shown = at
        elif after[:1] in ("!", "?", "/"):
            if at > shown:
                yield TEXT, "", page[shown:at]
            end = -1
            if page.startswith("<!--", at):
                end = page.find("-->", at + 2) if closing else -1
                closing = end >= 0  # without an end, no later comment has one either
                if end >= 0:
                    yield RAW_TEXT, "!", page[at:end]
            end = end if end >= 0 else page.find(">", at)
            if end < 0:
                yield RAW_TEXT, "", page[at:]
                return
            at = page.index(">", end) + 1
            shown = at
        else:
            at += 1
    if shown < size:
        yield TEXT, "", page[shown:]


def attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name, decoded; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in VALUE.findall(text):
        found.setdefault(name.lower(), decoded(next(filter(None, values), "")))
    return found


def decoded(text: str) -> str:
    """The text with its character references replaced."""
    return html.unescape(LONG_REFERENCE.sub("�", text)) if "&" in text else text
