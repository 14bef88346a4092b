"""Read HTML in one pass, as its standard says: text, links and the declared charset.

Every step moves on, also in damaged pages, so the time grows with the length of a page alone.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from html.entities import html5

SPACE = r"\t\n\f\r "
NAME = re.compile(rf"[^{SPACE}/>]++")
ATTRIBUTE = re.compile(rf"""[{SPACE}/]*+(?:(?P<end>>)|(?P<name>[^{SPACE}/>][^{SPACE}/>=]*+)
    (?:[{SPACE}]*+=[{SPACE}]*+(?:"(?P<double>[^"]*+)(?:"|\Z)|'(?P<single>[^']*+)(?:'|\Z)|(?P<bare>[^{SPACE}>]*+)))?)""", re.X)
COMMENT_END = re.compile(r"--!?>")
SCRIPT_MARK = re.compile(rf"<!--|-->|<(/?)script(?=[{SPACE}/>])", re.I)
REFERENCE = re.compile(r"&(?:#(?:[xX][0-9a-fA-F]++|[0-9]++);?|[A-Za-z][A-Za-z0-9]*+;?)")

#: Elements whose content holds no tags; character references count in the first two only.
ESCAPABLE, RAW = ("title", "textarea"), ("style", "script", "xmp", "iframe", "noembed", "noframes")
HIDDEN = ("script", "style")
#: Tags that may stand inside a word.
INLINE = ("a", "b", "i", "em", "strong", "span")
END_TAG = {name: re.compile(rf"</{name}(?=[{SPACE}/>])", re.I) for name in ESCAPABLE + RAW}


def _character(reference: str) -> str:
    """The character of a numeric reference; 128 to 159 are read as windows-1252."""
    digits = reference[2:].rstrip(";")
    digits, base = (digits[1:], 16) if digits[0] in "xX" else (digits, 10)
    digits = digits.lstrip("0") or "0"
    code = int(digits, base) if len(digits) < 9 else 0
    if 128 <= code < 160:
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code) if 0 < code < 0xD800 or 0xDFFF < code < 0x110000 else "\uFFFD"


def resolve(text: str, attribute: bool = False) -> str:
    """``text`` with its character references resolved; in attributes, names must be whole."""
    def one(m: re.Match) -> str:
        name = m[0][1:]
        if name[0] == "#":
            return _character(m[0])
        if not attribute:
            return html.unescape(m[0])
        return m[0] if name[-1] != ";" and text[m.end(): m.end() + 1] == "=" else html5.get(name, m[0])

    return REFERENCE.sub(one, text) if "&" in text else text


def _script_end(page: str, at: int) -> int:
    """Where the end tag of a script begins; scripts inside comments inside it are passed over."""
    inside = 0  # 1 in a comment, 2 in a script within it
    while m := SCRIPT_MARK.search(page, at):
        at = m.end()
        if m[0] == "<!--":
            inside, at = max(inside, 1), at - 2
        elif m[0] == "-->":
            inside = 0
        elif m[1] and inside < 2:
            return m.start()
        elif inside:
            inside = 1 if m[1] else 2
    return len(page)


def parts(page: str) -> Iterator[tuple[str, str, dict[str, str]]]:
    """``("text", text, {})``, ``("start", name, attributes)`` and ``("end", name, {})`` in page order."""
    page = page.replace("\r\n", "\n").replace("\r", "\n")
    at, size = 0, len(page)
    while at < size:
        mark = page.find("<", at)
        following = page[mark + 1: mark + 3] if mark >= 0 else ""
        while mark >= 0 and not (following[:1] in ("!", "?", "/") and len(following) > 1 or following[:1].isascii() and following[:1].isalpha()):
            mark = page.find("<", mark + 1)
            following = page[mark + 1: mark + 3] if mark >= 0 else ""
        if mark != at:
            yield "text", resolve(page[at: mark if mark >= 0 else size]), {}
        if mark < 0:
            return
        closing = following[0] == "/"
        if following[0] in "!?" or closing and not (following[1].isascii() and following[1].isalpha()):
            if page.startswith("<!--", mark):
                empty = re.compile(r"-?>").match(page, mark + 4)
                end = empty or COMMENT_END.search(page, mark + 4)
                at = end.end() if end else size
            else:
                at = page.find(">", mark + 1) + 1 or size
            continue
        name = NAME.match(page, mark + 1 + closing)
        attributes: dict[str, str] = {}
        at = name.end()
        while (m := ATTRIBUTE.match(page, at)) and not m["end"]:
            at = m.end()
            value = next((v for v in (m["double"], m["single"], m["bare"]) if v is not None), "")
            attributes.setdefault(m["name"].lower(), value)
        if not m:
            return  # a tag that never ends is no tag, and nothing follows it
        at, tag = m.end(), name[0].lower()
        yield ("end", tag, {}) if closing else ("start", tag, {k: resolve(v, True) for k, v in attributes.items()})
        if not closing and tag in END_TAG:
            end = END_TAG[tag].search(page, at) if tag != "script" else None
            stop = _script_end(page, at) if tag == "script" else end.start() if end else size
            if tag not in HIDDEN and stop > at:
                yield "text", resolve(page[at:stop]) if tag in ESCAPABLE else page[at:stop], {}
            at = stop


def text_and_links(page: str) -> tuple[str, list[str]]:
    """The text outside tags, comments, scripts and styles, and the ``href`` of each ``a`` tag."""
    text, links = [], []
    for kind, value, attributes in parts(page):
        if kind == "text":
            text.append(value)
        elif value not in INLINE:
            text.append(" ")
        elif kind == "start" and value == "a" and "href" in attributes:
            links.append(attributes["href"])
    return "".join(text), links


def declared_charset(page: str) -> str | None:
    """The charset that the first ``meta`` tag with one names."""
    for kind, value, attributes in parts(page):
        if kind == "start" and value == "meta":
            given = attributes.get("charset")
            if given is None and attributes.get("http-equiv", "").lower() == "content-type":
                found = re.search(r"charset\s*=\s*[\"']?([^\s\"';]+)", attributes.get("content", ""), re.I)
                given = found and found[1]
            if given:
                return given
    return None
