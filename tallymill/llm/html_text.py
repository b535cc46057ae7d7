"""Extract text, metadata and links from HTML with a lenient single-pass parser."""

import re
from dataclasses import dataclass, field
from html import unescape

# HTML elements that start a new line of text.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul""".split()
)
# HTML elements that reference another resource, mapped to the attribute holding the URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "script": "src",
    "iframe": "src",
}

# Unterminated constructs match to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title)(?=[\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1[^>]*+>?|\Z)
        |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)


@dataclass
class ParsedPage:
    """A page's visible ``text`` (one line per block element), ``title``, ``metas`` and ``links``."""

    text: str = ""
    title: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> ParsedPage:
    """Parse any string as HTML, stripping comments, scripts and styles and decoding character references."""
    page = ParsedPage()
    text_parts = []
    pos = 0
    open_anchor = None
    html = html.replace("\0", "�")
    for match in _MARKUP.finditer(html):
        text_parts.append(html[pos : match.start()])
        pos = match.end()
        tag = (match[4] or match[1] or "").lower()
        if tag.lstrip("/") in _BLOCK_ELEMENTS:
            text_parts.append("\0")
        elif tag in _LINK_ATTRIBUTES:
            if url := _parse_attributes(match[5] or match[2] or "").get(
                _LINK_ATTRIBUTES[tag]
            ):
                page.links.append(
                    {"path": f"{tag.upper()}@/{_LINK_ATTRIBUTES[tag]}", "url": url}
                )
                open_anchor = (
                    (page.links[-1], len(text_parts)) if tag == "a" else open_anchor
                )
        elif tag == "/a" and open_anchor:
            (link, text_start), open_anchor = open_anchor, None
            link["text"] = _normalize_whitespace(
                "".join(text_parts[text_start:]).replace("\0", " ")
            )
        elif tag == "meta":
            page.metas.append(_parse_attributes(match[5]))
        elif tag == "title" and page.title is None:
            page.title = _normalize_whitespace(match[3] or "")
    page.text = "\n".join(
        filter(
            None,
            map(
                _normalize_whitespace,
                filter(None, "".join([*text_parts, html[pos:]]).split("\0")),
            ),
        )
    )
    return page


def _parse_attributes(markup: str) -> dict[str, str]:
    return {
        name.lower(): unescape("".join(values))
        for name, *values in reversed(_ATTRIBUTE.findall(markup))
    }


def _normalize_whitespace(text: str) -> str:
    text = unescape(text).strip()
    return text if text.isprintable() and "  " not in text else " ".join(text.split())
