"""Text blocks of web pages: what a page shows between block-level tags, with the tags around it."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

#: Tags that flow within a line of text; every other tag parts blocks.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that end an open tag of the same kind.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Tags that can stand in a page's head; any other one ends it, as its end tag may be left out.
HEAD = frozenset("head title base link meta".split())
#: Tags whose content is not shown; without an end tag only the tag itself is passed over.
HIDDEN = frozenset("title svg template noscript iframe".split())

#: Tags around a block that its path tells, from the innermost on; pages that nest deeper are broken.
MAX_DEPTH = 256

_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_SPECIAL = re.compile(r"<(script|style|noscript|iframe|title|svg|template)\b", re.I)
_QUOTE_OR_END = re.compile("[\"'>]")
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


class Markup:
    """Reads a page's tags from left to right, in time that grows with its length alone.

    What is looked for ahead of a tag, such as the end tag of a script, is remembered:
    an open tag is not searched again for an end that an earlier one did not find.
    """

    def __init__(self, page: str) -> None:
        self.page = page
        self._ahead: dict[re.Pattern, re.Match | None] = {}
        self._unclosed: set[int] = set()

    def _next(self, pattern: str, at: int) -> re.Match | None:
        """The next match from ``at`` on; ``at`` never goes back for a pattern."""
        pattern = re.compile(pattern, re.I)
        if pattern not in self._ahead or (self._ahead[pattern] and self._ahead[pattern].start() < at):
            self._ahead[pattern] = pattern.search(self.page, at)
        return self._ahead[pattern]

    def _tag_end(self, at: int) -> int:
        """The position after the ``>`` that ends a tag, outside quotes; 0 if there is none."""
        mark, passed = self._next("[\"'>]", at), []
        while mark and mark[0] != ">":
            opening = mark.start()
            closing = -1 if opening in self._unclosed else self.page.find(mark[0], opening + 1)
            passed.append(opening)
            mark = _QUOTE_OR_END.search(self.page, closing + 1) if closing >= 0 else None
        if not mark:
            self._unclosed.update(passed)
            return 0
        return mark.end()

    def _hidden_end(self, at: int, kind: str) -> int:
        """The end of content that is not shown, from its open tag at ``at``; 0 if only the tag is passed over."""
        end = self._next(rf"</{kind}\s*>", at)
        if kind in ("script", "style"):
            # Only these run to the end of the page when they are not closed.
            return end.end() if end else len(self.page)
        if kind == "svg" and (tag_end := self._tag_end(at)) and self.page[tag_end - 2] == "/":
            return tag_end
        if kind in ("noscript", "iframe"):
            again = self._next(rf"<{kind}\b", at + 1)
            if end and again and again.start() < end.start():
                return 0
        return end.end() if end else 0

    def __iter__(self) -> Iterator[tuple[int, int, bool, str, str]]:
        """Every piece of markup: start, end, whether it is an end tag, the tag in lower case ('' if none), attributes."""
        page, at = self.page, 0
        while (at := page.find("<", at)) >= 0:
            end, closing, tag, attributes = 0, False, "", ""
            if page.startswith("<!--", at):
                found = self._next("-->", at + 4)
                end = found.end() if found else len(page)
            elif special := _SPECIAL.match(page, at):
                end = self._hidden_end(at, special[1].lower())
            elif page[at + 1:at + 2] in ("!", "?"):
                found = self._next(">", at)
                end = found.end() if found else 0
            if not end and (name := _TAG.match(page, at)):
                if end := self._tag_end(name.end()):
                    closing, tag, attributes = bool(name[1]), name[2].lower(), page[name.end():end - 1]
            if end:
                yield at, end, closing, tag, attributes
            at = end or at + 1


@dataclass
class Block:
    """One block: its text, the tag and class words around it, and how much of it is link text."""

    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """The page's blocks in order, with references decoded and white space made single; blank ones are left out."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    opened: Counter[str] = Counter()
    linked = done = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, tuple(w for _, words in stack[-MAX_DEPTH:] for w in words), min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tag: str) -> None:
        while opened[tag]:
            last, _ = stack.pop()
            opened[last] -= 1
            if last == tag:
                return

    for start, end, closing, tag, attributes in Markup(page):
        if start > done:
            pieces.append(page[done:start])
            if opened["a"]:
                linked += start - done
        done = end
        if not tag:
            continue
        if tag not in INLINE:
            flush()
        elif tag == "br":
            pieces.append(" ")
        if closing:
            close(tag)
        elif tag not in VOID and tag not in HIDDEN:
            if tag not in HEAD:
                close("head")
            if tag in SELF_CLOSING and opened[tag]:
                nested = next(t for t, _ in reversed(stack) if t == tag or t in ("ul", "ol", "table", "dl", "select"))
                if nested == tag:
                    close(tag)
            names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower() if attributes else ""
            stack.append((tag, (f"<{tag}>", *_WORD.findall(names))))
            opened[tag] += 1
    pieces.append(page[done:])
    flush()
    return blocks
