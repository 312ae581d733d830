"""Turn captured HTML into well-formed XHTML that Spark's ``xpath`` functions accept.

Captured pages are tag soup: ``<br>`` without a slash, unclosed ``<p>``/``<li>``/``<td>``,
entities such as ``&nbsp;``, scripts holding ``<`` and ``&&``.  Spark's built-in XPath
functions only read well-formed XML, so every page passes once through this small
repair step.  Detail pages are then read with ``xpath`` in the JVM.  List pages hold many
records, so their texts are picked in the same pass (``Pick``) instead of parsing every
record again for each XPath; all rules on these texts are Spark expressions.

The repair keeps what the field rules depend on:

* whitespace-only text nodes are kept, so positional rules see the same nodes;
* ``<br>``, comments and (emptied) scripts stay as separators between text nodes;
* ``p``, ``li``, ``dt``, ``dd``, ``tr``, ``td``, ``th`` and ``option`` are closed the way
  browsers close them, and no ``tbody`` is ever inserted;
* doctypes, processing instructions, namespace prefixes and characters XML forbids are
  dropped.

The same pass can cut a page into record blocks (``Block``): each block is returned as
its own small XHTML fragment, so later XPath calls parse a few hundred bytes instead of
the whole page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import escape, unescape
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser

import pandas as pd

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose start tag closes an open <p> (HTML "p in button scope" rule).
CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre "
    "section table ul".split()
)
# Elements that stop the search for an element to close implicitly.
SCOPE = frozenset("table td th caption html body button object template marquee".split())
LIST_SCOPE = SCOPE | {"ul", "ol"}
DEF_SCOPE = SCOPE | {"dl"}

_BAD_XML = re.compile("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]")
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9._-]*$")


def _text(s: str) -> str:
    s = _BAD_XML.sub("", s)
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _attr(s: str) -> str:
    return (
        _text(s)
        .replace('"', "&quot;")
        .replace("\t", "&#9;")
        .replace("\n", "&#10;")
        .replace("\r", "&#13;")
    )


def _tag_name(tag: str) -> str | None:
    if tag.isascii() and tag.isalnum() and tag[0].isalpha():
        return tag
    if ":" in tag:
        tag = tag.rsplit(":", 1)[1]
    return tag if _NAME.match(tag) else None


@dataclass(frozen=True)
class Block:
    """A record selector: element ``tag`` whose ``attr`` equals (or contains) ``value``,
    optionally required to be a direct child of ``parent``."""

    tag: str
    attr: str | None = None
    value: str | None = None
    contains: bool = False
    parent: "Block | None" = None

    def matches(self, tag: str, attrs: dict, parent: tuple | None) -> bool:
        if tag != self.tag:
            return False
        if self.attr is not None:
            have = attrs.get(self.attr)
            if have is None:
                return False
            if self.contains:
                if self.value not in have:
                    return False
            elif have != self.value:
                return False
        if self.parent is not None:
            if parent is None:
                return False
            return self.parent.matches(parent[0], parent[1], parent[2])
        return True


# What a start tag closes first: open elements of these names, up to the nearest scope element.
_CLOSES = {tag: [(frozenset({"p"}), SCOPE)] for tag in CLOSES_P}
for _tags, _names, _scope in (
    ("li", "li", LIST_SCOPE),
    ("dd dt", "dd dt", DEF_SCOPE),
    ("tr", "tr td th", frozenset({"table"})),
    ("td th", "td th", frozenset({"table", "tr"})),
    ("option optgroup", "option", frozenset({"select"})),
):
    for _tag in _tags.split():
        _CLOSES[_tag] = [*_CLOSES.get(_tag, []), (frozenset(_names.split()), _scope)]

# Plain markup: tags whose attributes are all quoted, comments and doctypes.
_PLAIN = re.compile(
    r"""<(/?)([a-zA-Z][a-zA-Z0-9_.-]*)((?:\s+[a-zA-Z][a-zA-Z0-9_.-]*=(?:"[^"]*"|'[^']*'))*)\s*(/?)>"""
    r"""|<!--(?!-?>)((?:[^-]|-(?!-))*)-->|<![dD][oO][cC][tT][yY][pP][eE][^<>]*>"""
)
_ATTR = re.compile(r"""([a-zA-Z][a-zA-Z0-9_.-]*)=(?:"([^"]*)"|'([^']*)')""")
# Scripts and styles without an end tag or the end of a comment inside.
_SCRIPT = re.compile(r"<(script|style)((?:\s[^<>]*)?)>[^<-]*(?:(?!</|-->)[<-][^<-]*)*</\1>")
_OPEN_SCRIPT = re.compile(r"<(script|style)\b(?![^<>]*></\1>)", re.I)


@lru_cache(maxsize=1 << 12)
def _attributes(text: str) -> dict[str, str]:
    """The attributes of a plain tag, the first of each name.  Not to be changed: tags share them."""
    seen = {}
    for name, double, single in _ATTR.findall(text):
        name = name.lower()
        if name not in seen and not name.startswith("xmlns"):
            seen[name] = unescape(double or single)
    return seen


class _Text:
    """Collects markup as text, with the methods of ``ElementTree.TreeBuilder``."""

    def __init__(self):
        self.out: list[str] = []

    def start(self, tag: str, attrs: dict) -> None:
        self.out.append("<" + " ".join([tag, *(f'{k}="{_attr(v)}"' for k, v in attrs.items())]) + ">")

    def end(self, tag: str) -> None:
        self.out.append(f"</{tag}>")

    def data(self, data: str) -> None:
        self.out.append(_text(data))

    def comment(self, data: str) -> None:
        data = _BAD_XML.sub("", data).replace("--", "- -")
        self.out.append(f"<!--{data} -->" if data.endswith("-") else f"<!--{data}-->")


class _Repair(HTMLParser):
    """Applies the closing rules and hands well-formed markup to ``sink``.

    Plain pages are cut into tags by one regular expression; only pages with anything else,
    such as unquoted attributes or a stray ``<``, take the slower tokeniser of the base class."""

    def __init__(self, sink, block: Block | None = None):
        super().__init__(convert_charrefs=True)
        self.sink = sink
        self.block = block
        # stack entries: (tag, attrs, parent_entry, found index or None)
        self.stack: list[tuple] = []
        self.open: dict[str, int] = {}  # open elements by tag
        # What the sink returned for each start tag that matches ``block``, in page order.
        self.found: list = []
        self.skip_data = 0

    def read(self, html: str) -> None:
        plain = _SCRIPT.sub(r"<\1\2></\1>", html)
        parts = None if _OPEN_SCRIPT.search(plain) else _PLAIN.split(plain)
        if parts is None or any("<" in text for text in parts[::6]):
            self.feed(html)
            self.close()
        else:
            self.read_plain(parts)
        self.finish()

    def finish(self) -> None:
        """Close all elements that are still open."""
        while self.stack:
            self._pop()

    def read_plain(self, parts: list) -> None:
        start, pop, stack, data = self._open, self._pop, self.stack, self.sink.data
        self.handle_data(unescape(parts[0]))
        for end, tag, attrs, closed, comment, text in zip(*(parts[i::6] for i in range(1, 7))):
            if end:
                tag = tag.lower()
                if stack and stack[-1][0] == tag:
                    pop()
                else:
                    self.handle_endtag(tag)
            elif tag:
                tag = tag.lower()
                start(tag, _attributes(attrs) if attrs else {}, tag in VOID)
                if closed and tag not in VOID:
                    self._pop()
            elif comment is not None:
                self.sink.comment(comment)
            if text and not self.skip_data:
                data(unescape(text) if "&" in text else text)

    # -- tree helpers -------------------------------------------------------------
    def _pop(self) -> None:
        tag, _attrs, _parent, found = self.stack.pop()
        if self.open[tag] == 1:
            del self.open[tag]
        else:
            self.open[tag] -= 1
        if tag == "script" or tag == "style":
            self.skip_data -= 1
        self.sink.end(tag)
        if found is not None:
            self.block_end(found)

    def block_end(self, found: int) -> None:
        """Called when the element of ``self.found[found]`` is complete."""

    def _close_to(self, names: frozenset, scope: frozenset) -> None:
        for i in range(len(self.stack) - 1, -1, -1):
            tag = self.stack[i][0]
            if tag in names:
                while len(self.stack) > i:
                    self._pop()
                return
            if tag in scope:
                return

    def make_room(self, tag: str) -> None:
        """Close what a start tag closes first."""
        stack = self.stack
        for names, scope in _CLOSES.get(tag, ()):
            if stack and stack[-1][0] not in scope and not self.open.keys().isdisjoint(names):
                self._close_to(names, scope)

    def _open(self, tag: str, seen: dict, void: bool) -> None:
        stack = self.stack
        if tag in _CLOSES:
            self.make_room(tag)
        parent = stack[-1] if stack else None
        found = None
        if self.block is not None and tag == self.block.tag and self.block.matches(tag, seen, parent):
            found = len(self.found)
            self.found.append(self.block_start())
        element = self.sink.start(tag, seen)
        if found is not None and element is not None:
            self.found[found] = element
        if void:
            self.sink.end(tag)
            if found is not None:
                self.block_end(found)
            return
        stack.append((tag, seen, parent, found))
        self.open[tag] = self.open.get(tag, 0) + 1
        if tag == "script" or tag == "style":
            self.skip_data += 1

    def block_start(self):
        """A mark of where the next element starts."""

    # -- parser callbacks ---------------------------------------------------------
    def _start(self, tag, attrs) -> str | None:
        name = _tag_name(tag)
        if name is not None:
            seen = {}
            for key, value in attrs:
                key = _tag_name(key or "")
                if key is not None and key not in seen and not key.startswith("xmlns"):
                    seen[key] = value if value is not None else ""
            self._open(name, seen, name in VOID)
        return name

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        name = self._start(tag, attrs)
        if name is not None and name not in VOID:
            self._pop()

    def handle_endtag(self, tag):
        name = _tag_name(tag)
        if name is None:
            return
        if name == "br":
            self._open("br", {}, True)
            return
        if name not in self.open:
            return
        while self.stack[-1][0] != name:
            self._pop()
        self._pop()

    def handle_data(self, data):
        if not self.skip_data and data:
            self.sink.data(data)

    def handle_comment(self, data):
        self.sink.comment(data)

    def unknown_decl(self, data):
        if data.startswith("CDATA["):
            self.handle_data(data[6:])


class _Cut(_Repair):
    """Keeps each element that matches ``block`` as text of its own."""

    def __init__(self, block: Block):
        super().__init__(_Text(), block)

    def block_start(self):
        return len(self.sink.out)

    def block_end(self, found: int) -> None:
        self.found[found] = "".join(self.sink.out[self.found[found] :])


_COMMENT = re.compile(r"<!--(?!-?>)([^-]*(?:-(?!-)[^-]*)*)-->")
_TAG = re.compile(r"<([^<>]*)>")
_PLAIN_TAG = re.compile(
    r"""(/?)([a-zA-Z][a-zA-Z0-9_.-]*)((?:\s+[a-zA-Z][a-zA-Z0-9_.-]*=(?:"[^"]*"|'[^']*'))*)\s*(/?)"""
)
_DOCTYPE = re.compile(r"![dD][oO][cC][tT][yY][pP][eE][^<>]*")


def _tags_and_texts(html: str) -> tuple[list[str], list[str]] | None:
    """What stands inside each tag and after it; None if a ``<`` opens no tag."""
    parts = html.replace(">", "<").split("<")
    tags, texts = parts[1::2], parts[2::2]
    if len(tags) == len(texts):
        whole = ["<", "", ">", ""] * len(tags)
        whole[1::4], whole[3::4] = tags, texts
        if "".join([parts[0], *whole]) == html:
            return tags, texts
    parts = _TAG.split(html)  # a text holds a >
    return None if "<" in "".join(parts[::2]) else (parts[1::2], parts[2::2])


@lru_cache(maxsize=1 << 13)
def _markup(tag: str) -> tuple[str, str] | None:
    """What the closing rules need of a plain tag, and its start tag as well-formed markup."""
    found = None if tag.startswith("!") else _PLAIN_TAG.fullmatch(tag)
    if found is None:
        return ("!", "") if tag == "!----" or _DOCTYPE.fullmatch(tag) else None
    end, name, attrs, closed = found.groups()
    name = name.lower()
    if end:
        return "/" + name, ""
    text = _Text()
    text.start(name, _attributes(attrs) if attrs else {})
    return name + closed, text.out[0]


class _Inside(dict):
    """For each tag met inside the open elements ``tags``: where it leads, and the markup that the
    closing rules put before and after it."""

    #: By open elements; emptied when full, which bounds the memory.
    known: dict[tuple, "_Inside"] = {}

    def __init__(self, tags: tuple):
        super().__init__({"!": (self, "", "")})
        self.tags = tags

    @classmethod
    def of(cls, tags: tuple) -> "_Inside":
        if tags not in cls.known:
            if len(cls.known) >= 1 << 12:
                cls.known.clear()
            cls.known[tags] = cls(tags)
        return cls.known[tags]

    def __missing__(self, tag: str) -> tuple:
        text = _Text()
        parser = _Repair(text)
        for name in self.tags:
            parser.stack.append((name, {}, None, None))
            parser.open[name] = parser.open.get(name, 0) + 1
        parser.read_plain(_PLAIN.split(f"<{tag}>"))
        written, own = "".join(text.out), "<" + tag.removesuffix("/") + ">"
        before, _, after = (written, "", "") if tag[0] == "/" else written.partition(own)
        self[tag] = self.of(tuple(entry[0] for entry in parser.stack)), before, after
        return self[tag]


def _repair_plain(html: str) -> str | None:
    """The repaired page, if it is plain.  What the closing rules do to a tag depends only on the open
    elements, so it is worked out once for each tag inside the same ones."""
    plain = _SCRIPT.sub(r"<\1\2></\1>", html)
    parts = None if _OPEN_SCRIPT.search(plain) else _tags_and_texts(_COMMENT.sub("<!---->", plain))
    tags = [None] if parts is None else list(map(_markup, parts[0]))
    if None in tags:
        return None
    out, inside = _Text(), _Inside.of(())
    comments = iter(_COMMENT.findall(plain))
    first = plain.partition("<")[0]
    out.data(unescape(first))
    written = out.out
    for (tag, start), text, source in zip(tags, parts[1], parts[0]):
        inside, before, after = inside[tag]
        written += (before, start, after)
        if source == "!----":
            out.comment(next(comments))
        if text:
            written.append(_text(unescape(text)) if "&" in text or ">" in text or not text.isprintable() else text)
    return "".join(written) + "".join([f"</{tag}>" for tag in reversed(inside.tags)])


def repair(html: str | None) -> str | None:
    """Return the page as one well-formed XHTML document under a ``<doc>`` root."""
    if html is None:
        return None
    repaired = _repair_plain(html)
    if repaired is None:
        repaired = _repair_any(html)
    return f"<doc>{repaired}</doc>"


def _repair_any(html: str) -> str:
    text = _Text()
    _Repair(text).read(html)
    return "".join(text.out)


def blocks(html: str | None, block: Block) -> list[str] | None:
    """Return each element matching ``block`` as its own XHTML fragment, in document order.

    A block whose page is cut off is closed at the end of the input, so a record counts
    as soon as its start tag is present."""
    if html is None:
        return None
    parser = _Cut(block)
    parser.read(html)
    return parser.found


# ---- values of record blocks ----------------------------------------------------------------


@dataclass(frozen=True)
class Step:
    """Elements by tag and ``class`` (or the attribute ``by``), the latter in full or in part; of
    those with one parent only the ``nth`` (from 1), if given."""

    tag: str
    cls: str | None = None
    contains: bool = False
    nth: int | None = None
    by: str = "class"

    def among(self, elements: Iterable[Element]) -> list[Element]:
        tag, cls = self.tag, self.cls
        if cls is None:
            found = [e for e in elements if e.tag == tag]
        elif self.contains:
            found = [e for e in elements if e.tag == tag and cls in e.get(self.by, "")]
        else:
            found = [e for e in elements if e.tag == tag and e.get(self.by) == cls]
        return found if self.nth is None else found[self.nth - 1 : self.nth]


@dataclass(frozen=True)
class Pick:
    """Text nodes of the elements that ``steps`` lead to: the first step finds elements anywhere in
    a block, each later one their children.  With ``beside``, the search starts instead from every
    element with such a child.  With ``attr``, that attribute of the first element."""

    steps: tuple[Step, ...]
    beside: Step | None = None
    attr: str | None = None

    def values(self, root: Element) -> list[str]:
        steps = self.steps
        if self.beside is not None:
            tag, cls = self.beside.tag, self.beside.cls
            heads = list(dict.fromkeys(p for p in root.iter() for c in p if c.tag == tag and c.get("class") == cls))
        else:
            heads, steps = steps[0].among(root.iter(steps[0].tag)), steps[1:]
        if self.attr is not None:
            value = heads[0].get(self.attr) if heads else None
            return [] if value is None else [_BAD_XML.sub("", value)]
        found = heads
        for step in steps:
            found = [c for e in found for c in step.among(e)]
        # Only elements inside one another can bring the texts out of page order.
        if len(found) > 1 and len(heads) > 1 and any(b in a.iter(b.tag) for a, b in zip(heads, heads[1:])):
            texts = texts_in_order(root, set(found))
        else:
            texts = [t for e in found for t in (e.text, *[c.tail for c in e])]
        return [t for t in [_as_read(t) for t in texts if t] if t]


def _as_read(text: str) -> str:
    """Text as an XML parser returns it."""
    if text.isprintable():
        return text
    return _BAD_XML.sub("", text).replace("\r\n", "\n").replace("\r", "\n")


def texts_in_order(root: Element, chosen: set[Element]) -> list[str | None]:
    texts = [root.text] if root in chosen else []
    stack = [(root, iter(root))]
    while stack:
        parent, children = stack[-1]
        child = next(children, None)
        if child is not None:
            if child in chosen:
                texts.append(child.text)
            stack.append((child, iter(child)))
            continue
        stack.pop()
        if stack and stack[-1][0] in chosen:
            texts.append(parent.tail)
    return texts


def _page_values(html: str, block: Block, picks: dict[str, Pick]) -> list[dict]:
    tree = TreeBuilder(insert_comments=True)
    tree.start("doc", {})
    parser = _Repair(tree, block)
    parser.read(html)
    return [{name: pick.values(e) for name, pick in picks.items()} for e in parser.found]


# Outlines kept at a time, which bounds the memory they take.
_OUTLINES = 1 << 13


def _mark(place: int) -> str:
    """A character that stands for the text or attribute at ``place`` of an outline."""
    return chr(0x10000 + place)


class BlockReader:
    """Reads the values of ``picks`` in the elements that match ``block``.

    A site writes its records by a template, so the same tags follow one another in many of them.
    A plain page is cut before each tag that may start a record.  The first time a piece with
    certain tags is met inside certain open elements, the closing rules and picks are applied to
    its outline, which has marks for texts; later pieces of this outline only have their texts
    looked up.  All other pages are parsed in full."""

    def __init__(self, block: Block, picks: dict[str, Pick]):
        self.block, self.picks = block, picks
        parents = [block]
        while parents[-1].parent is not None:
            parents.append(parents[-1].parent)
        self.compared = sorted({"class"} | {b.attr for b in parents if b.attr is not None} | {s.by for p in picks.values() for s in p.steps})
        self.shown = sorted({p.attr for p in picks.values() if p.attr is not None})
        self.first = Block(block.tag, block.attr, block.value, block.contains)
        self.key = lru_cache(maxsize=1 << 13)(self._key)
        self.outlines: dict[tuple, tuple | None] = {}

    def read(self, html: str | None) -> list[dict] | None:
        """The values in each matching element, in document order."""
        if html is None:
            return None
        plain = _SCRIPT.sub(r"<\1\2></\1>", html)
        parts = None if _OPEN_SCRIPT.search(plain) else _tags_and_texts(_COMMENT.sub("<!---->", plain))
        keys = [None] if parts is None else list(map(self.key, parts[0]))
        kinds = set(keys)
        if None in kinds or len(keys) >> 20 or not set(self.shown).isdisjoint(self.compared):
            return _page_values(html, self.block, self.picks)
        tags, texts = parts
        firsts = {key for key in kinds if key[-1] == " "}
        starts = [i for i, key in enumerate(keys) if key in firsts] if firsts else []
        records, around = [], ()
        for start, end in zip([0, *starts], [*starts, None]) if starts else ():
            piece = (around, end is None, *keys[start:end])
            outline = self.outlines.get(piece, self)
            if outline is self:
                if len(self.outlines) >= _OUTLINES:
                    self.outlines.clear()
                outline = self.outlines[piece] = self._outline(*piece)
            if outline is None:
                return _page_values(html, self.block, self.picks)
            around, found = outline
            for picks in found:
                own_tags, own_texts = tags[start:end], texts[start:end]
                records.append({name: read(places, own_tags, own_texts) for name, read, places in picks})
        return records

    def _key(self, tag: str) -> str | None:
        """What an outline keeps of a tag: its name, the attributes that are compared and marks for
        those that are read.  It ends in a space if the tag may start a record, and is None if the
        tag is not plain."""
        if tag == "!----":
            return tag
        found = None if "\0" in tag else _PLAIN_TAG.fullmatch(tag)
        if found is None:
            return "!doctype" if _DOCTYPE.fullmatch(tag) else None
        end, name, text, closed = found.groups()
        name = name.lower()
        if end:
            return "/" + name
        attrs = _attributes(text) if text else {}
        kept = [f'{a}="{escape(attrs[a])}"' for a in self.compared if a in attrs]
        kept += [f'{a}="\0"' for a in self.shown if a in attrs]
        return " ".join([name, *kept]) + closed + " " * self.first.matches(name, attrs, None)

    def _outline(self, around: tuple, last: bool, *keys: str) -> tuple | None:
        """The elements open after a piece of a page and, for each record in it, where the values of
        each pick are; None if a record goes on in the next piece."""
        tree = TreeBuilder(insert_comments=True)
        tree.start("doc", {})
        parser = _Repair(tree, self.block)
        for tag, attrs in around:
            tree.start(tag, dict(attrs))
            parser.stack.append((tag, dict(attrs), parser.stack[-1] if parser.stack else None, None))
            parser.open[tag] = parser.open.get(tag, 0) + 1
        marked = "".join([f"<{key}>".replace("\0", _mark(i)) + _mark(i) for i, key in enumerate(keys)])
        parser.read_plain(_PLAIN.split(marked))
        if last:
            parser.finish()
        else:
            parser.make_room(self.block.tag)  # as the next piece starts with this tag
        if any(found is not None for *_, found in parser.stack):
            return None
        after = tuple((tag, tuple((a, attrs[a]) for a in self.compared if a in attrs)) for tag, attrs, *_ in parser.stack)
        return after, [[(name, *_places(pick, e)) for name, pick in self.picks.items()] for e in parser.found]


def _places(pick: Pick, element: Element) -> tuple:
    """How to read the values of ``pick`` from the tags and texts of a piece, and where they are."""
    found = [[ord(mark) - 0x10000 for mark in marks] for marks in pick.values(element)]
    if pick.attr is not None:
        return _read_attribute, [(pick.attr, place) for (place,) in found]
    if all(len(places) == 1 for places in found):
        return _read_texts, [place for (place,) in found]
    return _read_joined, found


def _read_attribute(places: list[tuple[str, int]], tags: list[str], texts: list[str]) -> list[str]:
    return [_BAD_XML.sub("", _attributes(" " + tags[at].partition(" ")[2])[name]) for name, at in places]


def _read_texts(places: list[int], tags: list[str], texts: list[str]) -> list[str]:
    values = [text for at in places if (text := texts[at])]
    whole = "".join(values)
    if "&" in whole or not whole.isprintable():
        values = [text for value in values if (text := _as_read(unescape(value)))]
    return values


def _read_joined(places: list[list[int]], tags: list[str], texts: list[str]) -> list[str]:
    """Texts that ignored tags interrupt."""
    return [text for each in places if (text := _as_read("".join([unescape(texts[at]) for at in each])))]


@lru_cache(maxsize=16)
def _reader(block: Block, picks: tuple[tuple[str, Pick], ...]) -> BlockReader:
    return BlockReader(block, dict(picks))


def block_reader(block: Block, picks: dict[str, Pick]) -> BlockReader:
    """The reader of ``picks`` in ``block``, which keeps the outlines it has met in this process."""
    return _reader(block, tuple(picks.items()))


def block_values(html: str | None, block: Block, picks: dict[str, Pick]) -> list[dict] | None:
    """The values of all ``picks`` in each element matching ``block``, in document order."""
    return block_reader(block, picks).read(html)


def page_tree(html: str) -> Element:
    """The repaired page as a tree.  Comments stay in it, since they keep texts apart."""
    parser = XMLParser(target=TreeBuilder(insert_comments=True))
    parser.feed(repair(html))
    return parser.close()


def page_values(html: str | None, parts: dict) -> dict | None:
    """What each of ``parts`` (functions of the page's tree) finds in the page, parsed once."""
    if html is None:
        return None
    root = page_tree(html)
    return {name: part(root) for name, part in parts.items()}


def repair_series(s: pd.Series) -> pd.Series:
    return s.map(repair, na_action="ignore")


def blocks_series(s: pd.Series, block: Block) -> pd.Series:
    return s.map(lambda h: blocks(h, block), na_action="ignore")
