"""What the directories' detail pages and pagers hold, read from the tree of a repaired page.

A page is parsed once and every part is picked from that tree, in page order.  Rules on the texts
are Spark expressions in ``operators.sites``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import islice
from xml.etree.ElementTree import Element

from .markup import Pick, Step, texts_in_order

#: Reads one part of a page: its texts or attribute values, in page order.
Part = Callable[[Element], list[str]]


def own_texts(element: Element) -> list[str]:
    """The text nodes of an element itself; elements and comments inside keep them apart."""
    return [t for t in (element.text, *[c.tail for c in element]) if t]


def attributes(elements, name: str) -> list[str]:
    return [value for e in elements if (value := e.get(name)) is not None]


def all_attributes(root: Element, tag: str, name: str) -> list[str]:
    return attributes(root.iter(tag), name)


def _says(element: Element, words: tuple[str, ...]) -> bool:
    """Whether the first text of an element holds one of ``words``."""
    first = own_texts(element)[:1]
    return any(word in text for text in first for word in words)


def _following(root: Element, element: Element, tag: str, nth: int = 1) -> Element | None:
    """The ``nth`` element of this tag that starts after the end of ``element``."""
    inside, after = set(element.iter()), iter(root.iter())
    for e in after:
        if e is element:
            break
    return next(islice((e for e in after if e.tag == tag and e not in inside), nth - 1, None), None)


# ---- Bremen ------------------------------------------------------------------------------------

_ADDRESS = Step("div", "address", by="id")
BREMEN: dict[str, Part] = {
    "h1": Pick((Step("div", "center", by="id"), Step("h1"))).values,
    "spec_nodes": Pick((Step("div", "speciality"),)).values,
    "addr": Pick((_ADDRESS, Step("div", "text"))).values,
    "add_info": Pick((_ADDRESS, Step("div", "add-info"))).values,
    "tel": Pick((Step("div", "telefon", by="id"), Step("span"))).values,
}

# ---- Hamburg -----------------------------------------------------------------------------------

_HEAD = "arztsuche-content-kopf-anschrift"


def _head_links(root: Element) -> list[str]:
    return [link for head in root.iter("div") if head.get("class") == _HEAD for link in attributes(head.findall("a"), "href")]


def _rows(root: Element) -> list[list[str]]:
    """The texts of each row of the data table; the first one is the row's label."""
    tables = [t for div in root.iter("div") if div.get("class") == "arztsuche-content-daten" for t in div.findall("table")]
    return [[text for cell in row.findall("td") for text in own_texts(cell)] for t in tables for row in t.findall("tr")]


def _remarks(root: Element) -> list[str]:
    return [text for row in _rows(root) if row[:1] == ["Zusatz/Bereich"] for text in row]


def _specialties(root: Element) -> list[str]:
    labels = ("Fachgebiet", "Schwerpunkte", "Genehmigte Leistungen")
    return [text for row in _rows(root) if any(label in first for first in row[:1] for label in labels) for text in row[1:]]


HAMBURG: dict[str, Part] = {
    "head": Pick((Step("div", _HEAD),)).values,
    "head_link": _head_links,
    "remark_nodes": _remarks,
    "spec_nodes": _specialties,
}

# ---- Berlin ------------------------------------------------------------------------------------

_CELL = (Step("table"), Step("tr"), Step("td"))


def _headed_lists(root: Element) -> list[str]:
    """Entries of the first list after each paragraph that heads one."""
    heads = [p for td in root.iter("td") if td.get("align") == "left" for p in td.findall("p")]
    heads = [p for p in heads if any(_says(b, ("Fachgebiete", "Schwerpunkte")) for b in p.findall("b"))]
    found = {_following(root, p, "ul") for p in heads}
    lists = [ul for ul in root.iter("ul") if ul in found]
    if any(b in a.iter("ul") for a, b in zip(lists, lists[1:])):  # one inside another
        return [text for text in texts_in_order(root, {li for ul in lists for li in ul.findall("li")}) if text]
    return [text for ul in lists for li in ul.findall("li") for text in own_texts(li)]


def _after_practice(root: Element, nth: int) -> Element:
    """The ``nth`` paragraph after the practice's name; an empty one if there is none."""
    names = {h2 for table in root.iter("table") for h2 in table.findall("tr/td/h2")}
    name = next((h2 for h2 in root.iter("h2") if h2 in names), None)
    found = None if name is None else _following(root, name, "p", nth)
    return Element("p") if found is None else found


BERLIN: dict[str, Part] = {
    "h1": Pick((*_CELL, Step("h1"))).values,
    "h2": Pick((*_CELL, Step("h2"))).values,
    "spec_nodes": _headed_lists,
    "addr": lambda root: own_texts(_after_practice(root, 1)),
    "contact": lambda root: own_texts(_after_practice(root, 2)),
    "links": lambda root: all_attributes(_after_practice(root, 2), "a", "href"),
}

# ---- Brandenburg -------------------------------------------------------------------------------


def _labelled(root: Element, label: str) -> list[str]:
    """The text after each label of this wording."""
    found = {}
    for item in root.iter("li"):
        if "ases-multiline-text" in item.get("class", ""):
            children = list(item)
            for i, child in enumerate(children):
                if child.tag == "b" and _says(child, (label,)):
                    before = next((c for c in children[i:] if c.tail), None)
                    if before is not None:
                        found[before] = before.tail
    return list(found.values())


BRANDENBURG: dict[str, Part] = {
    "js": partial(all_attributes, tag="input", name="data-leistungsort-json"),
    "contact": Pick((Step("div", "ases-leistungsort-kontaktdaten"), Step("ul"), Step("li"))).values,
    "agreements": partial(_labelled, label="Zusatzverträge:"),
    "titles": partial(_labelled, label="Zusatzbezeichnungen"),
}

# ---- pagers of list pages ----------------------------------------------------------------------


def _next_buttons(root: Element) -> list[str]:
    return [cls for cls in attributes(root.iter(), "class") if "next-button" in cls]


def _forward_buttons(root: Element) -> list[str]:
    return [cls for cls in all_attributes(root, "input", "class") if cls == "BUTTON FORWARD"]


BADEN_PAGER: dict[str, Part] = {"next": _next_buttons}
BAYERN_PAGER: dict[str, Part] = {"next": _forward_buttons}
