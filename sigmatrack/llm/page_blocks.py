"""Web pages as sequences of text blocks, and made-up pages whose blocks have known roles.

A block is the text between two borders of block elements. It knows the elements
around it, with the words of their class, id and role, and how much of it is links.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

_TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<open_comment>\Z))"
    r"|<(?P<skipped>script|style|noscript|template|title|textarea)(?=[\s/>])[^>]*+>.*?(?:</(?P=skipped)\s*+>|(?P<open_element>\Z))"
    r"|<(?P<control>select|button|svg|iframe|object|canvas|audio|video|annotation|annotation-xml)(?=[\s/>])[^>]*+>"
    r"|<(?P<ending>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>[^>\"']*+(?:\"[^\"]*+\"[^>\"']*+|'[^']*+'[^>\"']*+)*+)>"
    r"|<[!?/a-z][^>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a new one of the same kind ends, and those that such an end cannot leave.
_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
_OTHERS = ({"p"}, {"table", "td", "th", "body", "html"})


@functools.lru_cache(maxsize=4096)
def _marks(tag: str) -> tuple[int, int]:
    """Bits of the kinds in ``_ENDS`` (others last) that an open element of this name is ended by, and that look past it."""
    kinds = [*_ENDS.values(), _OTHERS]
    return sum(1 << i for i, (ends, _) in enumerate(kinds) if tag in ends), sum(1 << i for i, (_, within) in enumerate(kinds) if tag not in within)


_BIT = {tag: 1 << i for i, tag in enumerate(_ENDS)}


class Element:
    """An open element, which blocks and the elements inside share. ``names`` are its tag and the words of its class, id and role."""

    __slots__ = ("parent", "tag", "names", "within_reach", "cached")

    def __init__(self, parent: Element | None, tag: str, names: tuple[str, ...]):
        ended, passed = _marks(tag)
        self.parent, self.tag, self.names, self.cached = parent, tag, names, None
        self.within_reach = ended | (parent.within_reach & passed if parent else 0)

    def path(self) -> list[Element]:
        """From the page down to this element."""
        out, at = [], self
        while at:
            out.append(at)
            at = at.parent
        return out[::-1]


@dataclass
class Block:
    text: str
    inside: Element | None
    linked: float  # share of the characters inside links


def blocks(page: str) -> list[Block]:
    """Text blocks of a page in order. Scripts, styles, form controls and comments are left out.

    The time taken grows with the length of the page, however deep its elements are nested.
    """
    found: list[Block] = []
    top: Element | None = None
    opened: Counter[str] = Counter()  # open elements by tag
    parts: list[str] = []
    links = linked = 0
    never_closed: set[str] = set()  # controls without an end tag in the rest of the page

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            found.append(Block(text, top, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def leave(tags: set[str]) -> None:
        """End the innermost open element with one of these tags, and all inside it."""
        nonlocal top
        last = ""
        while last not in tags:
            last, top = top.tag, top.parent
            opened[last] -= 1

    at, end = 0, page.rfind(">") + 1  # no tag begins after the last ">"
    cut = False
    while m := _TOKEN.search(page, at, end):
        if m.start() > at:
            parts.append(html.unescape(page[at : m.start()]))
            linked += links * len(parts[-1])
        at = m.end()
        cut = m["open_comment"] is not None or m["open_element"] is not None
        if m["control"]:
            # These may be closed in the start tag or never; then only the tag is left out.
            tag = m["control"].lower()
            if tag not in never_closed and page[at - 2] != "/":
                closing = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
                if closing:
                    at = closing.end()
                else:
                    never_closed.add(tag)
        if not m["tag"]:
            continue
        tag, ending = m["tag"].lower(), bool(m["ending"])
        if tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                links = int(not ending)
        else:
            close()
            if ending:
                if opened[tag]:
                    leave({tag})
                continue
            if top and top.within_reach & _BIT.get(tag, 1 << len(_ENDS)):
                leave(_ENDS.get(tag, _OTHERS)[0])
            if tag not in _EMPTY:
                rest = m["rest"]
                names = [w.lower() for v in _NAMES.findall(rest) for w in _PART.findall("".join(v))] if "=" in rest else []
                top = Element(top, tag, (tag, *(f".{n}" for n in names)))
                opened[tag] += 1
    if at < len(page) and not cut:
        parts.append(html.unescape(page[at:].split("<!--")[0]))
        linked += links * len(parts[-1])
    close()
    return found


#: What surrounds articles: elements, names and typical words of each kind.
SURROUNDINGS = {
    "menu": ("nav nav nav div ul header", "menu nav navbar navigation breadcrumb topbar links tabs", "home about contact news login products services archive"),
    "header": ("header header div", "header masthead logo site-header branding top", "welcome to the official site of daily search"),
    "footer": ("footer footer footer div", "footer bottom copyright site-info colophon", "© copyright all rights reserved terms privacy imprint ·"),
    "sidebar": ("aside aside div section", "sidebar widget related popular recommended trending archive tags", "related popular most read more latest stories"),
    "notice": ("div div section aside", "cookie notice consent gdpr alert popup banner newsletter subscribe message", "we use cookies accept privacy subscribe newsletter now"),
    "advert": ("div div aside section", "ad ads advert advertisement promo sponsor sponsored banner adsense", "advertisement sponsored buy now offer sale shop free"),
    "form": ("form form div", "form search login signup contact-form", "your name email address password send search required"),
    "share": ("div ul section", "share social sharing follow buttons", "share tweet facebook email print follow us"),
    "comments": ("section div ol div", "comments comment replies reply discussion respond disqus reader-comments", "reply says posted at comments comment ago likes"),
}
_CONTENT = ("article article main div div div div section td", "content post entry blog-post text body page-content article article-body story text main body post-content entry-content")
_WRAPPERS = "page main-wrap body container wrapper page row col layout outer inner site grid"


@dataclass
class PageMaker:
    """Makes pages of many layouts from invented words, with the role of each block."""

    seed: int = 0
    rng: np.random.Generator = field(init=False)

    def __post_init__(self):
        self.rng = np.random.default_rng(self.seed)
        letters = np.array(list("aeiounrstlmdéüñ"))
        self.words = ["".join(self.rng.choice(letters, self.rng.integers(2, 10))) for _ in range(3000)]

    def _one(self, options: str) -> str:
        return str(self.rng.choice(options.split()))

    def _prose(self, least: int, most: int) -> str:
        n = int(np.exp(self.rng.uniform(np.log(least), np.log(most + 1))))
        words = [self.words[i] for i in self.rng.integers(0, len(self.words), n)]
        odd = self.rng.random()
        if odd < 0.03:  # texts that say one word again and again, or shout
            words = words[:1] * n * int(self.rng.choice([1, 20]))
        elif odd < 0.06:
            words = [f"{w.upper()}!!" for w in words]
        return " ".join(words)[:1].upper() + " ".join(words)[1:] + str(self.rng.choice([".", ".", ".", "", "?"]))

    def _said(self, typical: str) -> str:
        """Typical words, or prose, or both."""
        own = " ".join(self.rng.choice(typical.split(), self.rng.integers(1, 5)))
        return str(self.rng.choice([own, f"{own} {self._prose(1, 12)}", self._prose(1, 25)]))

    def _open(self, tags: str, names: str, named: float = 0.85) -> tuple[str, str]:
        tag = self._one(tags)
        plain = tag in ("div", "section", "ul", "ol", "td") or self.rng.random() < 0.3
        names = f' {self._one("class class id")}="{self._one(names)}{" " + self.words[self.rng.integers(3000)] if self.rng.random() < 0.2 else ""}"' if plain and self.rng.random() < named else ""
        return tag, f"<{tag}{names}>"

    def _around(self, kind: str) -> str:
        tags, names, typical = SURROUNDINGS[kind]
        tag, start = self._open(tags, names, 1.0)
        item = lambda: f'<a href="/x">{self._said(typical) if self.rng.random() < 0.4 else self._prose(1, 3)}</a>'
        if kind == "menu" or self.rng.random() < 0.3:
            n = self.rng.integers(2, 9)
            listed = "".join(f"<li>{item()}</li>" for _ in range(n))
            inner = listed if tag in ("ul", "ol") else f"<ul>{listed}</ul>" if self.rng.random() < 0.8 else "".join(f"<div>{item()}</div>" for _ in range(n))
        elif kind == "comments":
            inner = "".join(f"<div><b>{self._prose(1, 2)}</b><p>{self._prose(3, 60)}</p></div>" for _ in range(self.rng.integers(1, 6)))
        else:
            inner = "".join(
                str(self.rng.choice([self._said(typical), f"<p>{self._said(typical)}</p>", f"<h3>{self._said(typical)}</h3>"]))
                for _ in range(self.rng.integers(1, 4))
            )
        return f"{start}{inner}</{tag}>"

    def _article(self) -> str:
        tag, start = self._open(*_CONTENT)
        title = self._one("h1 h1 h2")
        parts = [f"<{title}>{self._prose(2, 14)}</{title}>"] if self.rng.random() < 0.9 else []
        for _ in range(self.rng.integers(1, 14)):
            kind = self.rng.random()
            if kind < 0.68:
                parts.append(f"<p>{self._prose(1, 120)}</p>")
            elif kind < 0.75:
                parts.append(f"<h2>{self._prose(1, 8)}</h2>")
            elif kind < 0.9:
                parts.append("<ul>" + "".join(f"<li>{self._prose(1, 15)}</li>" for _ in range(self.rng.integers(2, 6))) + "</ul>")
            elif kind < 0.93:
                parts.append(f"<blockquote>{self._prose(4, 40)}</blockquote>")
            elif kind < 0.95:
                parts.append(f"<table><tr><td>{self._prose(1, 4)}</td><td>{self._prose(1, 4)}</td></tr></table>")
            elif len(parts) > 1:
                parts.append(f"<x-out>{self._around(self._one('advert share sidebar notice form'))}</x-out>")
        if self.rng.random() < 0.3:
            parts.append(f"<x-out>{self._around('comments')}</x-out>")
        return f"<x-in>{start}{''.join(parts)}</{tag}></x-in>"

    def page(self) -> tuple[list[Block], np.ndarray]:
        """(blocks, 1 for each that belongs to the article)."""
        some = lambda kinds, share: [self._around(k) for k in kinds.split() if self.rng.random() < share]
        body = "".join(
            [*some("header notice", 0.35), *some("menu", 0.9), *some("advert", 0.5), *some("sidebar notice form", 0.2), self._article()]
            + [*some("share comments sidebar advert form", 0.3), *some("menu notice", 0.1), *some("footer", 0.9)]
        )
        if self.rng.random() < 0.5:
            body = f"<div>{body}</div>"
        for _ in range(self.rng.integers(0, 3)):
            body = f'<div class="{self._one(_WRAPPERS)}">{body}</div>'
        found = blocks(f"<html><body>{body}</body></html>")
        marks = []
        for b in found:
            inside = [e.tag for e in (b.inside.path() if b.inside else []) if e.tag in ("x-in", "x-out")]
            marks.append(inside[-1:] == ["x-in"])
        for b in found:
            for e in b.inside.path() if b.inside else []:
                if e.tag in ("x-in", "x-out"):
                    e.names = ()  # pages outside this class have no such elements
        return found, np.array(marks, np.float32)
