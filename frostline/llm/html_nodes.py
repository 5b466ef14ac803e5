"""A light tree of a web page's block elements, with text runs and features for classification."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np

#: Elements whose content is never text of the page. Annotations repeat a formula in another notation.
_SILENT = "script|style|noscript|template|svg|iframe|title|textarea|select|button|object|annotation-xml|annotation"
#: What stands between a tag's name and its end. Quotes count only after an equals sign.
_INSIDE = r"(?:=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))|[^>])*+"
_PIECE = re.compile(
    # Only elements of SVG and MathML can end at their own "/>"; HTML ignores the slash in others.
    rf"<(?:svg|annotation-xml|annotation)(?=[\s/]){_INSIDE}(?<=/)>"
    rf"|<(?P<silent>{_SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)"
    # A tag that never ends takes the rest of the page with it, as in a browser.
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_INSIDE})(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(?:class|id|role|aria-label|itemprop)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements inside a line of text. All others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr br"
    " math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle"
    " msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these, as end tags may be left out.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}

TAG_GROUPS = ["nav menu", "header head", "footer", "aside", "form fieldset dialog", "article main", "ul ol dl", "li dt dd", "table tr td th tbody", "h1 h2 h3 h4 h5 h6", "p blockquote pre", "section div"]
#: Words of class, id and role attributes, by what they tell of an element.
TOKEN_GROUPS = [
    "nav navigation navbar menu menubar breadcrumb breadcrumbs toc pagination pager tabs",
    "header masthead topbar banner logo branding",
    "footer copyright colophon contentinfo legal bottom",
    "sidebar aside rail complementary widget widgets secondary",
    "ad ads advert adverts advertisement sponsor sponsored promo promotion adsense commercial",
    "cookie cookies consent notice alert gdpr popup modal overlay message warning",
    "form search login signup subscribe newsletter signin register",
    "comment comments commentlist disqus reply replies respond discussion reactions",
    "share social sharing related recommended recommendations more trending popular tags",
    "content article main body text entry story post page",
]
_TAG_GROUP = {tag: k for k, tags in enumerate(TAG_GROUPS) for tag in tags.split()}
_TOKEN_GROUP = {token: k for k, tokens in enumerate(TOKEN_GROUPS) for token in tokens.split()}
#: Own groups, those of the elements around it, and numbers.
N_FEATURES = 2 * (len(TAG_GROUPS) + len(TOKEN_GROUPS)) + 12


@dataclass
class Page:
    """Block elements in page order, parents first; element 0 is the page itself."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    groups: list[tuple[int, ...]] = field(default_factory=lambda: [()])
    attributes: list[str] = field(default_factory=lambda: [""])
    #: (element, text, letters within links) of each block of text.
    blocks: list[tuple[int, str, int]] = field(default_factory=list)


def _token_groups(attributes: str) -> tuple[int, ...]:
    words = (w.lower() for value in _ATTRIBUTE.findall(attributes) for w in _TOKEN.findall(value))
    return tuple({_TOKEN_GROUP[w] for w in words if w in _TOKEN_GROUP})


def parse_page(source: str) -> Page:
    """Tree and text blocks of a page, however badly formed."""
    page, stack, at = Page(), [0], 0
    parts: list[str] = []
    linked, link_from = 0, -1

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                page.blocks.append((stack[-1], text, min(linked, len(text))))
            parts.clear()
            linked = 0

    for piece in _PIECE.finditer(source):
        if piece.start() > at:
            parts.append(source[at : piece.start()])
            if link_from >= 0:
                linked += piece.start() - at
        at = piece.end()
        if (tag := piece["tag"]) is None:
            continue
        tag, closing = tag.lower(), bool(piece["close"])
        if tag in INLINE:
            if tag == "a":
                link_from = -1 if closing else at
            elif tag in ("br", "mtd"):
                parts.append(" ")
            continue
        end_block()
        link_from = -1
        if closing:
            for depth in range(len(stack) - 1, 0, -1):
                if page.tags[stack[depth]] == tag:
                    del stack[depth:]
                    break
            continue
        ended = _ENDS.get(tag, ())
        while len(stack) > 1 and (page.tags[stack[-1]] == "p" or page.tags[stack[-1]] in ended):
            stack.pop()
        if tag in ("html", "body") or tag in _VOID:
            continue
        page.tags.append(tag)
        page.parents.append(stack[-1])
        page.attributes.append(piece["attributes"])
        page.groups.append(_token_groups(piece["attributes"]) if piece["attributes"].strip() else ())
        stack.append(len(page.tags) - 1)
    parts.append(source[at:] if not source[at:].startswith("<") else "")
    end_block()
    return page


def node_features(page: Page) -> tuple[np.ndarray, np.ndarray]:
    """Features of every element, and the letters of text directly in it."""
    n = len(page.tags)
    parents = page.parents
    own, links = [0] * n, [0] * n
    for node, text, linked in page.blocks:
        own[node] += len(text)
        links[node] += linked
    letters, linked, below, depth = own[:], links[:], [0] * n, [0] * n
    children: list[list[int]] = [[] for _ in range(n)]
    for v in range(n - 1, 0, -1):
        p = parents[v]
        letters[p] += letters[v]
        linked[p] += linked[v]
        below[p] += below[v] + 1
        children[p].append(v)
    out = np.zeros((n, N_FEATURES), np.float32)
    flags = len(TAG_GROUPS) + len(TOKEN_GROUPS)
    around_it = slice(flags, 2 * flags)
    numbers = np.zeros((n, 12), np.float32)
    for v in range(n):
        group = _TAG_GROUP.get(page.tags[v])
        if group is not None:
            out[v, group] = 1
        for g in page.groups[v]:
            out[v, len(TAG_GROUPS) + g] = 1
        p = parents[v]
        if v:
            np.maximum(out[p, :flags], out[p, around_it], out=out[v, around_it])
        depth[v] = depth[p] + 1 if v else 0
        around = len(children[p]) if v else 1
        total = letters[p] if v else letters[0]
        numbers[v] = (
            depth[v], letters[v], own[v], linked[v] / (letters[v] + 1), below[v], letters[v] / (below[v] + 1), around,
            total / around, letters[v] / (total + 1), letters[v] / (letters[0] + 1), v / n, len(children[v]),
        )
    numbers[:, [1, 2, 4, 5, 7]] = np.log1p(numbers[:, [1, 2, 4, 5, 7]])
    out[:, 2 * flags :] = numbers
    return out, np.array(own)
