"""Parse HTML into a flat list of visible text blocks, in linear time for any input."""

import html
import re
from collections import Counter
from typing import NamedTuple

BLOCK_FIELDS = (
    "text: string, kind: string, region: string, words: int, linked_words: int"
)

# HTML tags grouped by how they render text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe"
_IGNORED_TAGS = {
    "template",
    "svg",
    "select",
    "button",
    "object",
    "canvas",
    "video",
    "audio",
    "datalist",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
_KIND_BY_TAG = {
    **dict.fromkeys(["h1", "h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["p", "pre", "blockquote"], "paragraph"),
    **dict.fromkeys(["li", "dt", "dd", "td", "th"], "item"),
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_BLOCK_TAGS = {
    *_KIND_BY_TAG,
    *_BOILERPLATE_TAGS,
    *"address article body caption center details div dl fieldset figcaption figure head header hgroup hr html".split(),
    *"legend main ol section summary table tbody tfoot thead tr ul".split(),
}

# Common class, id and role names for boilerplate and for article content.
# The longer names also match as substrings of compound names.
_BOILERPLATE_NAME_RE = re.compile(
    r"(?<!has-)(?<!with-)(?<!no-)(?:"
    r"advert|breadcrumb|comment(?!ar)|consent|cookie|copyright|disclaimer|footer|newsletter|sidebar|sponsor|"
    r"(?<![a-z])(?:ads?|alert|aside|banner|complementary|contentinfo|foot|login|masthead|menu|modal|nav|navbar|"
    r"navigation|notice|pagination|popup|promo\w*|recommended|related|replies|search|share|side|signup|social|"
    r"subscribe|teaser|toolbar|topbar|widget)(?![a-z]))"
)
_HEADER_NAME_RE = re.compile(r"(?<![a-z])header(?![a-z])")
_ARTICLE_NAME_RE = re.compile(
    r"(?<![\w-])(?:article|post|entry|story)(?:[-_]*(?:body|content|text))?(?![\w-])"
)
_MAIN_NAME_RE = re.compile(r"(?<![\w-])(?:main|content|main[-_]?content)(?![\w-])")
_NAME_ATTRIBUTE_RE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))"""
)
_HIDDEN_ATTRIBUTE_RE = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?:\s*=|\s*$|\s+[\w-]+=)"""
)

# Every alternative can also terminate at the end of the input, so unclosed markup is never rescanned.
_MARKUP_RE = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(?P<raw>{_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
        |(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)>?
        |[!?/][^>]*>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_LONG_CHARREF_RE = re.compile(r"&#([0-9]{9,})")
_OUTSIDE_WORDS_THRESHOLD = 30


class _Element(NamedTuple):
    """Parser state for an open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    unseen: bool = False
    linked: bool = False
    # 1 inside the page's main content area, 2 inside an article.
    centrality: int = 0
    # Number of enclosing boilerplate elements (menus, adverts, comments, etc.).
    furniture: int = 0

    def child(self, tag: str, attributes: str) -> "_Element":
        hidden = (
            self.unseen
            or tag in _IGNORED_TAGS
            or bool(attributes and _HIDDEN_ATTRIBUTE_RE.search(attributes))
        )
        if tag not in _BLOCK_TAGS:
            in_link = self.linked or (tag == "a" and "href" in attributes)
            return _Element(
                tag, self.block, hidden, in_link, self.centrality, self.furniture
            )
        centrality = {"main": 1, "article": 2}.get(tag, 0)
        is_boilerplate = tag in _BOILERPLATE_TAGS
        is_header = tag == "header"
        if attributes and tag not in ("html", "body", "main"):
            names = " ".join(map("".join, _NAME_ATTRIBUTE_RE.findall(attributes)))
            centrality = max(
                centrality,
                2 * bool(_ARTICLE_NAME_RE.search(names)),
                bool(_MAIN_NAME_RE.search(names)),
            )
            is_boilerplate |= bool(_BOILERPLATE_NAME_RE.search(names))
            is_header |= bool(_HEADER_NAME_RE.search(names))
        # A page header is boilerplate, but an article header contains the article's title.
        is_boilerplate |= is_header and not self.centrality
        boilerplate_depth = 0 if tag == "main" else self.furniture + is_boilerplate
        return _Element(
            tag,
            tag,
            hidden,
            self.linked,
            max(centrality, self.centrality),
            boilerplate_depth,
        )


class _PageBuilder:
    """Accumulates parsed text blocks as (words, linked word count, element) tuples."""

    def __init__(self) -> None:
        self.blocks: list[tuple[list[str], int, _Element]] = []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.parts, self.linked_words = [], 0

    def add_text(self, text: str) -> None:
        if not self.open[-1].unseen:
            if "&" in text:
                # Truncate long references: eight digits already exceed the Unicode range, and thousands break int().
                text = html.unescape(
                    _LONG_CHARREF_RE.sub(
                        lambda match: f"&#0{match[1].lstrip('0')[:8]}", text
                    )
                )
            self.parts.append(text)
            self.linked_words += len(text.split()) if self.open[-1].linked else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.add_text(" ")
        elif tag == "a":
            self.end("a")
        elif tag in _BLOCK_TAGS:
            self.end_block()
            parent_block = self.open[-1].block
            if (
                parent_block == "p"
                or _KIND_BY_TAG.get(parent_block) == _KIND_BY_TAG.get(tag) == "item"
            ):
                self.end(parent_block)
        if tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self.open.append(self.open[-1].child(tag, attributes.lower()))
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining = self.open_tags[tag] - 1
        while self.open_tags[tag] > max(remaining, 0):
            if self.open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self.open_tags[self.open.pop().tag] -= 1

    def end_block(self) -> None:
        if self.parts:
            if words := "".join(self.parts).split():
                self.blocks.append(
                    (words, min(self.linked_words, len(words)), self.open[-1])
                )
            self.parts, self.linked_words = [], 0


def _count_wrapper_levels(blocks: list[tuple[list[str], int, _Element]]) -> int:
    """Count the boilerplate levels that merely wrap the article, such as a form around the whole page.

    An article nested in boilerplate is treated as the main content if there is very little text outside it.
    """
    depth = min(
        (element.furniture for _, _, element in blocks if element.centrality), default=0
    )
    n_inside = sum(
        len(words)
        for words, _, element in blocks
        if element.centrality and element.furniture == depth
    )
    n_outside = sum(
        len(words) - n_linked
        for words, n_linked, element in blocks
        if element.furniture < depth
    )
    return depth if n_outside < min(n_inside / 4, _OUTSIDE_WORDS_THRESHOLD) else 0


def text_blocks(source: str) -> list[tuple]:
    """Return the ``BLOCK_FIELDS`` of each block in page order, with entities decoded and whitespace collapsed.

    ``kind`` is heading, paragraph, item or other. ``region`` is inferred from the markup: ``article``,
    ``furniture`` (boilerplate) or ``none``.
    """
    builder, position = _PageBuilder(), 0
    for markup in _MARKUP_RE.finditer(source):
        if markup.start() > position:
            builder.add_text(source[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            builder.end(markup["tag"].lower())
        elif markup["tag"]:
            builder.start(markup["tag"].lower(), markup["attributes"])
    builder.add_text(source[position:])
    builder.end_block()

    n_wrappers = _count_wrapper_levels(builder.blocks)
    max_centrality = max(
        [
            1,
            *(
                element.centrality
                for _, _, element in builder.blocks
                if element.furniture <= n_wrappers
            ),
        ]
    )
    return [
        (
            " ".join(words),
            _KIND_BY_TAG.get(element.block, "other"),
            (
                "furniture"
                if element.furniture > n_wrappers
                else "article" if element.centrality == max_centrality else "none"
            ),
            len(words),
            linked_words,
        )
        for words, linked_words, element in builder.blocks
    ]
