"""Per-page HTML helpers that run inside Arrow batches on the executors.

The tree follows the lenient rules of a non-validating parser: no end tag is
ever implied (an unclosed ``<p>`` holds everything up to the end tag of an
ancestor), a stray end tag is ignored, void elements never hold children and
no ``<body>`` is invented. Entities are decoded. Text inside ``script``,
``style`` and ``template`` (and ruby ``rt``/``rp``) is kept as nodes but does
not count as visible text.

Only the small selector forms the jobs need are supported: ``tag``,
``.class``, ``#id`` and ``tag.class``. Trees are walked without recursion
because unclosed tags nest deeply.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

# Elements that never have content (HTML void elements plus obsolete ones).
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)

# Elements whose strings are not visible text.
HIDDEN_TEXT_TAGS = frozenset(["script", "style", "template", "rt", "rp"])

TEXT, HIDDEN, COMMENT, DECL = 0, 1, 2, 3


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        value = self.attrs.get("class")
        return value.split() if value else []


class Text:
    __slots__ = ("data", "kind", "parent")

    def __init__(self, data, kind, parent):
        self.data = data
        self.kind = kind
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {}, None)
        self.stack = [self.root]
        self.open_counts = {}
        self.hidden_depth = 0

    def _append_text(self, data, kind):
        parent = self.stack[-1]
        last = parent.children[-1] if parent.children else None
        if isinstance(last, Text) and last.kind == kind:
            last.data += data
        else:
            parent.children.append(Text(data, kind, parent))

    def handle_starttag(self, tag, attrs):
        parent = self.stack[-1]
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)
            self.open_counts[tag] = self.open_counts.get(tag, 0) + 1
            if tag in HIDDEN_TEXT_TAGS:
                self.hidden_depth += 1

    def handle_startendtag(self, tag, attrs):
        parent = self.stack[-1]
        parent.children.append(
            Element(tag, {k: ("" if v is None else v) for k, v in attrs}, parent)
        )

    def handle_endtag(self, tag):
        if not self.open_counts.get(tag):
            return
        while len(self.stack) > 1:
            el = self.stack.pop()
            self.open_counts[el.tag] -= 1
            if el.tag in HIDDEN_TEXT_TAGS:
                self.hidden_depth -= 1
            if el.tag == tag:
                break

    def handle_data(self, data):
        self._append_text(data, HIDDEN if self.hidden_depth else TEXT)

    def handle_comment(self, data):
        self.stack[-1].children.append(Text(data, COMMENT, self.stack[-1]))

    def handle_decl(self, decl):
        self.stack[-1].children.append(Text(decl, DECL, self.stack[-1]))

    def handle_pi(self, data):
        self.stack[-1].children.append(Text(data, DECL, self.stack[-1]))

    def unknown_decl(self, data):
        if data.upper().startswith("CDATA["):
            self._append_text(data[6:], TEXT)
        else:
            self.stack[-1].children.append(Text(data, DECL, self.stack[-1]))


def parse_html(html: str) -> Element:
    """Parse a document into a tree rooted at a '[document]' element."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def iter_nodes(root):
    """All descendants of ``root`` (not ``root`` itself) in document order."""
    stack = list(reversed(root.children))
    while stack:
        node = stack.pop()
        yield node
        if isinstance(node, Element) and node.children:
            stack.extend(reversed(node.children))


def iter_elements(root):
    for node in iter_nodes(root):
        if isinstance(node, Element):
            yield node


def visible_strings(el):
    for node in iter_nodes(el):
        if isinstance(node, Text) and node.kind == TEXT:
            yield node.data


def text_joined(el, sep=" "):
    """Visible strings, each stripped, empty ones dropped, joined by ``sep``."""
    return sep.join(s for s in (t.strip() for t in visible_strings(el)) if s)


def text_content(el):
    """All visible strings concatenated as they are."""
    return "".join(visible_strings(el))


@dataclass(frozen=True)
class Selector:
    tag: str | None = None
    cls: str | None = None
    id: str | None = None

    @staticmethod
    def parse(text: str) -> "Selector":
        text = text.strip()
        if text.startswith("#"):
            return Selector(id=text[1:])
        if "." in text:
            tag, cls = text.split(".", 1)
            return Selector(tag=tag or None, cls=cls)
        return Selector(tag=text)

    def matches(self, el: Element) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        if self.cls is not None and self.cls not in el.classes():
            return False
        if self.id is not None and el.attrs.get("id") != self.id:
            return False
        return True


def _detach(node):
    parent = node.parent
    if parent is not None:
        parent.children = [c for c in parent.children if c is not node]
        node.parent = None


def _attached(node, root):
    while node is not None:
        if node is root:
            return True
        node = node.parent
    return False


# Default page-text rules: what a publishing site wraps around the content.
# Noise selectors removed with their whole subtree.
NOISE_SELECTORS = (
    "nav", "header", "footer", "aside",
    ".gem-c-breadcrumbs", ".gem-c-related-navigation",
    ".app-c-related-navigation", ".gem-c-metadata",
    ".gem-c-publisher-metadata", ".gem-c-contextual-menu",
    ".gem-c-title", ".govuk-breadcrumbs", ".govuk-footer",
    ".govuk-header", ".gem-c-layout-super-navigation-header",
    ".gem-c-layout-super-navigation-footer", ".gem-c-topic-list",
    ".gem-c-document-list", ".gem-c-figure", "#related-content",
    "#full-page-navigation", ".support-links", ".govuk-accordion",
    ".app-c-contents-list", "#global-cookie-message",
)
# Lowercase phrases of cookie banners; the parent of a text node holding one is removed.
COOKIE_PHRASES = (
    "cookies on gov.uk", "accept additional cookies",
    "reject additional cookies", "view cookies",
)
# Classes of the main content container, either one; the first match in document order wins.
MAIN_CLASSES = ("govuk-main-wrapper", "govuk-grid-column-two-thirds")
# Elements whose text forms a block.
BLOCK_TAGS = ("h1", "h2", "h3", "h4", "p", "li")
# Lowercase phrases of feedback and sign-up boxes; a block holding one is dropped.
SKIP_PHRASES = ("is this page useful", "help us improve", "sign up")


@dataclass(frozen=True)
class PageTextRules:
    noise_selectors: tuple = NOISE_SELECTORS
    cookie_phrases: tuple = COOKIE_PHRASES
    main_classes: tuple = MAIN_CLASSES
    block_tags: tuple = BLOCK_TAGS
    skip_phrases: tuple = SKIP_PHRASES
    min_block_chars: int = 6
    max_chars: int = 2000


def strip_noise(root: Element, selectors) -> int:
    """Remove every element matching one of the selectors, with its subtree;
    returns how many subtrees were removed."""
    parsed = [Selector.parse(s) for s in selectors]
    stack = list(reversed(root.children))
    doomed = []
    while stack:
        node = stack.pop()
        if not isinstance(node, Element):
            continue
        if any(sel.matches(node) for sel in parsed):
            doomed.append(node)
            continue
        stack.extend(reversed(node.children))
    # Matches never nest (a match's subtree is not searched), so each parent's
    # children are filtered once for all of its removed children.
    by_parent = {}
    for node in doomed:
        by_parent.setdefault(id(node.parent), (node.parent, set()))[1].add(id(node))
    for parent, gone in by_parent.values():
        parent.children = [c for c in parent.children if id(c) not in gone]
    for node in doomed:
        node.parent = None
    return len(doomed)


def strip_phrase_parents(root: Element, phrases) -> int:
    """Remove the direct parent of each text node (comments and script text
    included) whose lowercase form contains one of the phrases; returns how
    many elements were removed."""
    removed = 0
    matches = [n for n in iter_nodes(root)
               if isinstance(n, Text) and any(p in n.data.lower() for p in phrases)]
    for node in matches:
        parent = node.parent
        # A node inside an element removed for an earlier match is gone already.
        if parent is None or not _attached(node, root):
            continue
        removed += 1
        if parent is root:
            root.children = []
        else:
            _detach(parent)
    return removed


def select_main(root: Element, main_classes):
    """First element carrying one of ``main_classes``, else the first body, else None."""
    body = None
    wanted = set(main_classes)
    for el in iter_elements(root):
        if wanted.intersection(el.classes()):
            return el
        if body is None and el.tag == "body":
            body = el
    return body


def kept_for_summary(block: str, rules) -> bool:
    """The summary's block filter: long enough and free of skip phrases."""
    low = block.lower()
    return len(block) >= rules.min_block_chars and not any(p in low for p in rules.skip_phrases)


def text_blocks(main: Element, block_tags, summary_rules=None) -> list:
    """Text of every block element inside ``main`` in document order.

    With ``summary_rules`` the walk stops once the blocks the summary keeps
    (filtered, first occurrences) already fill ``max_chars``: later blocks
    cannot change the cut summary. This bounds the work on pages whose
    unclosed paragraphs make every block hold all later text.
    """
    tags = set(block_tags)
    if summary_rules is None:
        return [text_joined(el) for el in iter_elements(main) if el.tag in tags]
    out, seen, filled = [], set(), -1
    for el in iter_elements(main):
        if el.tag not in tags:
            continue
        block = text_joined(el)
        out.append(block)
        if block not in seen and kept_for_summary(block, summary_rules):
            seen.add(block)
            filled += 1 + len(block)
            if filled >= summary_rules.max_chars:
                break
    return out


def page_blocks(html: str | None, rules: PageTextRules = PageTextRules(), for_summary: bool = False):
    """Raw text blocks of a page's main content, or None when the page has no
    main container and no body (or no html). ``for_summary`` stops once the
    summary is determined (see ``text_blocks``)."""
    if html is None:
        return None
    root = parse_html(html)
    strip_noise(root, rules.noise_selectors)
    strip_phrase_parents(root, rules.cookie_phrases)
    main = select_main(root, rules.main_classes)
    if main is None:
        return None
    return text_blocks(main, rules.block_tags, rules if for_summary else None)


def visible_chars(el) -> int:
    """Number of visible text characters under ``el``."""
    return sum(len(s) for s in visible_strings(el))


def noise_stats(html: str, rules: PageTextRules = PageTextRules()):
    """(removed subtrees, visible characters before, visible characters after)."""
    root = parse_html(html)
    before = visible_chars(root)
    removed = strip_noise(root, rules.noise_selectors)
    return removed, before, visible_chars(root)


def cookie_stats(html: str, rules: PageTextRules = PageTextRules()):
    """(elements removed for cookie phrases after noise removal, visible characters left)."""
    root = parse_html(html)
    strip_noise(root, rules.noise_selectors)
    removed = strip_phrase_parents(root, rules.cookie_phrases)
    return removed, visible_chars(root)


def main_stats(html: str, rules: PageTextRules = PageTextRules()):
    """(source, tag, classes, block count) of the main container after both removals.

    source is 'main_class', 'body' or 'none'.
    """
    root = parse_html(html)
    strip_noise(root, rules.noise_selectors)
    strip_phrase_parents(root, rules.cookie_phrases)
    main = select_main(root, rules.main_classes)
    if main is None:
        return "none", None, None, 0
    source = "main_class" if set(rules.main_classes).intersection(main.classes()) else "body"
    tags = set(rules.block_tags)
    blocks = sum(1 for el in iter_elements(main) if el.tag in tags)
    return source, main.tag, main.attrs.get("class"), blocks


def summarize_blocks(blocks, rules: PageTextRules = PageTextRules()) -> str:
    """Filter, dedupe, join and cut blocks as the summary rule states."""
    if not blocks:
        return ""
    seen, kept = set(), []
    for b in blocks:
        if kept_for_summary(b, rules) and b not in seen:
            seen.add(b)
            kept.append(b)
    return " ".join(kept)[: rules.max_chars]


# Default listing rules: how a paginated publication listing marks its items.
@dataclass(frozen=True)
class ListingRules:
    item_tag: str = "li"
    item_class: str = "gem-c-document-list__item"
    title_tag: str = "div"
    title_class: str = "gem-c-document-list__item-title"
    date_tag: str = "time"
    next_tag: str = "div"
    next_class: str = "govuk-pagination__next"
    next_link_class: str = "govuk-link govuk-pagination__link"
    site_root: str = "https://www.publish.example"
    extra: dict = field(default_factory=dict)


def _first(root, tag, cls=None):
    for el in iter_elements(root):
        if el.tag == tag and (cls is None or cls in el.classes()):
            return el
    return None


def listing_items(root: Element, rules: ListingRules = ListingRules()):
    """(title, href, last_updated) of each list item that has a title link."""
    out = []
    for item in iter_elements(root):
        if item.tag != rules.item_tag or rules.item_class not in item.classes():
            continue
        title_div = _first(item, rules.title_tag, rules.title_class)
        if title_div is None:
            continue
        link = _first(title_div, "a")
        if link is None:
            continue
        date_el = _first(item, rules.date_tag)
        out.append((
            text_content(link).strip(),
            link.attrs.get("href"),
            text_content(date_el).strip() if date_el is not None else "N/A",
        ))
    return out


def next_link(root: Element, rules: ListingRules = ListingRules()):
    """Link of the pagination 'next' element as written, '' if it has none; None without such an element."""
    nav = _first(root, rules.next_tag, rules.next_class)
    if nav is None:
        return None
    for el in iter_elements(nav):
        if el.tag == "a" and el.attrs.get("class") == rules.next_link_class:
            return el.attrs.get("href") or ""
    return None
