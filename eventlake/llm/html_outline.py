"""Parse possibly malformed HTML into text blocks and the elements that contain them."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
          (?:[^>]*+(?<=/)>|.*?(?:</\1\b[^>]*+>?|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_RELEVANT_ATTRIBUTE = re.compile(r"class|hidden|itemprop|role|style", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")

# Inline tags don't end a text block. Void tags have no content and end one unless they are inline.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q"
    " rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags that may contain an article, and open elements that another start tag closes implicitly.
_CONTAINER_TAGS = set("article body center div form main section td".split())
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles and class or ID tokens that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
_BOILERPLATE_NAMES = set(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments"
    " consent cookie cookies copyright disclaimer disqus footer gdpr masthead menu modal nav navbar"
    " navigation newsletter notice pager pagination paywall popup promo related replies respond"
    " share sharing sidebar signup skip social sponsor sponsored subscribe widget".split()
)
# Prefixes and suffixes of compound boilerplate names, such as "commentlist" or "topnav".
_BOILERPLATE_COMPOUND = re.compile(
    r"\b(?:adsby|advert|breadcrumb|comment(?!a[rt])|cookie|footer|nav(?:bar|link|list)|sidebar)"
    r"|(?:comments|footer|menu|nav|sidebar)\b"
)
# Headings and labels that identify a boilerplate section when its markup doesn't.
_BOILERPLATE_HEADING = re.compile(
    r"(?:advertisements?|(?:readers?'? )?comments(?: \(\d+\))?|\d+ (?:comments?|replies|responses?)"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)):?",
    re.IGNORECASE,
)
# Classes such as "tag-cookies" that describe the page's topic or state, not the element's role.
_IGNORED_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
# Names that identify an article, and a broader set that also covers article containers.
_STORY_NAMES = {"article", "entry", "post", "story"}
_ARTICLE_NAMES = _STORY_NAMES | {"body", "content", "main", "text"}
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
# Before the title, these elements count as menus if they have enough links and little other text.
_MENU_TAGS = {"div", "ol", "table", "ul"}
_MIN_MENU_LINKS = 3
_SEPARATOR_CHARS = 3


@dataclass(slots=True)
class Element:
    """An HTML element. ``step`` is its normalized selector: the tag plus classes without digits.

    A ``div`` or ``td`` without classes falls back to its ID, its only identifier in some layouts.
    """

    tag: str
    step: str
    parent: int
    is_article: bool = False
    # A header inside an article contains the title; elsewhere it is the site header.
    in_story: bool = False
    is_furniture: bool = False
    # A form, an unclosed menu or a name like "sidebar-left" may also wrap the whole article.
    may_wrap: bool = False
    has_title: bool = False
    chars: int = 0
    links: int = 0


@dataclass(slots=True)
class TextBlock:
    """A block of whitespace-normalized text and the number of its characters inside links."""

    text: str
    link_chars: int
    element: int


class Outline:
    """A page's text ``blocks`` in document order and its ``elements``, parents before children.

    Element 0 represents the body, even if the page has no body tag.
    """

    def __init__(self, html: str) -> None:
        self.elements = [Element("body", "body", -1)]
        self.blocks = []
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._muted_tag, self._muted_depth = "", 0
        for text, tag, is_end, attributes in _tokenize_html(html):
            if text and not self._muted_depth:
                self._pieces.append(text)
                self._link_chars += len(text.strip()) * self._in_link
            if tag in _INLINE_TAGS:
                self._inline(tag, is_end, attributes)
            elif tag:
                self._end_block()
                if tag in _VOID_TAGS or tag in ("html", "head", "body"):
                    continue
                if not is_end:
                    self._start(tag, attributes)
                if is_end or (tag == "svg" and attributes.endswith("/")):
                    self._close(tag)
        self._end_block()
        self._find_announced_boxes()
        self._add_up_contents()
        self._find_wrappers()
        self._find_menus()

    def _inline(self, tag: str, is_end: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end and "href" in attributes.lower()
            self.elements[self._open[-1]].links += self._in_link
        if self._muted_depth:
            self._muted_depth += (tag == self._muted_tag) * (-1 if is_end else 1)
        elif not is_end and self._is_inline_furniture(tag, attributes):
            self._muted_tag, self._muted_depth = tag, 1

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        # Skip code blocks, where a span with the class "comment" is content, not boilerplate.
        if self._open_tags["pre"] or not _RELEVANT_ATTRIBUTE.search(attributes):
            return False
        if tag in ("img", "wbr") or attributes.endswith(('"/', "'/", " /")):
            return False
        element = self._describe(tag, attributes)
        # Keep visible links and emphasis in mid-sentence, regardless of their class names.
        in_sentence = (
            tag not in ("ins", "span") and self._pieces and self._pieces[-1].strip()
        )
        return element.is_furniture and not (in_sentence and element.may_wrap)

    def _start(self, tag: str, attributes: str) -> None:
        while (
            open_tag := self.elements[self._open[-1]].tag
        ) == "p" or tag in _IMPLICITLY_CLOSED_BY.get(open_tag, ()):
            self._close(open_tag)
        self.elements.append(self._describe(tag, attributes))
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_tags[closed_tag] -= 1
        self._in_link = self._in_link and tag not in ("li", "nav", "td", "p")

    def _describe(self, tag: str, attributes: str) -> Element:
        element = Element(tag, tag, self._open[-1], has_title=tag in ("h1", "main"))
        names = {tag}
        role = ""
        is_hidden = False
        has_aria_hint = False
        if attributes:
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
            }
            classes = _IGNORED_CLASS.sub("", attrs.get("class", "")).strip()
            role = attrs.get("role", "").lower()
            # Ignore heading and anchor IDs, which are usually generated from their text.
            is_anchor = tag == "h1" or tag in _SUBHEADINGS or tag in _INLINE_TAGS
            element_id = "" if is_anchor else attrs.get("id", "")
            selector_names = classes or (element_id if tag in ("div", "td") else "")
            element.step = ".".join(
                [tag, *sorted(set(_DIGITS.sub("", selector_names).lower().split()))]
            )
            attr_text = f"{classes} {element_id} {role} {attrs.get('itemprop', '')}"
            names.update(map(str.lower, _NAME_PART.findall(attr_text)))
            has_aria_hint = bool(
                _BOILERPLATE_HEADING.fullmatch(attrs.get("aria-label", ""))
            )
            has_aria_hint |= attrs.get("aria-hidden") == "true"
            is_hidden = "hidden" in attrs or bool(
                _INVISIBLE.search(attrs.get("style", ""))
            )
        is_definite_boilerplate = (
            is_hidden or tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
        )
        is_story = "main" in (tag, role) or not names.isdisjoint(_STORY_NAMES)
        element.in_story = is_story or self.elements[element.parent].in_story
        is_page_header = "header" in names and not element.in_story
        has_boilerplate_name = (
            names & _BOILERPLATE_NAMES or _BOILERPLATE_COMPOUND.search(" ".join(names))
        )
        is_likely_boilerplate = (
            tag == "form"
            or is_page_header
            or has_aria_hint
            or bool(has_boilerplate_name)
        )
        element.is_furniture = is_definite_boilerplate or is_likely_boilerplate
        element.may_wrap = not is_definite_boilerplate or (
            tag == "nav" and not is_hidden
        )
        element.is_article = not names.isdisjoint(_ARTICLE_NAMES)
        return element

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                TextBlock(text, min(self._link_chars, len(text)), self._open[-1])
            )
        self._pieces, self._link_chars, self._muted_depth = [], 0, 0

    def _find_announced_boxes(self) -> None:
        """Mark sections that start with a heading such as "3 comments" as boilerplate."""
        for block in self.blocks:
            heading = self.elements[block.element]
            if heading.tag in _SUBHEADINGS and heading.parent == block.element - 1:
                parent = self.elements[heading.parent]
                if parent.tag in ("div", "section") and _BOILERPLATE_HEADING.fullmatch(
                    block.text
                ):
                    parent.is_furniture = True

    def _add_up_contents(self) -> None:
        """Count each element's links and characters, excluding title, link and boilerplate text."""
        for block in self.blocks:
            element = self.elements[block.element]
            element.chars += (len(block.text) - block.link_chars) * (
                element.tag != "h1"
            )
        for element in reversed(self.elements[1:]):
            parent = self.elements[element.parent]
            parent.chars += element.chars * (
                element.has_title or not element.is_furniture
            )
            parent.links += element.links
            parent.has_title |= element.has_title

    def _find_wrappers(self) -> None:
        """Clear the boilerplate flag on wrappers that contain the title and most of the text."""
        for element in self.elements:
            has_most_text = 2 * element.chars > self.elements[0].chars
            if element.may_wrap and element.has_title and has_most_text:
                element.is_furniture = False

    def _find_menus(self) -> None:
        """Mark unlabeled menus before the title as boilerplate. Later link lists may be content."""
        article_starts = (
            i for i, elem in enumerate(self.elements) if elem.tag in ("article", "h1")
        )
        for element in self.elements[: next(article_starts, 0)]:
            is_link_list = (
                element.tag in _MENU_TAGS and element.links >= _MIN_MENU_LINKS
            )
            has_only_links = (
                element.chars <= _SEPARATOR_CHARS * element.links
                and not element.has_title
            )
            element.is_furniture |= is_link_list and has_only_links

    def containers(self) -> set[int]:
        """Return the indices of candidate article containers, excluding parts of an ``article``."""
        indices, in_article = set(), [False]
        for index, element in enumerate(self.elements[1:], 1):
            has_article_ancestor = in_article[element.parent]
            tag = element.tag
            in_article.append(has_article_ancestor or tag == "article")
            if tag == "article" or (
                not has_article_ancestor and (tag in _CONTAINER_TAGS or "-" in tag)
            ):
                indices.add(index)
        return indices


def _tokenize_html(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield each decoded text segment with the next tag, which is empty for comments and scripts."""
    position = 0
    for match in _MARKUP.finditer(html):
        _, slash, tag, attributes = match.groups("")
        yield _decode_entities(html[position : match.start()]), tag.lower(), bool(
            slash
        ), attributes
        position = match.end()
    yield _decode_entities(html[position:]), "", False, ""


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("\ufffd", text)) if "&" in text else text
