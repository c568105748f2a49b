"""Parse HTML into lines of text and locate the main content using line-block text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches comments, raw-text elements, tags and declarations, any of which may be truncated at end of input.
MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s>]).*?(?:</(?P=raw)(?=[\s>])[^>]*>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# Matches decimal character references longer than eight digits and captures the first eight significant
# digits, which is enough to exceed any valid code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Void elements have no content, block elements start a new line, and containers are blocks that delimit page sections.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article body center div main td".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = CONTAINER_TAGS.union(
    HEADING_TAGS,
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form header".split(),
    "hgroup hr li menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "tr": ["td", "th", "tr"],
}

# Tags and class, id or role keywords that identify boilerplate.
BOILERPLATE_TAGS = set(
    "aside audio button dialog footer label menu nav noscript select svg template video".split()
)
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog foot footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar
    topbar widget""".split()
)

# Keywords that identify a header as part of the article, as in post-header.
CONTENT_KEYWORDS = set("article entry post story".split())

# Class names that describe a layout or a topic, such as has-sidebar and tag-social, not the element itself.
MODIFIER_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")

# Bit flags inherited by an element's descendants. FURNITURE marks definite boilerplate; NAMED marks
# suspected boilerplate, usually based on a class, id or role.
FURNITURE, NAMED, FORM, HEADER, MAIN, ARTICLE, STORY, HEADING, HEADLINE, LINK, CODE = (
    1 << bit for bit in range(11)
)
TAG_FLAGS = {
    "form": FORM,
    "header": HEADER,
    "main": MAIN,
    "article": ARTICLE,
    "a": LINK,
    "pre": CODE,
    "code": CODE,
}
TAG_FLAGS |= (
    dict.fromkeys(BOILERPLATE_TAGS, FURNITURE)
    | dict.fromkeys(HEADING_TAGS, HEADING)
    | {"h1": HEADING | HEADLINE}
)


class Container(NamedTuple):
    """An element that delimits a page section: its position, its parent's position, and its tag and class."""

    position: int
    parent: int
    look: str

    def is_kin(self, other: Container) -> bool:
        """Return whether an article could span both: parent and child, or siblings with the same tag and class."""
        is_matching_sibling = (self.parent, self.look) == (other.parent, other.look)
        return (
            is_matching_sibling
            or self.parent == other.position
            or other.parent == self.position
        )


ROOT_CONTAINER = Container(0, -1, "")


class Element(NamedTuple):
    """An open element: its flags, its innermost block, and the containers for its text and its child blocks.

    ``named`` is the position of the innermost suspected boilerplate element, or 0 if there is none.
    """

    tag: str
    marks: int
    named: int
    block: str
    container: Container
    inner_container: Container


class Line(NamedTuple):
    """A block's text, its length excluding links, and its location in the page."""

    text: str
    unlinked: int
    marks: int
    named: int
    container: Container


def _get_attribute_flags(attrs: Mapping[str, str]) -> int:
    if "hidden" in attrs or re.search(
        r"display\s*:\s*none", attrs.get("style", ""), re.IGNORECASE
    ):
        return FURNITURE
    names = [
        name for key in ("class", "id", "role") for name in attrs.get(key, "").split()
    ]
    names = " ".join(name for name in names if not MODIFIER_CLASS_PATTERN.search(name))
    words = {word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names)}
    if words & BOILERPLATE_KEYWORDS:
        return NAMED
    header_flags = HEADER | STORY * bool(words & CONTENT_KEYWORDS)
    return header_flags * ("header" in words) | MAIN * (attrs.get("role") == "main")


def _open_element(parent: Element, tag: str, raw_attrs: str, position: int) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    # Ignore heading ids, which repeat the heading text, and syntax-highlighting classes such as "comment".
    if tag in HEADING_TAGS:
        attrs.pop("id", None)
    if parent.marks & CODE and tag == "span":
        attrs.pop("class", None)
    own_flags = (
        _get_attribute_flags(attrs)
        if attrs and tag not in ("html", "body", "main")
        else 0
    )
    # Treat a nested article as a comment or a teaser.
    own_flags |= NAMED if tag == "article" and parent.marks & ARTICLE else 0
    # Some sites wrap the whole page in a form, or in a layout that is named after its sidebar.
    flags = (parent.marks | own_flags | TAG_FLAGS.get(tag, 0)) & ~{
        "main": FORM | HEADER,
        "article": FORM,
    }.get(tag, 0)
    boilerplate_pos = position if own_flags & NAMED else parent.named * (tag != "main")
    if tag not in BLOCK_TAGS:
        return Element(
            tag,
            flags,
            boilerplate_pos,
            parent.block,
            parent.container,
            parent.inner_container,
        )
    outer = inner = parent.inner_container
    if tag in CONTAINER_TAGS and not parent.marks & ARTICLE:
        inner = Container(position, outer.position, f"{tag} {attrs.get('class', '')}")
    return Element(
        tag, flags, boilerplate_pos, tag, inner if tag == "article" else outer, inner
    )


def _iter_text_fragments(html: str) -> Iterator[tuple[str, Element] | None]:
    """Yield each text fragment with its innermost element, and None at each line boundary."""
    stack = [Element("", 0, 0, "", ROOT_CONTAINER, ROOT_CONTAINER)]
    open_tags = Counter()
    position = 0

    def close_element(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    for match in MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            yield html[position : match.start()], stack[-1]
        position, tag = match.end(), (match["tag"] or "").lower()
        if tag in BLOCK_TAGS:
            yield None
        if match["closing"]:
            close_element(tag)
        elif (
            tag
            and tag not in VOID_TAGS
            and not (match["attributes"].endswith("/") and tag != "a")
        ):
            for implied_tag in (
                ["p", *IMPLIED_END_TAGS.get(tag, ())] if tag in BLOCK_TAGS else ()
            ):
                if stack[-1].block == implied_tag:
                    close_element(implied_tag)
            stack.append(_open_element(stack[-1], tag, match["attributes"], position))
            open_tags[tag] += 1
    yield html[position:], stack[-1]
    yield None


def _is_content(flags: int) -> bool:
    """Return False for boilerplate, forms and headers, except for headings in an article's header."""
    is_article_heading = bool(flags & HEADING and flags & (ARTICLE | MAIN | STORY))
    return not flags & (FURNITURE | FORM) and (not flags & HEADER or is_article_heading)


def _decode_char_refs(text: str) -> str:
    """Decode character references, truncating long numbers first to avoid Python's integer digit limit."""
    return unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _iter_lines(html: str) -> Iterator[Line]:
    """Yield a decoded, whitespace-normalized line per block. Suspected boilerplate in a block gets its own line."""
    block: dict[int, list[tuple[str, Element]]] = {}
    for fragment in _iter_text_fragments(html):
        if fragment and _is_content(fragment[1].marks):
            block.setdefault(fragment[1].named, []).append(
                (_decode_char_refs(fragment[0]), fragment[1])
            )
        elif not fragment:
            for boilerplate_pos, parts in block.items():
                if text := " ".join("".join(part for part, _ in parts).split()):
                    link_length = sum(
                        len(" ".join(part.split()))
                        for part, element in parts
                        if element.marks & LINK
                    )
                    yield Line(
                        text,
                        len(text) - link_length,
                        parts[0][1].marks,
                        boilerplate_pos,
                        parts[0][1].container,
                    )
            block.clear()


def strip_markup(html: str) -> list[Line]:
    """Return the page's lines, excluding boilerplate identified by the markup.

    A suspected boilerplate element is kept as the article if it holds a headline and most of the text.
    """
    lines = list(_iter_lines(html))
    lengths = Counter()
    for line in lines:
        lengths[line.named] += line.unlinked
    total = lengths.total()
    article_positions = {
        line.named
        for line in lines
        if line.marks & HEADLINE and 2 * lengths[line.named] > total
    }
    return [line for line in lines if not line.named or line.named in article_positions]


def _find_main_region_flag(lines: Sequence[Line]) -> int:
    """Return ARTICLE or MAIN if that region has a headline or over a quarter of the non-link text, else 0."""
    total = sum(line.unlinked for line in lines)
    for flag in (ARTICLE, MAIN):
        region_lines = [line for line in lines if line.marks & flag]
        if (
            any(line.marks & HEADLINE for line in region_lines)
            or 4 * sum(line.unlinked for line in region_lines) > total
        ):
            return flag
    return 0


def _find_main_container(lines: Sequence[Line]) -> Container:
    """Return the container with the most non-link text, weighted 3x if it has a headline or the line after one."""
    lengths = Counter()
    for line in lines:
        lengths[line.container] += line.unlinked
    boosted = {
        line.container
        for i, current in enumerate(lines)
        if current.marks & HEADLINE
        for line in lines[i : i + 2]
    }
    return max(
        lengths,
        key=lambda container: lengths[container] * (3 if container in boosted else 1),
        default=ROOT_CONTAINER,
    )


def _pad_between_containers(
    lines: Sequence[Line], window: int
) -> Iterator[tuple[Line | None, int]]:
    """Yield lines with their effective lengths, inserting ``window`` blank lines between containers.

    Link lists and lines unrelated to the main container have an effective length of zero.
    """
    region = _find_main_region_flag(lines)
    lines = [line for line in lines if line.marks & region or not region]
    main_container = _find_main_container(lines)
    for previous, line in zip([*lines[:1], *lines], lines):
        if line.container != previous.container and region != MAIN:
            yield from [(None, 0)] * window
        is_link_list = 2 * line.unlinked < len(line.text) and region != ARTICLE
        yield line, (
            0
            if is_link_list or not main_container.is_kin(line.container)
            else len(line.text)
        )


def extract_main_text(html: str, window: int, peak_ratio: float) -> str:
    """Extract the page's main text using its line-block length distribution.

    A line block is ``window`` consecutive lines, and is dense if its text length reaches ``peak_ratio``
    of the longest block's. The result spans the first to the last dense block, extended in both
    directions to the nearest empty block. A headline just above that range is also included.
    """
    padded_lines = list(_pad_between_containers(strip_markup(html), window))
    lengths = [length for _, length in padded_lines]
    prefix_sums = list(accumulate([0, *lengths, *[0] * window]))
    block_lengths = [
        prefix_sums[start + window] - prefix_sums[start]
        for start in range(len(lengths) + 1)
    ]
    threshold = peak_ratio * max(block_lengths)
    dense_starts = [
        start
        for start, block_length in enumerate(block_lengths)
        if block_length and block_length >= threshold
    ]
    if not dense_starts:
        return ""
    first_block = next(
        (
            start + 1
            for start in range(dense_starts[0], -1, -1)
            if not block_lengths[start]
        ),
        0,
    )
    first_line = next(
        start for start in range(first_block, len(lengths)) if lengths[start]
    )
    preceding_lines = [line for line, _ in padded_lines[:first_line] if line][-window:]
    content_lines = [
        line
        for line, _ in padded_lines[
            first_line : block_lengths.index(0, dense_starts[-1])
        ]
        if line
    ]
    if not any(line.marks & HEADLINE for line in content_lines):
        content_lines = [line for line in preceding_lines if line.marks & HEADLINE][
            -1:
        ] + content_lines
    return "\n".join(line.text for line in content_lines)
