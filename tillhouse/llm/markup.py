"""Split HTML into text blocks annotated with features derived from the markup.

Like a browser, the parser tolerates unclosed and unmatched tags. It makes a single linear-time pass over each page.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

BLOCK_FIELDS = "tags string, text string, furniture boolean, in_article boolean, mostly_links boolean"

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|iframe|noscript)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?"""
)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{100,};?")

_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li option p td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_NAME_RE = re.compile(
    r"(?:^|\s)(?!has-|no-|with-|tag-|category-)(?:\S{0,40}[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|nav|navbar|navigation"
    r"|newsletter|notice|pagination|popup|promo|related|replies|share|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?![a-z])"
)


class Block(NamedTuple):
    """A block of text, with the ``tags`` seen since the previous block as space-separated tokens.

    ``furniture`` flags boilerplate: text that is hidden or marked up as a menu, ad, comment, form or similar.
    """

    tags: str
    text: str
    furniture: bool
    in_article: bool
    mostly_links: bool


class _Place(NamedTuple):
    """The context that an open element applies to the text inside it."""

    tag: str = ""
    furniture: bool = False
    article: bool = False
    link: bool = False

    def enter(self, tag: str, attributes: dict[str, str]) -> "_Place":
        role = attributes.get("role")
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        if tag in ("html", "body"):
            return _Place(tag)
        if tag == "main" or role == "main":
            return _Place(tag, article=True)
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        is_page_header = not self.article and (
            tag == "header" or "header" in class_and_id
        )
        has_boilerplate_attr = bool(attributes) and (
            role in _BOILERPLATE_ROLES
            or _BOILERPLATE_NAME_RE.search(class_and_id) is not None
        )
        is_boilerplate = (
            self.furniture
            or tag in _BOILERPLATE_TAGS
            or is_hidden
            or is_page_header
            or has_boilerplate_attr
        )
        return _Place(
            tag,
            is_boilerplate,
            self.article or tag == "article",
            self.link or tag == "a",
        )


def _iter_parse_events(page: str) -> Iterator[tuple[str, _Place, str | None]]:
    """Yield each text fragment, its element context, and the following tag if that tag ends a block (else None)."""
    stack = [_Place()]
    open_tags = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for match in _MARKUP_RE.finditer(page):
        text = page[position : match.start()]
        context = stack[-1]
        position = match.end()
        closing, tag, raw_attributes = match.group("closing", "name", "attributes")
        tag, attributes = (tag or "").lower(), {}
        is_unmatched = closing and not open_tags[tag] and tag not in ("br", "p")
        ends_block = bool(tag) and tag not in _INLINE_TAGS and not is_unmatched
        if closing:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not raw_attributes.endswith(('"/', "'/", " /"))
            and raw_attributes != "/"
        ):
            attributes = {
                name: "".join(value)
                for name, *value in _ATTRIBUTE_RE.findall(raw_attributes.lower())
            }
            if ends_block and tag not in ("select", "svg"):
                close_tag("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and stack[-1].tag == tag:
                close_tag(tag)
            stack.append(stack[-1].enter(tag, attributes))
            open_tags[tag] += 1
        yield text, context, (
            ".".join([f"<{closing}{tag}", *attributes.get("class", "").split()])
            if ends_block
            else None
        )
    yield page[position:], stack[-1], "<"


def _build_block(tags: list[str], fragments: list[tuple[str, _Place]]) -> Block | None:
    """Join fragments into a block, dropping boilerplate embedded in other text, such as a button in a paragraph."""
    if any(not context.furniture and not text.isspace() for text, context in fragments):
        fragments = [
            (text, context) for text, context in fragments if not context.furniture
        ]
    block_text = " ".join("".join(text for text, _ in fragments).split())
    if not block_text:
        return None
    link_text_length = sum(
        len(text.strip()) for text, context in fragments if context.link
    )
    is_boilerplate = any(context.furniture for _, context in fragments)
    return Block(
        " ".join(tags),
        block_text,
        is_boilerplate,
        fragments[0][1].article,
        2 * link_text_length > len(block_text),
    )


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in document order, with character references decoded and whitespace collapsed."""
    blocks, tags, fragments = [], [], []
    for text, context, boundary_tag in _iter_parse_events(page):
        if text:
            fragments.append(
                (
                    (
                        html.unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                        if "&" in text
                        else text
                    ),
                    context,
                )
            )
        if boundary_tag:
            if fragments and (block := _build_block(tags, fragments)):
                blocks.append(block)
                tags = []
            tags.append(boundary_tag)
            fragments = []
    return blocks
