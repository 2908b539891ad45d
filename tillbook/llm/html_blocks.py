"""Split an HTML page into text blocks, dropping content that its markup identifies as boilerplate."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Content ranks: confidence that a block belongs to the article. Only a page's highest-ranked blocks are kept.
FURNITURE, UNMARKED, MAIN, ARTICLE = -1, 0, 1, 2

# Matches comments, non-text elements, tags and declarations. Any of them may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# Block-level elements, void elements, and item elements that are implicitly closed by the next item.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Boilerplate elements, and keywords that indicate boilerplate in a class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Classes, ids and roles that indicate main content, and prefixes of classes that only describe the layout.
_MAIN_CONTENT_NAMES = frozenset(
    "article article-body content entry-content main main-content post post-content story".split()
)
_LAYOUT_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class _Element(NamedTuple):
    tag: str
    rank: int
    block_tag: str
    in_link: bool


def page_blocks(page: str) -> tuple[list[str], int]:
    """Return candidate main-text blocks in page order, and their rank. Parsing of malformed HTML is best-effort."""
    stack = [_Element("", UNMARKED, "", False)]
    open_counts = Counter()
    blocks_by_rank: dict[int, list[str]] = {}
    fragments: list[tuple[str, _Element]] = []

    def flush_block() -> None:
        if text := " ".join("".join(fragment for fragment, _ in fragments).split()):
            rank = max(element.rank for _, element in fragments)
            is_link_list = not any(
                any(map(str.isalnum, fragment))
                for fragment, element in fragments
                if not element.in_link
            )
            if rank == ARTICLE or not (
                is_link_list and any(element.in_link for _, element in fragments)
            ):
                blocks_by_rank.setdefault(rank, []).append(text)
        fragments.clear()

    def close_tag(tag: str) -> None:
        while open_counts[tag]:
            open_counts[closed := stack.pop().tag] -= 1
            if closed == tag:
                break

    parts = [*_MARKUP.split(page), None, None, None, None]
    for text, slash, tag, attributes in zip(
        parts[0::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and stack[-1].rank != FURNITURE:
            fragments.append((_unescape(text), stack[-1]))
        if not tag:
            continue
        tag = tag.lower()
        is_block = tag in _BLOCK_TAGS
        if is_block and fragments:
            flush_block()
        if slash:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if is_block:
                close_tag("p")
            if (
                tag in _ITEM_TAGS
                and stack[-1].block_tag in _ITEM_TAGS
                and (tag == "tr" or stack[-1].block_tag != "tr")
            ):
                close_tag(stack[-1].block_tag)
            parent = stack[-1]
            rank = _get_content_rank(tag, attributes, parent.rank)
            stack.append(
                _Element(
                    tag,
                    rank,
                    tag if is_block else parent.block_tag,
                    parent.in_link or tag == "a",
                )
            )
            open_counts[tag] += 1
    flush_block()
    best_rank = max(blocks_by_rank, default=UNMARKED)
    return blocks_by_rank.get(best_rank, []), best_rank


def _unescape(text: str) -> str:
    """Decode character references, first replacing oversized numeric ones that could exceed Python's int parsing limit."""
    return html.unescape(re.sub("&#[0-9]{100,};?", "�", text)) if "&" in text else text


def _get_content_rank(tag: str, attributes: str, parent_rank: int) -> int:
    if tag in ("html", "body"):
        return UNMARKED
    if tag == "main":
        return max(parent_rank, MAIN)
    is_boilerplate = tag in _BOILERPLATE_TAGS and (tag, parent_rank) != (
        "header",
        ARTICLE,
    )
    is_main = False
    if attributes and parent_rank != FURNITURE:
        values = {
            name: "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes.lower())
        }
        names = " ".join(
            values.get(name, "") for name in ("class", "id", "role")
        ).split()
        words = {
            word
            for name in names
            if not name.startswith(_LAYOUT_PREFIXES)
            for word in re.findall("[a-z]+", name)
        }
        if tag == "article":
            words = set(names)
        elif parent_rank == ARTICLE:
            words.discard("header")
        is_hidden = "hidden" in values or "display:none" in values.get(
            "style", ""
        ).replace(" ", "")
        is_boilerplate = (
            is_boilerplate or is_hidden or not words.isdisjoint(_BOILERPLATE_KEYWORDS)
        )
        is_main = tag in _BLOCK_TAGS and not _MAIN_CONTENT_NAMES.isdisjoint(names)
    if is_boilerplate or parent_rank == FURNITURE:
        return FURNITURE
    return max(
        parent_rank, ARTICLE if tag == "article" else MAIN if is_main else UNMARKED
    )
