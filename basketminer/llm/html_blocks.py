"""Cutting a web page into flat text blocks, with what a classifier needs to know of each."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    | <(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>
    | </?[a-z][^>]*(?:>|\Z)
    | <[!?][^>]*(?:>|\Z)""",
    re.S | re.I | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?until)|display\s*:\s*none""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names that tell what a page has or allows, as has-sidebar or comments-open, not what the element is.
_STATE = re.compile(r"(?:has|no|with|without)[-_].*|.*[-_](?:open|closed|enabled|disabled)", re.I | re.S)

# Elements that stay within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words of class, id and role, that mark menus, notices, adverts, forms and reader comments.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu head label fieldset".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement adsense banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog discussion disqus footer gdpr legal login menu modal nav navbar navigation "
    "newsletter notice notices notification overlay pager pagination popup promo promotion recommended related replies "
    "reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription tags toolbar widget"
    .split())
# Of these words, those that mark sections whose articles are comments or teasers, never the page's own article.
OTHER_TEXT_WORDS = frozenset("comment comments discussion disqus recommended related replies reply".split())
# These mark boilerplate only outside the article: an article may have a header of its own.
HEADER_WORDS = frozenset("header masthead".split())
ARTICLE_TAGS = frozenset("article main".split())
# All other elements end an open head, whose end tag is optional.
HEAD_TAGS = frozenset("base basefont bgsound head link meta noframes".split())

# Words that say what kind of element it is, beside one of the above; with any other word, as in social-history, the name
# is only a HINT.
ELEMENT_WORDS = frozenset(
    "area bar block body bottom box btn button buttons container content first footer form group header icon icons inner item "
    "items last left link links list main module nav outer page panel post posts right section site story stories sub text "
    "title top unit view wrap wrapper".split())

# Inside an article these may as well be its subject, so there they are only a HINT.
SUBJECT_WORDS = frozenset("legal social tags".split())

# How surely a part of a page is boilerplate. A HINT leaves it to the block's and its neighbours' words. A part in a FORM, or
# WRAPPED in an article inside a MARKED element, is text if the page has less text elsewhere. MARKED ones have a word of the
# above; an article inside may still be text.
TEXT, HINT, FORM, WRAPPED, MARKED, ASIDE = range(6)


@dataclass
class Block:
    """Text of a block; its words, those inside links, and whether it is in an article, an aside, a heading or under a hint."""

    text: str
    words: int
    link_words: int
    article: bool
    aside: bool
    heading: bool
    hint: bool


def _own_level(tag: str, attributes: str, in_article: bool) -> int:
    if tag == "form" and not in_article:
        level = FORM
    elif tag in ASIDE_TAGS or tag == "header" and not in_article:
        return ASIDE
    else:
        level = TEXT
    if not attributes or tag in ("html", "body") or tag in ARTICLE_TAGS:
        return level
    if _HIDDEN.search(attributes):
        return ASIDE
    marks = ASIDE_WORDS if in_article else ASIDE_WORDS | HEADER_WORDS
    for name in (name for m in _NAMES.findall(attributes) for name in "".join(m).split() if not _STATE.fullmatch(name)):
        words = {w.lower() for w in _PART.findall(name)}
        if words & OTHER_TEXT_WORDS:
            return ASIDE
        if words & marks:
            sure = not in_article or words <= marks | ELEMENT_WORDS and not words & SUBJECT_WORDS
            level = max(level, MARKED if sure else HINT)
    return level


def _level(tag: str, attributes: str, in_article: bool, around: int) -> int:
    """The level of an element inside one of level ``around``."""
    if tag in ARTICLE_TAGS and around in (FORM, WRAPPED, MARKED):
        return TEXT if tag == "main" or around == FORM else WRAPPED
    return max(around, _own_level(tag, attributes, in_article))


def page_blocks(page: str) -> list[Block]:
    """The page's blocks with text, in page order, with character references decoded and white space made single."""
    blocks: list[Block] = []
    pieces: list[tuple[str, bool]] = []  # text, inside a link
    levels: list[int] = []  # of the blocks
    stack: list[tuple[str, bool, int, bool]] = []  # tag, in an article, level, in a heading
    open_tags: Counter[str] = Counter()
    link_depth, done = -1, 0  # how deep the open link is; -1 without one

    def end_block() -> None:
        text = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
        if text:
            _, article, level, heading = stack[-1] if stack else ("", False, TEXT, False)
            linked = sum(len(t.split()) for t, link in pieces if link)
            blocks.append(Block(text, len(text.split()), linked, article, level >= MARKED, heading, level == HINT))
            levels.append(level)
        pieces.clear()

    def pop(n: int) -> None:
        """Closes the innermost elements; a link without an end tag ends with the element that it is in."""
        nonlocal link_depth
        open_tags.subtract(tag for tag, *_ in stack[-n:])
        del stack[-n:]
        if link_depth > len(stack):
            link_depth = -1

    for m in _MARKUP.finditer(page):
        if m.start() > done:
            pieces.append((page[done : m.start()], link_depth >= 0))
        done = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if not m["close"] and tag not in HEAD_TAGS and stack and stack[-1][0] == "head":
            end_block()
            pop(1)
        if tag == "a":
            link_depth = -1 if m["close"] else len(stack)
        if tag == "br":
            pieces.append((" ", False))
        if tag in VOID and tag in INLINE:
            continue
        if tag not in INLINE:
            end_block()
        if tag in VOID:
            continue
        if m["close"]:
            if open_tags[tag]:
                pop(next(k for k in range(1, len(stack) + 1) if stack[-k][0] == tag))
        elif tag not in INLINE:
            if stack and stack[-1][0] == "p":  # a block element ends an open paragraph
                pop(1)
            if stack and stack[-1][0] == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                pop(1)
            _, article, level, heading = stack[-1] if stack else ("", False, TEXT, False)
            open_tags[tag] += 1
            stack.append((tag, article or tag in ARTICLE_TAGS, _level(tag, m["attributes"], article, level),
                          heading or tag in ("h1", "h2", "h3", "h4", "h5", "h6")))
    if done < len(page):
        pieces.append((page[done:], link_depth >= 0))
    end_block()
    unlinked = Counter()
    for block, level in zip(blocks, levels):
        unlinked[level] += block.words - block.link_words
    for block, level in zip(blocks, levels):
        block.aside |= level in (FORM, WRAPPED) and unlinked[level] <= unlinked[TEXT] + unlinked[HINT]
    return blocks
