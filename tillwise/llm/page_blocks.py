"""Parse a web page into text blocks and build a feature vector per block for the labeller."""

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Tags that delimit a block. Tags in the same group share one bit in the tag-path vector.
_TAG_GROUPS = (
    "article",
    "main",
    "nav menu",
    "header hgroup",
    "footer address",
    "aside dialog",
    "form fieldset",
    "section",
    "div center details",
    "p",
    "h1",
    "h2 h3 h4 h5 h6 summary",
    "ul ol dl",
    "li dt dd",
    "blockquote pre",
    "table",
    "td th",
    "figure figcaption caption",
    "button label legend",
)
# Keywords in class, id and role attributes that identify each page region.
_REGION_WORDS = {
    "content": "content article post entry story main body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip toc",
    "header": "header masthead hdr head topbar top logo brand",
    "footer": "footer foot ftr bottom copyright legal colophon contentinfo",
    "sidebar": "sidebar side aside widget rail complementary related recommended popular trending teaser more",
    "notice": "cookie cookies consent gdpr notice alert banner popup modal dialog overlay disclaimer hidden",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "form": "form newsletter subscribe signup login search cta",
    "comments": "comment comments reply replies respond responses discussion disqus thread feedback",
    "extras": "share sharing social tags byline meta author date",
}
_INVISIBLE_TAGS = {
    *"script style title noscript template svg iframe object canvas select textarea".split()
}
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
# Maps a start tag to the open elements it implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_TAG_BIT = {
    tag: 1 << bit
    for bit, group in enumerate((*_TAG_GROUPS, "a"))
    for tag in group.split()
}
_N_TAGS = len(_TAG_GROUPS) + 1
_REGION_BIT = {
    word: 1 << bit
    for bit, words in enumerate(_REGION_WORDS.values(), start=_N_TAGS)
    for word in words.split()
}
_N_FLAGS = _N_TAGS + len(_REGION_WORDS)
_BLOCK_BREAK_TAGS = {*_TAG_BIT, "br", "hr", "tr", "body"} - {"a"}
_LANDMARK_MASK = sum(
    _TAG_BIT[tag]
    for tag in ("article", "main", "nav", "header", "footer", "aside", "form")
)
_CONTENT_MASK = _TAG_BIT["article"] | _TAG_BIT["main"] | _REGION_BIT["content"]
_REGION_MASK = _LANDMARK_MASK | (1 << _N_FLAGS) - (1 << _N_TAGS)
_NAME_WORD = re.compile("[A-Z]?[a-z]+")
_WORD_BUCKETS = 64
_N_NUMERIC_FEATURES = 12
N_INPUTS = 3 * _N_FLAGS + _N_NUMERIC_FEATURES + _WORD_BUCKETS


class _Element(NamedTuple):
    """An HTML element, with bitmasks for its `path` from the root, innermost `block` and innermost named `region`."""

    tag: str
    path: int
    block: int
    region: int
    block_tag: str
    depth: int
    number: int
    parent: int
    is_visible: bool


class Block(NamedTuple):
    """A block of visible text. `valley` is the minimum nesting depth reached since the previous block."""

    text: str
    link_share: float
    valley: int
    element: _Element


class _BlockParser(HTMLParser):
    """HTML parser that tolerates unclosed and unmatched tags and takes constant time per tag at any nesting depth."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", 0, 0, 0, "", 0, 0, 0, True)]
        self._n_open, self._n_started = Counter(), 0
        self._pending: list[tuple[str, _Element]] = []
        self._valley = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_BREAK_TAGS and self._open[-1].is_visible
        if is_block:
            self.end_block()
        if tag in _VOID_TAGS:
            return
        while is_block and (
            (open_tag := self._open[-1].block_tag) == "p"
            or open_tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(open_tag)
        flags = _TAG_BIT.get(tag, 0) | _get_region_flags(
            attrs if tag not in ("html", "body") else []
        )
        _, path, block, region, block_tag, depth, block_id, parent_id, is_visible = (
            self._open[-1]
        )
        if is_block:
            self._n_started += 1
            block, block_tag, depth, block_id, parent_id = (
                flags,
                tag,
                depth + 1,
                self._n_started,
                block_id,
            )
        region = flags & _REGION_MASK or region
        is_visible = is_visible and tag not in _INVISIBLE_TAGS
        self._open.append(
            _Element(
                tag,
                path | flags,
                block,
                region,
                block_tag,
                depth,
                block_id,
                parent_id,
                is_visible,
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._n_open[tag]:
            closed = self._open.pop()
            self._n_open[closed.tag] -= 1
            if closed.depth > self._open[-1].depth:
                self.end_block()
                self._valley = min(self._valley, self._open[-1].depth)
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._open[-1].is_visible:
            self._pending.append((data, self._open[-1]))

    def end_block(self) -> None:
        parts, self._pending = self._pending, []
        if parts and (
            words := (raw_text := "".join([data for data, _ in parts])).split()
        ):
            link_chars = sum(
                len(data) for data, element in parts if element.path & _TAG_BIT["a"]
            )
            _, element = max(parts, key=lambda part: len(part[0].strip()))
            self.blocks.append(
                Block(
                    " ".join(words), link_chars / len(raw_text), self._valley, element
                )
            )
            self._valley = element.depth

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class raises on all but a few forms."""
        return self.parse_bogus_comment(start, report)


def _get_region_flags(attributes: list[tuple[str, str | None]]) -> int:
    flags = 0
    for name, value in attributes:
        if name in ("class", "id", "role"):
            for word in _NAME_WORD.findall(value or ""):
                flags |= _REGION_BIT.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and "display:none" in (value or "").replace(" ", "")
        ):
            flags |= _REGION_BIT["hidden"]
    return flags


def parse_blocks(html: str) -> list[Block]:
    """Split visible text at block-level tags and line breaks, decoding entities and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html)
    # Unparsed input that starts with "<" is truncated markup, so do not flush it as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return parser.blocks


def infer_weak_label(block: Block) -> float:
    """Infer a label from the markup: 1 for unambiguous article text, 0 for a boilerplate region, otherwise NaN."""
    element = block.element
    if element.region & ~_CONTENT_MASK and not element.path & _CONTENT_MASK:
        return 0.0
    is_in_article = (
        element.path & _TAG_BIT["article"]
        and not element.path & _REGION_MASK & ~_CONTENT_MASK
    )
    return (
        1.0
        if is_in_article and element.block_tag in ("p", "h1") and block.link_share < 0.3
        else math.nan
    )


def vectorise_blocks(blocks: list[Block]) -> np.ndarray:
    """Return a page's feature matrix, one row per block: tag-path flags, size and position features, hashed words."""
    flags = np.array(
        [
            (block.element.path, block.element.block, block.element.region)
            for block in blocks
        ]
    )
    path_features = (flags[:, :, None] >> np.arange(_N_FLAGS) & 1).reshape(
        len(blocks), -1
    )

    n_words = np.array([block.text.count(" ") + 1 for block in blocks])
    words = (
        " ".join([block.text for block in blocks])
        .encode(errors="replace")
        .lower()
        .split(b" ")
    )
    buckets = np.fromiter(map(crc32, words), np.int64, len(words)) % _WORD_BUCKETS
    buckets += np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, n_words)
    term_freqs = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    ) / (n_words[:, None] + 2)
    return np.hstack(
        [path_features, _compute_numeric_features(blocks), term_freqs], dtype=np.float32
    )


def _compute_numeric_features(blocks: list[Block]) -> np.ndarray:
    block_stats = [
        (
            len(text),
            link_density,
            text[-1] in ".!?",
            min_depth,
            element.depth,
            element.parent,
            element.block_tag == "h1",
        )
        for text, link_density, min_depth, element in blocks
    ]
    length, link_density, ends_sentence, min_depth, depth, parent, is_title = np.array(
        block_stats, float
    ).T
    non_link_chars = length * (1 - link_density)
    parent = parent.astype(int)
    chars_by_parent = np.bincount(parent, non_link_chars)
    # Find the depth of the lowest common ancestor (LCA) of each block and the page's longest title.
    title_idx = np.argmax(is_title * non_link_chars)
    before = np.minimum.accumulate(min_depth[title_idx:0:-1])[::-1]
    after = np.minimum.accumulate(min_depth[title_idx + 1 :])
    lca_depth = np.concatenate([before, depth[[title_idx]], after])
    depth_deltas = [
        depth - min_depth,
        np.append(0, depth[:-1]) - min_depth,
        depth - lca_depth,
        depth[title_idx] - lca_depth,
    ]
    levels_entered, levels_exited, block_to_lca, title_to_lca = (
        np.minimum(depth_deltas, 4) / 2
    )
    has_title = np.full(len(blocks), is_title[title_idx])
    features = [
        np.log(length) / 3 - 1,
        link_density,
        ends_sentence,
        levels_entered,
        levels_exited,
        has_title,
    ]
    features += [
        has_title * block_to_lca,
        has_title * title_to_lca,
        has_title * (np.arange(len(blocks)) < title_idx),
    ]
    features += [
        chars_by_parent[parent] / (non_link_chars.sum() + 1),
        chars_by_parent[parent] == chars_by_parent.max(),
    ]
    return np.array(
        [*features, np.minimum(np.log(np.bincount(parent)[parent]), 3) / 2]
    ).T
