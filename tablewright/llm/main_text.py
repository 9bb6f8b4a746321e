"""Extract the main text of a web page by scoring its DOM tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors with
a weight that decays with distance. Container scores are penalized by link density. The top-scoring
container is kept, along with the siblings that continue the article. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.llm.page_tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Block,
    Element,
    PageTree,
)

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = {
    *"alert alertdialog banner complementary contentinfo dialog form menu menubar".split(),
    *"navigation search toolbar".split(),
}
BOILERPLATE_WORDS = {
    *"ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb".split(),
    *"breadcrumbs comment commentlist comments consent cookie cookies copyright disclaimer".split(),
    *"footer gdpr header login masthead menu modal nav navbar navigation newsletter notice".split(),
    *"pager pagination popup promo related replies reply share sharing sidebar signup".split(),
    *"social sponsor sponsored subscribe toolbar topbar widget".split(),
}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
# Classes with one of these words, such as "has-sidebar", are modifiers and don't identify a role.
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

# The fraction of a paragraph's score added to each ancestor container, nearest first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SHARE, LEAST_SIBLING_POINTS = 0.2, 10
MENU_LINK_DENSITY, PROSE_LINK_DENSITY = 0.5, 0.25

_COMMAS = ",،、，"
_SENTENCE_ENDS = tuple(".!?。！？")
_FULL_LINE, _LONG_PARAGRAPH = 25, 80
_ATTRIBUTE_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def _extract_attribute_words(attributes: Mapping[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(name)}
        for name in names
    )
    return reduce(
        set.union, (words for words in word_sets if not words & MODIFIER_WORDS), set()
    )


def _is_marked_boilerplate(tag: str, attributes: Mapping[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    # Skip headings: their ids are derived from their text and can contain any keyword.
    check_keywords = attributes and tag not in HEADING_TAGS
    return bool(
        check_keywords and _extract_attribute_words(attributes) & BOILERPLATE_WORDS
    )


def _is_inline_boilerplate(tag: str, attributes: Mapping[str, str]) -> bool:
    """Check for boilerplate, exempting "comment" because syntax highlighters also use that class."""
    return _is_marked_boilerplate(
        tag, attributes
    ) and "comment" not in _extract_attribute_words(attributes)


def _is_article(element: Element) -> bool:
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def _is_marked_content(element: Element) -> bool:
    is_main = "main" in (element.tag, element.attributes.get("role"))
    return (
        is_main
        or _is_article(element)
        or bool(_extract_attribute_words(element.attributes) & ARTICLE_WORDS)
    )


def score_paragraph(text: str) -> float:
    """Score a paragraph: up to 1 for a full line, 1 per comma, and 1 per 100 characters (max 3)."""
    return (
        min(len(text) / _FULL_LINE, 1)
        + sum(map(text.count, _COMMAS))
        + min(len(text) / 100, 3)
    )


class ScoredPage:
    """A parsed page with boilerplate removed and ``scores`` computed for its containers."""

    def __init__(self, html: str):
        tree = PageTree(html, skips=_is_inline_boilerplate)
        self.elements = tree.elements
        self.blocks = tree.blocks
        self.blocks = self._outside(self._furniture())
        self.chars = self._totals([len(block.text) for block in self.blocks])
        self.link_chars = self._totals(
            [self._link_chars(block) for block in self.blocks]
        )
        self.scores, self.own_points = self._score_containers()

    def _link_chars(self, block: Block) -> int:
        return 0 if self.elements[block.element].tag == "h1" else block.link_chars

    def _totals(self, block_values: list[float]) -> list[float]:
        """Sum the per-block values over each element's subtree."""
        totals = [0] * len(self.elements)
        for block, value in zip(self.blocks, block_values):
            totals[block.element] += value
        for index in range(len(totals) - 1, 0, -1):
            totals[self.elements[index].parent] += totals[index]
        return totals

    def _inside(self, roots: set[int]) -> list[bool]:
        """Return a mask of the elements that are in ``roots`` or descend from one of them."""
        mask = [0 in roots]
        for index, element in enumerate(self.elements[1:], start=1):
            mask.append(index in roots or mask[element.parent])
        return mask

    def _ancestry(self, index: int) -> list[int]:
        path = [index]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def _furniture(self) -> set[int]:
        """Return the indices of boilerplate elements, excluding those that wrap the main content."""
        boilerplate, first_by_tag = set(), {}
        for index, element in enumerate(self.elements):
            first_by_tag.setdefault(element.tag, index)
            if _is_marked_boilerplate(element.tag, element.attributes):
                boilerplate.add(index)
        boilerplate -= set(self._ancestry(first_by_tag.get("main", 0)))
        if title_wrappers := boilerplate.intersection(
            self._ancestry(first_by_tag.get("h1", 0))
        ):
            scores = self._totals(
                [score_paragraph(block.text) for block in self.blocks]
            )
            threshold = max(2 / 3 * scores[0], LEAST_SIBLING_POINTS)
            boilerplate -= {
                index for index in title_wrappers if scores[index] > threshold
            }
        return boilerplate

    def _outside(self, boilerplate: set[int]) -> list[Block]:
        """Return the non-boilerplate blocks, plus any headings in an article's own header."""
        in_article = self._inside(
            {i for i, element in enumerate(self.elements) if _is_article(element)}
        )
        tags = [element.tag for element in self.elements]
        article_headers = {
            i for i in boilerplate if tags[i] == "header" and in_article[i]
        }
        drop_text = self._inside(boilerplate)
        drop_heading = self._inside(boilerplate - article_headers)
        is_dropped = [
            drop_heading[i] if tag in HEADING_TAGS else drop_text[i]
            for i, tag in enumerate(tags)
        ]
        return [block for block in self.blocks if not is_dropped[block.element]]

    def link_density(self, index: int) -> float:
        """Return the fraction of an element's characters that are inside links."""
        return self.link_chars[index] / max(self.chars[index], 1)

    def _score_containers(self) -> tuple[dict[int, float], dict[int, float]]:
        """Return each container's overall score and the score of its direct paragraphs alone."""
        block_counts = self._totals([1] * len(self.blocks))
        # Treat a container with a single text block and no content marker as a paragraph.
        paragraph_like = {
            block.element for block in self.blocks if block_counts[block.element] == 1
        }
        nearest_container, scores = [0], {0: 0.0}
        for index, element in enumerate(self.elements[1:], start=1):
            if element.tag in CONTAINER_TAGS and block_counts[index]:
                if _is_marked_content(element):
                    scores[index] = ARTICLE_BONUS
                elif index not in paragraph_like:
                    scores[index] = 0.0
            nearest_container.append(
                index if index in scores else nearest_container[element.parent]
            )
        direct_scores = dict.fromkeys(scores, 0.0)
        for block in self.blocks:
            direct_scores[nearest_container[block.element]] += score_paragraph(
                block.text
            )
        for index, direct_score in direct_scores.items():
            for weight in ANCESTOR_WEIGHTS:
                scores[index] += weight * direct_score
                if not index:
                    break
                index = nearest_container[self.elements[index].parent]
        return {
            i: score * (1 - self.link_density(i)) for i, score in scores.items()
        }, direct_scores

    def best_container(self) -> int:
        """Return the top-scoring container, expanded to its article and wrappers adding no text."""
        path = self._ancestry(max(self.scores, key=self.scores.get))
        best = next(
            (index for index in path if _is_article(self.elements[index])), path[0]
        )
        return min(index for index in path if self.chars[index] == self.chars[best])

    def _continues(self, best: int, sibling: int, ends_sentence: bool) -> bool:
        best_element = self.elements[best]
        element = self.elements[sibling]
        if self.link_density(sibling) > PROSE_LINK_DENSITY:
            return False
        if element.tag in HEADING_TAGS:
            return sibling < best
        if element.tag not in CONTAINER_TAGS:
            is_prose = ends_sentence or self.chars[sibling] > _LONG_PARAGRAPH
            return is_prose and not _is_article(best_element)
        styles = [
            (node.tag, node.attributes.get("class")) for node in (best_element, element)
        ]
        if styles[0] == styles[1] and (styles[0][1] or best_element.tag == "section"):
            return True
        if _is_marked_content(best_element) and not _is_marked_content(element):
            return False
        bonus = ARTICLE_BONUS * _is_marked_content(element)
        threshold = max(SIBLING_SHARE * max(self.scores.values()), LEAST_SIBLING_POINTS)
        return self.own_points.get(sibling, 0) + bonus >= threshold

    def article(self) -> list[str]:
        """Return the text blocks of the best container and selected siblings, minus link lists."""
        if max(self.scores.values()) <= 0:
            return []
        best = self.best_container()
        sentence_counts = self._totals(
            [block.text.endswith(_SENTENCE_ENDS) for block in self.blocks]
        )
        selected, menus = {best}, set()
        for index, element in enumerate(self.elements):
            if best and index and element.parent == self.elements[best].parent:
                if self._continues(best, index, sentence_counts[index] > 0):
                    selected.add(index)
            if element.tag in LIST_TAGS or element.tag in CONTAINER_TAGS - {"td"}:
                if self.link_density(index) > MENU_LINK_DENSITY:
                    menus.add(index)
        menus -= set(self._ancestry(max(self.scores, key=self.scores.get)))
        is_selected = self._inside(selected)
        is_menu = self._inside(menus)
        return [text for i, text, _ in self.blocks if is_selected[i] and not is_menu[i]]


def main_text(html: ColumnOrName) -> Column:
    """Return a page's main text, with blocks in document order separated by blank lines."""

    def extract(pages: pa.Array) -> pa.Array:
        articles = (ScoredPage(page.as_py() or "").article() for page in pages)
        return pa.array(map("\n\n".join, articles), pa.string())

    return F.arrow_udf(extract, "string")(F.make_valid_utf8(as_column(html)))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with the article's ``text`` and its ``n_chars`` in code points.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded. Whitespace within a block collapses to one space, as
    does a single ``<br>``; two consecutive ``<br>`` tags end the block. Ties between containers are
    broken by document order.

    Pages are parsed in full regardless of length, depth or malformed markup. A null or empty page,
    or one without an article, yields an empty string. Each input row produces one output row,
    including duplicates. Other columns are preserved, but existing ``text`` and ``n_chars`` columns
    are overwritten.
    """
    extracted = pages.withColumn("text", main_text(html)).drop(*{html} - {"text"})
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
