"""Extract a page's main article from the variable content slots of its site template."""

import itertools
from collections.abc import Mapping, Set
from typing import NamedTuple

from hazeline.llm.markup import BOILERPLATE_TAGS, PARAGRAPH_TAGS, Page, hash_token

# Fraction of a child's score propagated to its parent, so a plain wrapper scores lower than the
# article it contains. Repeated children, such as comments, propagate a smaller fraction.
_INHERITED, _INHERITED_FROM_LIST = 0.5, 0.2

# Score multipliers for containers within <article> or <main>, and for the headline's parent.
_MARKED_BONUS, _HEADLINE_BONUS = 4, 2

# Containers whose fraction of non-link text is below this threshold are classified as menus.
_MENU_PROSE_RATIO = 0.3

# Pages count as duplicates of one article when a slot's static text exceeds its weight by this
# factor.
_COPY_RATIO = 4

_GENERIC_CONTAINER_TAGS = ("div", "section")


class Template(NamedTuple):
    """Structure and static text shared by pages with the same layout.

    ``weights`` maps each slot to its typical amount of page-specific prose, and ``support`` to its
    page count. ``texts`` maps static text hashes to their order in the template. ``lists`` holds
    roles that repeat a variable number of times. ``records`` holds roles that repeat together with
    static text, such as a user comment with its reply link.
    """

    weights: Mapping[int, float]
    texts: Mapping[int, int]
    support: Mapping[int, int]
    lists: Set[int] = frozenset()
    records: Set[int] = frozenset()


EMPTY_TEMPLATE = Template({}, {}, {})


def extract_article_blocks(
    page: Page, template: Template = EMPTY_TEMPLATE
) -> list[str]:
    """Return the article's text blocks in document order.

    Containers missing from the template are weighted by their prose length on this page. The
    highest-scoring slot is expanded to its enclosing article element or to include its preceding
    headline. Static text, repeated records, boilerplate and menus are removed.
    """
    return _AlignedPage(page, template).article()


class _AlignedPage:
    """A page aligned with its template. Containers are referenced by index."""

    def __init__(self, page: Page, template: Template):
        self.containers = page.containers
        self.blocks = page.blocks
        self.template = template
        self.own_blocks = [[] for _ in self.containers]
        for block in self.blocks:
            self.own_blocks[block.container].append(block)
        self.prose = [
            sum(block.prose_chars for block in blocks) for blocks in self.own_blocks
        ]
        self.fixed = [self._fixed_texts(index) for index in range(len(self.containers))]
        self.excluded = self._furniture()
        self.headlines = [
            index
            for index, container in enumerate(self.containers)
            if container.tag == "h1"
            and self.own_blocks[index]
            and not self.excluded[index]
            if not self.fixed[index] or self._enclosing(index, "article")
        ]

    def article(self) -> list[str]:
        best_index = self._heaviest()
        region = self._region(best_index)
        static_chars = sum(map(len, self.fixed[best_index]))
        is_duplicate = static_chars > _COPY_RATIO * self._weight(best_index) or any(
            self.fixed[headline] for headline in self.headlines[:1]
        )
        body_candidates = [
            index
            for index in sorted(region - {*self.headlines})
            if not self.excluded[index]
        ]
        body_index = max(body_candidates, key=self._weight, default=best_index)
        drop_mask = list(self.excluded)
        for index in sorted(region):
            container = self.containers[index]
            may_be_insert = not (is_duplicate or index <= body_index <= container.last)
            drop_with_parent = container.tag != "h1" and drop_mask[container.parent]
            drop_mask[index] |= drop_with_parent or (
                may_be_insert and self._is_insert(index, body_index)
            )
        content_indices = {
            index for index in region if not (drop_mask[index] or self._is_menu(index))
        }
        return [
            block.text
            for block in self.blocks
            if block.container in content_indices
            and (is_duplicate or block.text not in self.fixed[block.container])
        ]

    def _weight(self, index: int) -> float:
        return self.template.weights.get(self.containers[index].slot, self.prose[index])

    def _fixed_texts(self, index: int) -> Set[str]:
        """Return a container's static texts, or an empty set if they are not in template order."""
        role = self.containers[index].role
        template_ranks = self.template.texts
        texts = (
            [block.text for block in self.own_blocks[index]] if template_ranks else []
        )
        ranks = {
            text: template_ranks[token]
            for text in texts
            if (token := hash_token(role, text)) in template_ranks
        }
        return (
            ranks.keys()
            if list(ranks.values()) == sorted(ranks.values())
            else frozenset()
        )

    def _furniture(self) -> list[bool]:
        """Return a mask of containers within repeated records or boilerplate such as menus.

        Boilerplate flags on article wrappers are ignored, and a headline in its article's header
        is retained.
        """
        containers = self.containers
        totals = {
            tag: [c.tag == tag for c in containers] for tag in ("h1", "main", "article")
        }
        totals["prose"] = self.prose
        totals = {
            name: [0, *itertools.accumulate(values)] for name, values in totals.items()
        }

        def wraps_article(index: int) -> bool:
            end = containers[index].last + 1
            has_boilerplate_tag = containers[index].tag in BOILERPLATE_TAGS
            subtree_totals = {
                name: prefix_sums[end] - prefix_sums[index]
                for name, prefix_sums in totals.items()
            }
            has_most_prose = (
                not has_boilerplate_tag
                and 2 * subtree_totals["prose"] > totals["prose"][-1]
            )
            return bool(
                subtree_totals["main"]
                or (
                    subtree_totals["h1"]
                    and (has_most_prose or subtree_totals["article"])
                )
            )

        excluded = [False] * len(containers)
        for index, container in enumerate(containers):
            grandparent = containers[container.parent].parent
            if container.tag == "h1" and containers[grandparent].tag in (
                "article",
                "main",
            ):
                excluded[index] = excluded[grandparent]
            else:
                is_flagged = (
                    container.furniture or container.role in self.template.records
                )
                is_boilerplate = is_flagged and not wraps_article(index)
                excluded[index] = is_boilerplate or excluded[container.parent]
        return excluded

    def _heaviest(self) -> int:
        """Return the index of the highest-scoring container.

        If an article or main element encloses the headline, only its subtree is searched.
        """
        containers = self.containers
        headline = self.headlines[0] if self.headlines else 0
        headline_parent = containers[headline].parent
        scores = [
            0 if is_excluded else self._weight(index)
            for index, is_excluded in enumerate(self.excluded)
        ]
        for index in range(len(containers) - 1, 0, -1):
            parent = containers[index].parent
            is_list_item = (
                containers[index].role in self.template.lists
                and parent != headline_parent
            )
            scores[parent] += (
                _INHERITED_FROM_LIST if is_list_item else _INHERITED
            ) * scores[index]
        scores[headline_parent] *= (
            1 if containers[headline_parent].tag in ("", "body") else _HEADLINE_BONUS
        )
        in_main_content = [False] * len(containers)
        for index, container in enumerate(containers):
            in_main_content[index] = in_main_content[
                container.parent
            ] or container.tag in ("article", "main")
            scores[index] *= _MARKED_BONUS if in_main_content[index] else 1
        search_root = self._enclosing(headline, "article", "main")
        return max(self._subtree(search_root), key=scores.__getitem__)

    def _region(self, best_index: int) -> set[int]:
        """Expand the highest-scoring container to the set of containers in its article."""
        if article_index := self._enclosing(best_index, "article"):
            return set(self._subtree(article_index))
        if self.containers[best_index].tag in PARAGRAPH_TAGS | {"h1", "ul", "ol", "dl"}:
            best_index = self.containers[best_index].parent
        container, roots = self.containers[best_index], [best_index]
        if not any(
            headline in self._subtree(best_index) for headline in self.headlines
        ):
            is_unmatched_section = (
                container.tag == "section"
                and container.slot not in self.template.weights
            )
            if is_unmatched_section or container.role in self.template.lists:
                parent_subtree = self._subtree(container.parent)
                roots = [
                    index
                    for index in parent_subtree
                    if self.containers[index].role == container.role
                ]
            roots += [headline for headline in self.headlines if headline < best_index][
                -1:
            ]
        return {index for root in roots for index in self._subtree(root)}

    def _is_insert(self, index: int, body_index: int) -> bool:
        """Check whether a container is a template widget embedded in the article.

        A widget is either bare text found on every page alongside a body of paragraphs, or a list
        of containers under a static title.
        """
        container = self.containers[index]
        template = self.template
        if container.tag not in _GENERIC_CONTAINER_TAGS or not self.own_blocks[index]:
            return False
        if self.fixed[index]:
            descendants = (self.containers[i] for i in self._subtree(index)[1:])
            return any(
                item.tag in _GENERIC_CONTAINER_TAGS and item.role in template.lists
                for item in descendants
            )
        return (
            self._is_bare(index)
            and not self._is_bare(body_index)
            and self._is_fixture(index, body_index)
        )

    def _is_fixture(self, index: int, body_index: int) -> bool:
        """Check whether a container is a constant part of the layout.

        It must occur on as many pages as its lowest common ancestor with the article body.
        """
        support, ancestor = self.template.support, index
        if (page_count := support.get(self.containers[index].slot)) is None:
            return False
        while body_index not in self._subtree(ancestor):
            ancestor = self.containers[ancestor].parent
        return page_count == support.get(self.containers[ancestor].slot)

    def _is_bare(self, index: int) -> bool:
        return all(block.bare for block in self.own_blocks[index])

    def _is_menu(self, index: int) -> bool:
        tag = self.containers[index].tag
        total_chars = sum(len(b.text) for b in self.own_blocks[index])
        may_be_menu = tag not in PARAGRAPH_TAGS and tag not in ("h1", "article")
        return may_be_menu and self.prose[index] < _MENU_PROSE_RATIO * total_chars

    def _subtree(self, index: int) -> range:
        return range(index, self.containers[index].last + 1)

    def _enclosing(self, index: int, *tags: str) -> int:
        """Return the nearest ancestor-or-self with one of ``tags``, or 0 (the root) if none."""
        while index and self.containers[index].tag not in tags:
            index = self.containers[index].parent
        return index
