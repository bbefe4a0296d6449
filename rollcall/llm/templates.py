"""Match a site template against a page: nest its token classes and extract the content of the slots between them.

A *class* (equivalence class) is a set of tokens that occur equally often on every page of the site. It is *ordered* on
a page if its tokens repeat in a fixed order, and classes are *nested* if each repetition of one lies entirely between
two adjacent tokens of another. A *slot* is such a gap, identified by the preceding token. Outside all classes, each
kind of element is a slot.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from rollcall.llm.markup import END, REGION, TEXT, Outline, Page

# The article is the innermost region that contains at least this fraction of the non-link text in the slots.
ARTICLE_FRACTION = 0.75
# Sentinel depth for stats that describe a slot rather than a region.
_SLOT_DEPTH = -1


class TextStats(NamedTuple):
    """Character counts of non-template text, outside and inside links, for a slot or for a region at ``depth``."""

    key: int
    depth: int
    prose: int
    links: int


class Layout(NamedTuple):
    """The article region (None if there is no non-link text) and the link-heavy slots treated as menus."""

    article: int | None
    menus: set[int]

    @classmethod
    def of(cls, stats: Sequence[TextStats]) -> "Layout":
        regions = [stat for stat in stats if stat.depth != _SLOT_DEPTH and stat.prose]
        min_prose = ARTICLE_FRACTION * max(
            (region.prose for region in regions), default=0
        )
        _, article = max(
            ((depth, key) for key, depth, prose, _ in regions if prose >= min_prose),
            default=(0, None),
        )
        return cls(
            article,
            {
                stat.key
                for stat in stats
                if stat.depth == _SLOT_DEPTH and stat.links > 2 * stat.prose
            },
        )


class SiteTemplate:
    """A site's token classes, highest priority first, and the layout inferred from its site-wide slot statistics."""

    def __init__(
        self,
        classes: Sequence[Sequence[int]] | None = None,
        stats: Iterable[dict] | None = None,
    ):
        self.classes = classes or []
        self.layout = Layout.of([TextStats(**stat) for stat in stats or []])
        self._class_of = {
            token: class_id
            for class_id, tokens in enumerate(self.classes)
            for token in tokens
        }

    def nest(self, outline: Outline) -> tuple[dict[int, list[int]], list[int | None]]:
        """Return the token order of each class valid on the page, and each token's slot (None for template tokens).

        When two classes interleave, the lower-priority one is dropped.
        """
        occurrences_by_class = defaultdict(list)
        for key in filter(self._class_of.__contains__, outline.keys):
            occurrences_by_class[self._class_of[key]].append(key)
        orders = {}
        for class_id, occurrences in occurrences_by_class.items():
            order = list(dict.fromkeys(occurrences))
            if len(order) == len(self.classes[class_id]) and occurrences == order * (
                len(occurrences) // len(order)
            ):
                orders[class_id] = order
        while True:
            slots, interleaved_class = _assign_slots(outline, orders)
            if interleaved_class is None:
                return orders, slots
            del orders[interleaved_class]

    def tallies(self, outline: Outline) -> list[TextStats]:
        """Return a page's text statistics for the slots and regions of this template."""
        return [
            stat
            for stat in _tally(outline, self.nest(outline)[1])
            if stat.key in self._class_of
        ]

    def main_text(self, page: Page) -> str:
        """Extract the text blocks in the article's slots, one per line, adding the preceding headline if it has none.

        If the site layout does not apply to the page, the layout is inferred from the page's own slots.
        """
        (keys, kinds, *_), (_, slots) = page.outline, self.nest(page.outline)
        article, menus = (
            self.layout
            if self.layout.article in keys
            else Layout.of(_tally(page.outline, slots))
        )
        blocks, headline, in_article = [], [], False
        for index, (key, kind, slot) in enumerate(zip(keys, kinds, slots)):
            if kind != TEXT:
                in_article = key == article or (in_article and ~key != article)
            elif slot is not None and index in page.texts:
                if in_article and (slot not in menus or index in page.headlines):
                    blocks.append(index)
                elif index in page.headlines and slot not in menus and not blocks:
                    headline = [index]
        if blocks and page.headlines.isdisjoint(blocks):
            blocks = headline + blocks
        return "\n".join(page.texts[index] for index in blocks)


def _assign_slots(
    outline: Outline, orders: dict[int, list[int]]
) -> tuple[list[int | None], int | None]:
    """Assign each token to a slot. If two classes interleave, stop early and also return the lower-priority class."""
    class_by_token = {
        token: class_id for class_id, order in orders.items() for token in order
    }
    slot_stack, element_stack, slots = [], [0], []
    for key, kind in zip(outline.keys, outline.kinds):
        if kind == END:
            element_stack.pop()
        elif kind != TEXT:
            element_stack.append(key)
        if (class_id := class_by_token.get(key)) is None:
            slots.append((slot_stack or element_stack)[-1])
            continue
        if (
            key != orders[class_id][0]
            and (innermost_class := class_by_token[slot_stack.pop()]) != class_id
        ):
            return slots, max(class_id, innermost_class)
        if key != orders[class_id][-1]:
            slot_stack.append(key)
        slots.append(None)
    return slots, None


def _tally(outline: Outline, slots: Sequence[int | None]) -> list[TextStats]:
    prose_counts = defaultdict(int)
    link_counts = defaultdict(int)
    element_stack, cumulative_prose = [], 0
    for key, kind, prose_chars, link_chars, slot in zip(*outline, slots):
        if kind == END:
            start_key, start_kind, prose_at_start = element_stack.pop()
            if start_kind == REGION:
                prose_counts[start_key, len(element_stack)] += (
                    cumulative_prose - prose_at_start
                )
        elif kind != TEXT:
            element_stack.append((key, kind, cumulative_prose))
        elif slot is not None:
            cumulative_prose += prose_chars
            prose_counts[slot, _SLOT_DEPTH] += prose_chars
            link_counts[slot, _SLOT_DEPTH] += link_chars
    return [
        TextStats(*location, count, link_counts[location])
        for location, count in prose_counts.items()
    ]
