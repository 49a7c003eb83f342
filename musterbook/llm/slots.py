"""Select the slot of a host's template that contains the article.

The template identifies constant text, the amount of variable text per slot across the host, and
the classes that repeat inside others. Tags and names only break ties between similarly sized slots.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

from musterbook.llm.markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    BoilerplateHint,
    Page,
    TextBlock,
)

# Token kinds: text, end tag, non-container start tag, and named or unnamed container start tag.
TEXT, END_TAG, FLOW, NAMED, UNNAMED = range(5)

# Repeating records, such as comments and teasers, are weighted lower than body text.
_RECORD_WEIGHT = 0.25
# A record is an element with at least two fields.
_RECORD_ELEMENTS = 3
# A slot ties with the largest slot if it has at least this fraction of its text.
_TIE_SHARE = 1 / 8
_MIN_UNLINKED_SHARE = 0.2
_MAX_BYLINE_CHARS = 60
# Tags that label the content after them, even if their text is constant. Highest rank first.
_LABELS = ("h2", "h3", "h4", "h5", "h6", "caption", "dt", "th")


class TemplateToken(NamedTuple):
    """A token in a host's template. ``chars`` is its mean unlinked text length per host page.

    For the first token of a class, ``after`` is the preceding token of the enclosing class.
    """

    token: int
    class_id: int
    parent: int
    kind: int
    depth: int
    chars: float
    fewest: int
    most: int
    after: int | None = None


Template = Mapping[int, TemplateToken]


def get_element_kind(element: Element) -> int:
    """Return the token kind of an element's start tag."""
    if element.parent and element.tag not in CONTAINER_TAGS:
        return FLOW
    return UNNAMED if element.tag in ("div", "td") and not element.named else NAMED


def extract_content_blocks(page: Page) -> tuple[list[TextBlock], list[Element]]:
    """Return blocks and elements, excluding hidden content, link lists and tags such as ``nav``."""
    unlinked_chars = _subtree_totals(
        page, ((block.owner, block.unlinked_chars) for block in page.blocks)
    )
    total_chars = _subtree_totals(
        page, ((block.owner, len(block.text)) for block in page.blocks)
    )
    landmark_counts = _subtree_totals(
        page, ((e, e.tag in ("h1", "main")) for e in page.elements)
    )
    root, *descendants = page.elements
    content = {root: None}
    for e in descendants:
        is_link_list = (
            e.tag in ("div", "ol", "ul")
            and unlinked_chars[e] < _MIN_UNLINKED_SHARE * total_chars[e]
        )
        if (
            e.parent in content
            and not e.is_chrome
            and (landmark_counts[e] or not is_link_list)
        ):
            content[e] = None
    return [block for block in page.blocks if block.owner in content], list(content)


def extract_article_text(page: Page, template: Template) -> str:
    """Return the article slot's text, one line per block, with template text removed."""
    blocks, elements = extract_content_blocks(page)
    variable_blocks = [
        block for block in blocks if not _is_template_text(block, template)
    ]
    roles = _with_fallback_tokens(template, variable_blocks, elements)
    boilerplate = _find_boilerplate_elements(page, blocks, elements, roles)
    excluded = _with_descendants(boilerplate, elements)
    slot_sizes = _compute_slot_text_sizes(roles)
    if template and all(
        slot_sizes.get(e.role, 0) < 1 for e in elements if e not in excluded
    ):
        # No slot has variable text, so the host's pages are duplicates of one article.
        return extract_article_text(page, {})

    min_size = _TIE_SHARE * max(slot_sizes.values()) if template else 0
    slots = [element for element in elements if element.role in slot_sizes]
    tied_slots = [slot for slot in slots if slot_sizes[slot.role] >= min_size] or slots
    candidates = [slot for slot in tied_slots if slot not in excluded] or tied_slots
    records = _with_descendants(
        _find_comment_records(page, variable_blocks, elements, template), elements
    )
    slot = _select_article_slot(
        page, variable_blocks, elements, candidates, slot_sizes, records
    )

    slot_elements = {slot}
    for element in elements:
        is_content = element not in boilerplate or (
            slot.parent and element.tag in ("header", "td")
        )
        if element.parent in slot_elements and is_content:
            slot_elements.add(element)
    article_blocks = [
        block
        for block in variable_blocks
        if block.owner in slot_elements and not _is_byline(block, slot)
    ]
    if any(_is_body_text(block, records) for block in article_blocks):
        while article_blocks[-1].owner in records:
            article_blocks.pop()
    lines = [
        *_with_labels(
            [block for block in blocks if block.owner in slot_elements],
            set(article_blocks),
        )
    ][::-1]

    if article_blocks and not any(block.owner.tag == "h1" for block in article_blocks):
        preceding = variable_blocks[: variable_blocks.index(article_blocks[0])]
        headlines = [
            b for b in preceding if b.owner.tag == "h1" and b.owner not in excluded
        ]
        lines[:0] = [block for block in headlines if block.unlinked_chars][-1:]
    return "\n".join(block.text for block in lines)


def _is_template_text(block: TextBlock, template: Template) -> bool:
    """Return whether the block is in the same equivalence class as an enclosing element."""
    token = template.get(block.token)
    ancestor_roles = (
        template.get(element.role) for element in _iter_ancestors(block.owner)
    )
    return bool(token) and any(
        role and role.class_id == token.class_id for role in ancestor_roles
    )


def _with_fallback_tokens(
    template: Template, blocks: list[TextBlock], elements: list[Element]
) -> Template:
    """Add roles missing from the template, using this page's statistics in place of the host's."""
    counts = Counter(element.role for element in elements)
    chars = Counter()
    for block in blocks:
        chars[block.owner.role] += block.unlinked_chars
    roles = dict(template)
    for e in elements:
        if e.role not in roles:
            structure = (e.parent.role if e.parent else 0, get_element_kind(e), e.depth)
            roles[e.role] = TemplateToken(
                e.role, 0, *structure, chars[e.role], 0, counts[e.role]
            )
    return roles


def _is_repeating_role(role: TemplateToken, roles: Template) -> bool:
    """Return whether a role occurs more often than its enclosing class (or parent, if none)."""
    enclosing = roles.get(role.after) or roles.get(role.parent, role)
    return role.most > enclosing.most


def _find_boilerplate_elements(
    page: Page, blocks: list[TextBlock], elements: list[Element], roles: Template
) -> set[Element]:
    """Return the elements whose names suggest boilerplate and that do not wrap the article.

    A match on one word of a name counts only if the element also repeats or is mostly link text.
    """
    unlinked_chars = _subtree_totals(
        page, ((block.owner, block.unlinked_chars) for block in blocks)
    )
    total_chars = _subtree_totals(
        page, ((block.owner, len(block.text)) for block in blocks)
    )
    h1_counts = _subtree_totals(
        page, ((b.owner, 1) for b in blocks if b.owner.tag == "h1")
    )
    is_main = (
        e.tag == "main" or e.tag == "article" and h1_counts[e] > 0 for e in elements
    )
    main_counts = _subtree_totals(page, zip(elements, is_main, strict=True))
    unhinted_roles = {e.role for e in elements if not e.hint}
    boilerplate = set()
    for e in elements:
        if main_counts[e] or (
            (h1_counts[e] or e.tag == "form")
            and 2 * unlinked_chars[e] > unlinked_chars[elements[0]]
        ):
            continue
        in_series = e.role not in unhinted_roles and _is_repeating_role(
            roles[e.role], roles
        )
        if (
            e.hint == BoilerplateHint.NAME
            or (
                e.hint == BoilerplateHint.WORD
                and (in_series or 2 * unlinked_chars[e] < total_chars[e])
            )
            or (
                e.tag == "header"
                and not any(
                    ancestor.tag in ("article", "main")
                    for ancestor in _iter_ancestors(e)
                )
            )
        ):
            boilerplate.add(e)
    return boilerplate


def _select_article_slot(
    page: Page,
    blocks: list[TextBlock],
    elements: list[Element],
    candidates: list[Element],
    slot_sizes: Mapping[int, float],
    records: set[Element],
) -> Element:
    """Return the most article-like candidate slot, expanded to cover the whole article."""
    unlinked_chars = _subtree_totals(
        page, ((block.owner, block.unlinked_chars) for block in blocks)
    )
    article_roots = {}
    for element in elements:
        if (
            element.parent in article_roots
            or element.tag == "article"
            and element.role in slot_sizes
        ):
            article_roots[element] = article_roots.get(element.parent, element)
    articles_with_h1 = {
        article_roots.get(block.owner) for block in blocks if block.owner.tag == "h1"
    } - {None}
    in_main = _with_descendants({e for e in elements if e.tag == "main"}, elements)
    body_counts = _subtree_totals(
        page, ((b.owner, _is_body_text(b, records)) for b in blocks)
    )

    def score_slot(e: Element) -> tuple:
        return (
            article_roots.get(e) in articles_with_h1,
            e in in_main,
            body_counts[e] > 0,
            slot_sizes[e.role],
            unlinked_chars[e],
        )

    slot = max(candidates, key=score_slot)
    while slot.tag == "section" and slot.parent.parent:
        slot = slot.parent
    return article_roots.get(slot, slot)


def _compute_slot_text_sizes(roles: Template) -> dict[int, float]:
    """Return the weighted text size of each slot, including its paragraphs and records."""
    nested_sizes, slot_sizes = Counter(), {}
    for role in sorted(roles.values(), key=lambda role: -role.depth):
        size = max(nested_sizes[role.token] + role.chars, 0)
        # Unnamed containers with the same count on every page differ only by position.
        is_positional = role.kind == UNNAMED and role.fewest == role.most
        if role.kind == TEXT:
            nested_sizes[role.parent] -= role.chars
        elif role.kind != FLOW and (role.most == 1 or is_positional):
            slot_sizes[role.token] = size
        elif role.kind != FLOW and _is_repeating_role(role, roles):
            # Treat text directly inside an unnamed container as a paragraph.
            paragraph_size = min(role.chars, size) if role.kind == UNNAMED else 0
            weight = min(_RECORD_WEIGHT, 2 / role.most)
            nested_sizes[role.parent] += paragraph_size + weight * (
                size - paragraph_size
            )
        else:
            nested_sizes[role.parent] += size
    return slot_sizes


def _find_comment_records(
    page: Page, blocks: list[TextBlock], elements: list[Element], template: Template
) -> set[Element]:
    """Return the elements that are structured like user comments.

    Their class has several fields and no heading, and repeats in a container of another class.
    """
    field_counts = Counter(
        role.class_id for role in template.values() if role.kind >= FLOW
    )
    heading_counts = _subtree_totals(
        page, ((b.owner, b.owner.tag in HEADING_TAGS) for b in blocks)
    )
    roles_with_heading = {
        element.role for element in elements if heading_counts[element]
    }
    paragraph_parents = {
        block.owner.parent for block in blocks if block.owner.tag == "p"
    }
    return {
        e
        for e in elements
        if e.tag in ("article", "div")
        and e.role not in roles_with_heading
        and e.parent not in paragraph_parents
        if (role := template.get(e.role)) and role.after is not None
        if field_counts[role.class_id] >= _RECORD_ELEMENTS
        and _is_repeating_role(role, template)
    }


def _is_body_text(block: TextBlock, records: set[Element]) -> bool:
    return block.owner not in records and block.owner.tag not in HEADING_TAGS


def _with_labels(
    blocks: list[TextBlock], article_blocks: set[TextBlock]
) -> Iterator[TextBlock]:
    """Yield ``article_blocks`` and the constant labels that introduce them, in reverse order."""
    next_level = 0
    for block in reversed(blocks):
        level = (
            _LABELS.index(block.owner.tag)
            if block.owner.tag in _LABELS
            else len(_LABELS)
        )
        if block in article_blocks or level < next_level:
            yield block
            next_level = level if block.owner.tag in HEADING_TAGS else len(_LABELS)


def _is_byline(block: TextBlock, slot: Element) -> bool:
    is_short = (
        block.owner.tag not in ("p", *HEADING_TAGS)
        and len(block.text) <= _MAX_BYLINE_CHARS
    )
    return is_short and any(
        element.tag == "header" for element in _iter_ancestors(block.owner, slot)
    )


def _iter_ancestors(
    element: Element | None, stop_at: Element | None = None
) -> Iterator[Element]:
    while element is not stop_at:
        yield element
        element = element.parent


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    result = set(roots)
    for element in elements:
        if element.parent in result:
            result.add(element)
    return result


def _subtree_totals(
    page: Page, amounts: Iterable[tuple[Element, int]]
) -> dict[Element, int]:
    totals = dict.fromkeys(page.elements, 0)
    for element, amount in amounts:
        totals[element] += amount
    for element in page.elements[:0:-1]:
        totals[element.parent] += totals[element]
    return totals
