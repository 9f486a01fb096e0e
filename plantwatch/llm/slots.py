"""Match a page against its site's template: extract its tokens and find its main content slot."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Set
from typing import NamedTuple

from plantwatch.llm.markup import HEADINGS, Page, TextRun, hash_token

# Descend into a nested slot unless the parent's own text is at least this fraction of the child's.
_OWN_TEXT_RATIO = 0.25
# Minimum share of a slot's prose for a single list item to count as the whole article.
_SINGLE_ITEM_RATIO = 0.85
_LANDMARK_BONUS = 3
_LINK_LIST_PROSE_RATIO = 0.2
# Boilerplate flags that leave less than this share of a host's prose have misclassified articles.
_UNMARKED_PROSE_RATIO = 0.05


class Template(NamedTuple):
    """The structure shared by a host's pages. The default represents a host without a template.

    `fixed` holds the tokens of the template's static text, and `slots` maps each template location
    to its average number of prose characters. `steady` holds the element kinds that occur equally
    often on every page, and are therefore layout columns rather than list items.
    """

    fixed: Set[int] = frozenset()
    slots: Mapping[int, float] = {}
    steady: Set[int] = frozenset()


class Occurrence(NamedTuple):
    """A token on one page, with its parent token (`within`), occurrence count and prose length."""

    token: int
    within: int
    is_text: bool
    times: int
    prose: int


def iter_occurrences(page: Page) -> Iterator[Occurrence]:
    """Iterate over a page's tokens: one per element kind, location, and text at a location."""
    counts, prose = Counter(), Counter()
    for element in page.elements:
        container_place = page.elements[page.elements[element.parent].container].place
        counts[element.kind, container_place, False] += 1
        if element.place != element.kind:
            counts[element.place, element.kind, False] += 1
    for run in page.runs:
        place = page.elements[run.element].place
        counts[text_token := hash_token(place, run.text), place, True] += 1
        prose.update({text_token: run.prose, place: run.prose})
    return (Occurrence(*key, count, prose[key[0]]) for key, count in counts.items())


def main_text(page: Page, template: Template = Template()) -> str:
    """Extract the page's article text, one text run per line.

    The article consists of the runs in the main slot. If the headline is outside that slot, it is
    prepended, and slots that share a container with both are included too.
    """
    elements = page.elements
    flags = _get_boilerplate_flags(page, template)
    boilerplate = _boilerplate_mask(page, flags)
    dynamic_runs = [
        run
        for run in page.runs
        if hash_token(elements[run.element].place, run.text) not in template.fixed
    ]
    content_runs = [
        run
        for run in dynamic_runs
        if not boilerplate[run.element] and not _is_link_list(run, page)
    ]
    slot = _find_main_slot(page, content_runs, boilerplate, template)
    included = _subtree_mask(page, slot)
    headlines = [run for run in content_runs if elements[run.element].tag == "h1"]
    headline = []
    if not any(included[run.element] for run in headlines):
        headline = [run for run in headlines if run.element < slot][-1:]
    if headline:
        included = _include_siblings(page, slot, headline[0].element, template)

    for index, element in enumerate(elements):
        # An element that fills a slot but is not part of the template is article content.
        in_slot = elements[elements[element.parent].container].place in template.slots
        if included[index] and in_slot and element.kind not in template.slots:
            flags[index] = element.hidden
    boilerplate = _boilerplate_mask(page, flags)
    article = headline + [
        r for r in dynamic_runs if included[r.element] and not boilerplate[r.element]
    ]
    return "\n".join(run.text for run in _drop_menus(page, slot, article))


def _subtree_mask(page: Page, root: int) -> list[bool]:
    mask = [False] * len(page.elements)
    for index in range(root, len(mask)):
        mask[index] = index == root or mask[page.elements[index].parent]
    return mask


def _include_siblings(
    page: Page, slot: int, headline: int, template: Template
) -> list[bool]:
    """Return a mask of the slot plus the elements after the headline in their shared container.

    Repeated containers next to the slot are teasers or comments, and are excluded. If the shared
    container is the whole page, a template is required to separate the article from the rest.
    """
    elements = page.elements
    included = _subtree_mask(page, slot)
    container = elements[elements[slot].parent].container
    in_container = _subtree_mask(page, container)
    is_full_article = elements[slot].tag in ("article", "main")
    if (
        is_full_article
        or not in_container[headline]
        or not (container or template.slots)
    ):
        return included
    kind_counts = Counter(element.kind for element in elements)
    in_list = [False] * len(elements)
    for index in range(headline + 1, len(elements)):
        element = elements[index]
        can_be_item = element.container == index and element.tag not in (
            "section",
            "tr",
            "td",
        )
        is_item = (
            can_be_item
            and kind_counts[element.kind] > 1
            and element.kind != elements[slot].kind
        )
        in_list[index] = is_item or in_list[element.parent]
        included[index] |= in_container[index] and not in_list[index]
    return included


def _drop_menus(page: Page, slot: int, runs: list[TextRun]) -> list[TextRun]:
    """Drop leading link lists, and trailing ones if the slot is the root, except in an `article`."""
    text_indices = [
        index
        for index, run in enumerate(runs)
        if page.elements[run.element].in_article or not _is_link_list(run, page)
    ]
    return (
        runs[text_indices[0] : None if slot else text_indices[-1] + 1]
        if text_indices
        else []
    )


def _get_boilerplate_flags(page: Page, template: Template) -> list[bool]:
    """Return per-element boilerplate flags, clearing those on the host's article containers.

    The template reveals false positives: if the flags leave almost none of the prose in its slots,
    and none in an `article`, the visible elements that hold most of the prose are unflagged.
    """
    flags = [element.marked_as_furniture for element in page.elements]
    avg_prose, seen_places = [0.0] * len(flags), set()
    for index, element in enumerate(page.elements):
        if element.tag not in HEADINGS and element.place not in seen_places:
            seen_places.add(element.place)
            avg_prose[index] = template.slots.get(element.place, 0.0)
    unflagged = [
        index
        for index, masked in enumerate(_boilerplate_mask(page, flags))
        if avg_prose[index] and not masked
    ]
    subtree_prose = _subtree_sums(page, avg_prose)
    has_article = any(page.elements[index].in_article for index in unflagged)
    if (
        has_article
        or sum(avg_prose[index] for index in unflagged)
        >= _UNMARKED_PROSE_RATIO * subtree_prose[0]
    ):
        return flags
    return [
        element.hidden or element.marked_as_furniture and 2 * prose <= subtree_prose[0]
        for element, prose in zip(page.elements, subtree_prose, strict=True)
    ]


def _boilerplate_mask(page: Page, flags: list[bool]) -> list[bool]:
    """Return a mask of the elements flagged as boilerplate and their descendants.

    The flag is ignored on a wrapper around the headline and most of the page, such as a page-wide
    form. Headings in an article's header do not inherit its flag, as they may be the headline.
    """
    prose = [0] * len(page.elements)
    for run in page.runs:
        prose[run.element] += run.prose
    prose = _subtree_sums(page, prose)
    landmarks = _subtree_sums(
        page, [element.tag in ("h1", "main") for element in page.elements]
    )
    boilerplate = [False] * len(prose)
    in_header = [False] * len(prose)
    for index, element in enumerate(page.elements):
        flagged = flags[index]
        is_wrapper = (
            landmarks[index] and 2 * prose[index] > prose[0] and element.tag != "header"
        )
        flagged_in_article = (
            flagged and element.in_article and not boilerplate[element.parent]
        )
        in_header[index] = (
            in_header[element.parent] or flagged_in_article and element.tag == "header"
        )
        boilerplate[index] = boilerplate[element.parent] or flagged and not is_wrapper
        if in_header[index] and element.tag in HEADINGS:
            boilerplate[index] = flagged
    return boilerplate


def _is_link_list(run: TextRun, page: Page) -> bool:
    mostly_links = run.prose < _LINK_LIST_PROSE_RATIO * len(run.text)
    return mostly_links and page.elements[run.element].tag not in {"p", *HEADINGS}


def _subtree_sums(page: Page, values: list[float]) -> list[float]:
    sums = list(values)
    for index in range(len(sums) - 1, 0, -1):
        sums[page.elements[index].parent] += sums[index]
    return sums


def _find_main_slot(
    page: Page, content_runs: list[TextRun], boilerplate: list[bool], template: Template
) -> int:
    """Find the article's slot by descending from the root into the container with the most prose.

    The prose score weights this page and the host's average equally, so a short article still
    outranks a long sidebar, and an empty article stays empty.
    """
    elements = page.elements
    prose_by_place = Counter()
    for run in content_runs:
        prose_by_place[elements[run.element].place] += run.prose
    own_prose = [0.0] * len(elements)
    is_landmark = [0] * len(elements)
    children = defaultdict(list)
    kind_counts = Counter(element.kind for element in elements)
    seen_places = set()
    for index, element in enumerate(elements):
        if boilerplate[index] or element.place in seen_places:
            continue
        seen_places.add(element.place)
        prose = prose_by_place[element.place]
        is_landmark[index] = (
            element.tag in ("article", "main") or element.tag == "h1" and prose > 0
        )
        if element.tag not in HEADINGS:
            own_prose[element.container] += (
                prose + template.slots.get(element.place, prose)
            ) / 2
        if index and element.container == index:
            children[elements[element.parent].container].append(index)
    subtree_prose = _subtree_sums(page, own_prose)
    landmarks = _subtree_sums(page, is_landmark)

    slot = 0
    while children[slot] and elements[slot].tag != "article":
        best = max(
            children[slot],
            key=lambda i: subtree_prose[i] * (_LANDMARK_BONUS if landmarks[i] else 1),
        )
        kind = elements[best].kind
        tag = elements[best].tag
        is_column = landmarks[best] or (kind in template.steady and tag != "tr")
        is_item = kind_counts[kind] > 1 and (tag == "section" or not is_column)
        is_partial_article = (
            is_item and subtree_prose[best] < _SINGLE_ITEM_RATIO * subtree_prose[slot]
        )
        has_own_text = own_prose[slot] >= _OWN_TEXT_RATIO * subtree_prose[best]
        if tag not in ("article", "main") and (has_own_text or is_partial_article):
            break
        slot = best
    return slot
