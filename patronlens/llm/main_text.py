"""Extract the main text of web pages from the article slots of each host's template."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronlens.llm.batches import Columns, map_batches, slice_by_bytes
from patronlens.llm.columns import null_to_empty
from patronlens.llm.markup import (
    CONTAINER_TAGS,
    KIND_BITS,
    PROSE_TAGS,
    TEXT,
    TextBlock,
    Element,
    Page,
)
from patronlens.llm.templates import (
    infer_templates,
    extract_host,
    read_host_rows,
    with_host_rows,
)

# Minimum share of its parent's slot text an element needs for the article search to descend into it.
# The template threshold is lower because per-host means are more reliable than single-page lengths.
TEMPLATE_SHARE, PAGE_SHARE = 0.55, 0.75
# Lower threshold for <article> and <main> elements, and for elements that contain the headline and
# paragraphs.
DECLARED_SHARE = 0.2
# Weight of text in repeated records, such as comments and teasers, when locating the article.
RECORD_WEIGHT = 0.1
# An element counts as repeated if its mean count on the pages that contain it exceeds this value.
REPEAT_THRESHOLD = 1.2
MAX_FIXED_PARAGRAPHS = 2
ARTICLE_PARAGRAPHS = 3


class Template(NamedTuple):
    """A host's page template, indexed by token.

    Attributes:
        fixed: Text tokens that are part of the template.
        slot_chars: Mean length of the slot text within each element.
        repeated: Elements that repeat on a page.
        records: Repeated elements whose class has several elements, such as an author and a message.
    """

    fixed: set[int]
    slot_chars: dict[int, float]
    repeated: set[int]
    records: set[int]

    @classmethod
    def of(cls, rows: list[dict]) -> "Template":
        """Build a template from one host's rows of the ``infer_templates`` output."""
        tag_rows = [row for row in rows if row["token"] & KIND_BITS != TEXT]
        class_by_token = {
            row["token"]: row["class_id"]
            for row in tag_rows
            if row["per_page"] > REPEAT_THRESHOLD
        }
        class_sizes = Counter(class_by_token.values())
        return cls(
            {row["token"] for row in rows if row["token"] & KIND_BITS == TEXT},
            {row["token"]: row["slot_chars"] for row in tag_rows},
            set(class_by_token),
            {
                token
                for token, class_id in class_by_token.items()
                if class_sizes[class_id] > 1
            },
        )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each page's ``key``, ``url`` and main ``text``, inferring templates if none are given.

    The template identifies the fixed text and the element that contains the article. Slots in that
    element are dropped if their tags or class names mark them as menus, adverts, forms or comments.
    Entities are decoded, whitespace is collapsed, and blocks are joined with a single space.

    Pages without a host or template fall back to their own text lengths. Null or empty HTML yields
    empty text. Duplicate pages are all returned, but count only once towards a template.
    """
    templates = (
        infer_templates(pages, url=url, html=html) if templates is None else templates
    )
    input_df = pages.select(
        col(key).alias("key"),
        col(url).alias("url"),
        extract_host(url).alias("host"),
        null_to_empty(html).alias("html"),
    )
    schema = f"key {dict(input_df.dtypes)['key']}, url string, text string"
    texts = map_batches(
        with_host_rows(input_df, templates.drop("parent_class")),
        _extract_batches,
        schema,
    )
    return texts.toDF(key, url, "text")


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        templates = read_host_rows(batch, Template.of)
        for chunk in (batch[row_slice] for row_slice in slice_by_bytes(batch["html"])):
            pages = map(Page, chunk["html"].to_pylist())
            texts = [
                _extract_page_text(page, template)
                for page, (_, template) in zip(pages, templates)
            ]
            yield {"key": chunk["key"], "url": chunk["url"], "text": texts}


def _extract_page_text(page: Page, template: Template) -> str:
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    slots = [block for block in blocks if block.token not in template.fixed]
    if not slots and template.fixed and not any(template.slot_chars.values()):
        # The host's pages are all duplicates of one article, so the template is uninformative.
        return _extract_page_text(page, Template.of([]))

    article_elements = page.within(_PageLayout(page, slots, template).article())
    blocks = [
        block
        for block in blocks
        if block.element in article_elements and not _is_menu_item(block)
    ]
    slots = [block for block in blocks if block.token not in template.fixed]

    # If most text in variable elements is classified as fixed, the pages are near-duplicates.
    ambiguous_texts = [
        block.text
        for block in blocks
        if block.token in template.fixed and template.slot_chars.get(block.element.role)
    ]
    slot_chars = sum(len(block.text) for block in slots)
    is_near_duplicate = (
        len(ambiguous_texts) > MAX_FIXED_PARAGRAPHS
        and sum(map(len, ambiguous_texts)) > slot_chars
    )
    return " ".join(block.text for block in (blocks if is_near_duplicate else slots))


class _PageLayout:
    """Locates the article from the distribution of slot text across a page's elements."""

    def __init__(self, page: Page, slots: list[TextBlock], template: Template) -> None:
        self._page, self._template = page, template
        self._chars = page.sums((block.element, len(block.text)) for block in slots)
        self._plain = page.sums((block.element, block.plain_chars) for block in slots)
        self._headlines = page.sums(
            (b.element, 1) for b in slots if b.element.tag == "h1"
        )
        # A single paragraph is enough if the template shows that it usually repeats.
        self._paragraphs = page.sums(
            (
                block.element,
                ARTICLE_PARAGRAPHS if block.element.role in template.repeated else 1,
            )
            for block in slots
            if block.element.tag == "p"
        )
        # Repeated elements with their own subheading are article sections, not records.
        sections = {element.parent for element in page.elements if element.tag == "h2"}
        record_elements = page.within(
            element
            for element in page.elements
            if element.role in template.records
            and element.tag == "div"
            and element not in sections
        )
        self._listed = page.sums(
            (b.element, b.plain_chars) for b in slots if b.element in record_elements
        )
        self._children = defaultdict(list)
        for element in filter(self._chars.get, page.elements):
            self._children[element.parent].append(element)

    def article(self) -> list[Element]:
        """Descend to the container with most of the slot text, collecting sibling prose and titles."""
        region, extra_elements = self._declared(), []
        while region.tag != "article" and (main_child := self._bulk_of(region)):
            siblings = [
                child for child in self._children[region] if child is not main_child
            ]
            extra_elements += [
                sibling
                for sibling in siblings
                if sibling.tag in PROSE_TAGS or self._is_title(sibling, main_child)
            ]
            region = main_child
        *body, last = self._children[region] or [region]
        ends_in_records = (
            0 < self._listed[last] == self._plain[last] and not region.in_article
        )
        has_body = sum(self._paragraphs[child] for child in body) >= ARTICLE_PARAGRAPHS
        if ends_in_records and has_body and not self._loose(region):
            return [*extra_elements, *body]
        return [*extra_elements, region]

    def _declared(self) -> Element:
        region = self._page.elements[0]
        for tag in ("main", "article"):
            candidates = [
                element
                for element in self._page.elements
                if element.tag == tag and not element.is_furniture
            ]
            best = max(
                candidates,
                key=lambda element: (self._weight(element), self._plain[element]),
                default=None,
            )
            min_weight = DECLARED_SHARE * self._weight(region)
            if best and max(self._weight(best), self._plain[best]) >= min_weight:
                region = best
        return region

    def _bulk_of(self, region: Element) -> Element | None:
        """Return the child container of ``region`` that holds the article body, if any."""
        children = self._children[region]
        role_counts = Counter(child.role for child in children)
        total_weight = self._loose(region) + sum(map(self._weight, children))
        for child in sorted(children, key=self._has_story, reverse=True):
            default_share = (
                TEMPLATE_SHARE
                if child.role in self._template.slot_chars
                else PAGE_SHARE
            )
            min_weight = total_weight * (
                DECLARED_SHARE if self._has_story(child) else default_share
            )
            if (
                child.tag in CONTAINER_TAGS
                and role_counts[child.role] == 1
                and self._weight(child) >= min_weight
            ):
                return child
        return None

    def _weight(self, element: Element) -> float:
        """Return the element's mean slot text length, discounted by its record share on this page."""
        plain_chars = self._plain[element]
        record_share = self._listed[element] / plain_chars if plain_chars else 0
        mean_chars = self._template.slot_chars.get(element.role, plain_chars)
        return mean_chars * (1 - record_share * (1 - RECORD_WEIGHT))

    def _loose(self, element: Element) -> float:
        return self._plain[element] - sum(
            self._plain[child] for child in self._children[element]
        )

    def _has_story(self, element: Element) -> bool:
        return (
            self._headlines[element] > 0
            and self._paragraphs[element] >= ARTICLE_PARAGRAPHS
        )

    def _is_title(self, element: Element, body: Element) -> bool:
        return self._headlines[element] > self._headlines[body] == 0


def _is_menu_item(block: TextBlock) -> bool:
    is_prose = block.element.in_article or block.element.tag in PROSE_TAGS
    return not is_prose and 3 * block.plain_chars < len(block.text)
