"""Extract the main text of web pages by inferring each host's template.

A token is an element or text node, identified by its position in the page. Its occurrence vector
holds its count on each of the host's pages. Tokens with the same vector come from the same part of
the template and form an equivalence class. A class is valid if it occurs on enough pages, contains
an element, and is nested within valid classes. The nested valid classes make up the template. The
remaining regions are its slots, and the slot with the most prose contains the article.

Vectors are stored as sums of hashes, so tasks can partially aggregate before the shuffle and no
task has to hold all pages of a host.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.markup import parse_page
from plantwatch.llm.slots import Occurrence, Template, main_text, iter_occurrences
from plantwatch.llm.texts import iter_chunks, sanitize_text
from plantwatch.operators.keyed import join_skewed, broadcast_if_small
from plantwatch.storage.scratch import materialize_with_metrics

# Fixed text above this fraction of a slot's prose is a duplicated article, not boilerplate.
_SLOT_FIXED_TEXT_RATIO = 0.3
_OCCURRENCES_PER_BATCH = 20_000
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
_OCCURRENCES_SCHEMA = "host string, page long, token long, within long, is_text boolean, times long, prose long"
_TEMPLATE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "fixed": pa.list_(pa.int64()),
        "slots": pa.list_(pa.int64()),
        "slot_prose": pa.list_(pa.float64()),
        "steady": pa.list_(pa.int64()),
    }
)


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_support: float = 0.2
) -> DataFrame:
    """Infer one template per `url` host from its frequent tokens.

    A token must occur on at least `min_pages` pages and a `min_support` fraction of the host's
    pages. This caps a template at `1 / min_support` times the token count of an average page.
    Pages with no host or a null `html` are ignored.
    """
    if min_pages < 2 or not 0 < min_support <= 1:
        raise ValueError(
            "a template needs at least 2 pages, and a share above 0 and at most 1"
        )
    host_pages = (
        pages.select(_extract_host(), "html")
        .dropna()
        .select("host", sanitize_text("html"))
    )
    vectors = host_pages.mapInArrow(
        _build_occurrence_batches, _OCCURRENCES_SCHEMA
    ).groupBy("host", "token")
    vectors = vectors.agg(
        F.count("*").alias("pages"),
        F.sum(F.xxhash64("page", "times").cast("decimal(38)")).alias("vector"),
        (F.min("times") == F.max("times")).alias("steady"),
        F.sum("prose").alias("prose"),
        F.max("within").alias("within"),
        F.max("is_text").alias("is_text"),
    )
    page_counts = host_pages.groupBy("host").agg(F.count("*").alias("of_host"))
    frequent_tokens = join_skewed(
        vectors.filter(F.col("pages") >= min_pages), page_counts, ["host"]
    )
    frequent_tokens = frequent_tokens.filter(
        F.col("pages") >= min_support * F.col("of_host")
    ).drop("of_host")
    schema = (
        "host string, fixed array<long>, slots array<long>, slot_prose array<double>"
    )
    return frequent_tokens.groupBy("host").applyInArrow(
        _infer_host_template, f"{schema}, steady array<long>"
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text`, and whether its host `has_template`.

    `templates` are inferred from `pages` if not provided. Pages with no host template fall back to
    their own structure. A null or empty `html` produces empty text; null ids and URLs are passed
    through. Duplicate pages are preserved, and other columns are ignored. If two slots have equal
    amounts of prose, the first is used.
    """
    templates = infer_templates(pages) if templates is None else templates
    size_expr = "sum(4 + size(fixed) + 2 * size(slots) + size(steady))"
    templates = broadcast_if_small(*materialize_with_metrics(templates, size_expr))
    host_pages = pages.select("page_id", "url", _extract_host(), sanitize_text("html"))
    text = F.arrow_udf(_extract_texts, "string")("html", *_TEMPLATE_SCHEMA.names[1:])
    return join_skewed(host_pages, templates, ["host"], "left").select(
        "page_id",
        "url",
        text.alias("text"),
        F.col("slots").isNotNull().alias("has_template"),
    )


def _extract_host() -> Column:
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST_PATTERN, 1))
    return F.nullif(host, F.lit("")).alias("host")


def _build_occurrence_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batched(_iter_page_tokens(batch), _OCCURRENCES_PER_BATCH):
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.record_batch(columns, ["host", "page", *Occurrence._fields])


def _iter_page_tokens(batch: pa.RecordBatch) -> Iterator[tuple]:
    for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
        page_hash = xxhash.xxh3_64_intdigest(html.as_buffer()) >> 1
        yield from (
            (host, page_hash, *occurrence)
            for occurrence in iter_occurrences(parse_page(html.as_py()))
        )


def _infer_host_template(tokens: pa.Table) -> pa.Table:
    """Group a host's frequent tokens into equivalence classes and nest the valid ones top-down."""
    classes = defaultdict(list)
    for member in tokens.sort_by("token").to_pylist():
        classes[member["pages"], member["vector"]].append(member)
    children, template_tokens = defaultdict(list), []
    for members in classes.values():
        # A text-only class is a passage shared between articles, not part of the template.
        if not all(member["is_text"] for member in members):
            for member in members:
                (
                    children[member["within"]] if member["token"] else template_tokens
                ).append(member)
    for member in template_tokens:
        template_tokens += children[member["token"]]

    elements = {
        member["token"]: member for member in template_tokens if not member["is_text"]
    }
    text_nodes = [member for member in template_tokens if member["is_text"]]
    fixed_prose = Counter()
    for node in text_nodes:
        fixed_prose[node["within"]] += node["prose"]
    all_duplicates = all(
        element["prose"] == fixed_prose[slot] for slot, element in elements.items()
    )
    for slot, prose in list(fixed_prose.items()):
        total_prose = elements[slot]["prose"]
        if all_duplicates or _SLOT_FIXED_TEXT_RATIO * total_prose < prose < total_prose:
            del fixed_prose[slot]
    template = {
        "host": tokens["host"][0].as_py(),
        "fixed": [
            node["token"] for node in text_nodes if node["within"] in fixed_prose
        ],
        "slots": list(elements),
        "slot_prose": [
            (e["prose"] - fixed_prose[slot]) / e["pages"]
            for slot, e in elements.items()
        ],
        "steady": [slot for slot, element in elements.items() if element["steady"]],
    }
    return pa.Table.from_pylist([template], _TEMPLATE_SCHEMA)


def _extract_texts(
    htmls: pa.Array,
    fixed: pa.Array,
    slots: pa.Array,
    slot_prose: pa.Array,
    steady: pa.Array,
) -> pa.Array:
    chunks = [pa.array([], pa.string())]
    for rows in iter_chunks(htmls):
        columns = (htmls, fixed, slots, slot_prose, steady)
        pages = zip(
            *(column[rows].to_numpy(zero_copy_only=False) for column in columns)
        )
        texts = [
            main_text(parse_page(html), _build_template(*fields))
            for html, *fields in pages
        ]
        chunks.append(pa.array(texts, pa.string()))
    return pa.concat_arrays(chunks)


def _build_template(fixed, slots, slot_prose, steady) -> Template:
    if slots is None:
        return Template()
    prose_by_slot = dict(zip(slots.tolist(), slot_prose.tolist(), strict=True))
    return Template(set(fixed.tolist()), prose_by_slot, set(steady.tolist()))
