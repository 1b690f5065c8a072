"""Extract the main text of web pages with a conditional random field (CRF) over leaf blocks.

Each block's features cover its enclosing tags and page sections, text length, link density,
punctuation and sibling text. The CRF combines these with the previous block's label, so it can keep
a short line inside an article and drop a long comment that follows the article.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from fieldops.llm.crf import LinearChainCrf, fit_crf
from fieldops.llm.html_blocks import Block, Element, Page, parse_page
from fieldops.llm.workers import make_batch_udf, valid_text
from fieldops.sources.scratch import materialize, release

_WORD_COUNT_BINS = (1, 3, 7, 15, 40)
_RATIO_BINS = (0.0, 0.1, 0.3, 0.6, 0.9)
_SENTENCE_ENDS = tuple(".!?…。！？")
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
_IN_FURNITURE = "part=furniture"
_IN_CONTENT = "part=content"


def train_extractor(
    labelled_df: DataFrame, max_pages: int = 2_000, max_blocks: int = 200_000
) -> LinearChainCrf:
    """Train the CRF on ``html`` pages labelled with ``main_text``, one block per line.

    Samples up to ``max_pages`` distinct pages by hash, then trains on as many as fit within a total
    of ``max_blocks`` blocks. Pages with null main text are skipped. A model trained on no examples
    selects no blocks.
    """

    def build_examples(html_batch: pa.Array, main_texts: pa.Array) -> list[tuple]:
        parsed = zip(
            map(parse_page, html_batch.to_pylist()), main_texts.to_pylist(), strict=True
        )
        return [
            (list(block_features(page)), _labels(page, text)) for page, text in parsed
        ]

    return_type = "features array<array<string>>, labels array<boolean>"
    example_udf = make_batch_udf(labelled_df.sparkSession, build_examples, return_type)
    sampled_df = sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages
    )
    examples_df = materialize(
        sampled_df.select(
            example_udf(valid_text("html"), valid_text("main_text")).alias("page")
        )
    )
    sequences = []
    labels = []
    remaining_blocks = max_blocks
    for (page,) in examples_df.orderBy(xxhash64("page")).toLocalIterator(
        prefetchPartitions=True
    ):
        if len(page.labels) <= remaining_blocks:
            sequences.append(page.features)
            labels.append(page.labels)
            remaining_blocks -= len(page.labels)
    release(examples_df)
    return fit_crf(sequences, labels)


def extract_main_text(pages: DataFrame, model: LinearChainCrf) -> DataFrame:
    """Add a ``text`` column with the ``html`` blocks the model selects, one per line in page order.

    Character references are decoded, and whitespace within a block, including ``<br>``, collapses
    to a single space. Scripts, styles, controls and hidden elements are always excluded. Null HTML
    and pages with no main text produce an empty string. No shuffle is required.
    """

    def predict_main_text(page: Page) -> str:
        return _join_selected_blocks(page, model.decode(block_features(page)))

    return _with_extracted_text(pages, "text", predict_main_text)


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Add a ``main_text`` training label derived from semantic markup, or null if there is none.

    The label is the text inside ``<article>`` or ``<main>``, excluding boilerplate such as menus,
    adverts and forms.
    """

    def is_main_content(context: frozenset[str]) -> bool:
        return _IN_CONTENT in context and not context.isdisjoint(
            {"in=article", "in=main"}
        )

    def extract_label(page: Page) -> str | None:
        contexts = _build_element_contexts(page)
        return (
            _join_selected_blocks(
                page,
                [is_main_content(contexts[block.element]) for block in page.blocks],
            )
            or None
        )

    return _with_extracted_text(pages, "main_text", extract_label)


def sample_pages(pages: DataFrame, size: int, by: str = "*") -> DataFrame:
    """Sample up to ``size`` rows by the hash of ``by``, one per hash. Only hashes are sorted."""
    hashed_df = pages.select(xxhash64(by).alias("draw"), struct("*").alias("row"))
    lowest_hashes_df = hashed_df.select("draw").distinct().orderBy("draw").limit(size)
    max_hash = lowest_hashes_df.agg(F.max("draw")).first()[0]
    sampled_df = (
        hashed_df.filter(col("draw") <= max_hash)
        .groupBy("draw")
        .agg(F.min("row").alias("row"))
    )
    return sampled_df.select("row.*")


def block_features(page: Page) -> Iterator[list[str]]:
    """Generate each block's feature names lazily, since they use far more memory than the page.

    Features are crossed with the block's region (boilerplate, content or unmarked) so each region
    gets its own weights. For example, prose inside an advert is not evidence of main text.
    """
    contexts = _build_element_contexts(page)
    non_link_chars = Counter()
    for block in page.blocks:
        non_link_chars[block.element.parent] += max(
            len(block.text) - block.link_chars, 0
        )
    total_chars = max(non_link_chars.total(), 1)
    densest = (
        max(non_link_chars, key=non_link_chars.get, default=None) or page.elements[0]
    )
    h1_indices = (
        idx for idx, block in enumerate(page.blocks) if block.element.tag == "h1"
    )
    first_h1_idx = next(h1_indices, -1)
    has_content = any(_IN_CONTENT in contexts[block.element] for block in page.blocks)

    def get_layout_features(block_idx: int, block: Block) -> dict[str, object]:
        context = contexts[block.element]
        return {
            "tag": block.element.tag,
            "parent": block.element.parent and block.element.parent.tag,
            "sibling_prose": bisect_left(
                _RATIO_BINS, non_link_chars[block.element.parent] / total_chars
            ),
            "in_densest": densest.first <= block_idx < densest.stop,
            "before_headline": block_idx < first_h1_idx,
            "outside_content": has_content and _IN_CONTENT not in context,
            "last": block_idx == len(page.blocks) - 1,
        }

    def build_feature_names(block_idx: int, block: Block) -> list[str]:
        context = contexts[block.element]
        region = next(
            (region for region in (_IN_FURNITURE, _IN_CONTENT) if region in context),
            "unmarked",
        )
        features = get_layout_features(block_idx, block) | _text_features(
            block, page.title
        )
        return [
            *sorted(context),
            *(f"{region} {name}={value}" for name, value in features.items()),
        ]

    return (
        build_feature_names(block_idx, block)
        for block_idx, block in enumerate(page.blocks)
    )


def _with_extracted_text(
    pages: DataFrame, output_col: str, extract: Callable[[Page], str | None]
) -> DataFrame:
    def extract_batch(html_batch: pa.Array) -> list[str | None]:
        return [extract(parse_page(html)) for html in html_batch.to_pylist()]

    extract_udf = make_batch_udf(pages.sparkSession, extract_batch, "string")
    return pages.withColumn(output_col, extract_udf(valid_text("html")))


def _text_features(block: Block, title: str) -> dict[str, object]:
    text = block.text
    is_heading = block.element.tag in _HEADINGS
    return {
        "words": bisect_left(_WORD_COUNT_BINS, text.count(" ") + 1),
        "links": bisect_left(_RATIO_BINS, block.link_chars / len(text)),
        "sentence": text.endswith(_SENTENCE_ENDS),
        "copyright": "©" in text,
        "title": is_heading
        and bool(title)
        and (title.startswith(text) or text.startswith(title)),
    }


def _build_element_contexts(page: Page) -> dict[Element, frozenset[str]]:
    """Map each element to the tags and page sections of itself and its ancestors.

    Every non-content section is also marked as boilerplate (``part=furniture``), and nothing inside
    boilerplate counts as content.
    """
    contexts = {None: frozenset()}
    wrappers = _find_content_wrappers(page)
    for element in page.elements:
        context = contexts[element.parent]
        sections = element.parts
        if "in=article" in context:
            sections -= {"header"}
        wraps_page = element.first == 0 and element.stop == len(page.blocks)
        if element.tag in ("html", "body") or (
            wraps_page and element.tag in ("div", "form")
        ):
            sections = frozenset()
        elif element in wrappers:
            sections &= {"content"}
        contexts[element] = _extend_context(context, element.tag, sections)
    return contexts


@lru_cache(maxsize=4096)
def _extend_context(
    context: frozenset[str], tag: str, parts: frozenset[str]
) -> frozenset[str]:
    """Add a tag and its sections to a context. Cached so that equivalent elements share one set."""
    context |= {f"in={tag}", *(f"part={section}" for section in parts)}
    if _IN_FURNITURE in context or parts - {"content"}:
        return context - {_IN_CONTENT} | {_IN_FURNITURE}
    return context


def _find_content_wrappers(page: Page) -> set[Element]:
    """Return the longest ``<article>`` with an ``<h1>`` (or else ``<main>``) and its ancestors.

    Classes such as "content-sidebar-wrap" or "comments-open" do not mark these as boilerplate.
    """
    char_offsets = list(
        accumulate((len(block.text) for block in page.blocks), initial=0)
    )
    h1_counts = list(
        accumulate((block.element.tag == "h1" for block in page.blocks), initial=0)
    )
    articles = [
        e
        for e in page.elements
        if e.tag == "article" and h1_counts[e.first] < h1_counts[e.stop]
    ]
    candidates = articles or [
        element for element in page.elements if element.tag == "main"
    ]
    element = max(
        candidates,
        key=lambda e: char_offsets[e.stop] - char_offsets[e.first],
        default=None,
    )
    wrappers = set()
    while element:
        wrappers.add(element)
        element = element.parent
    return wrappers


def _labels(page: Page, main_text: str) -> list[bool]:
    """Label each block by whether it aligns with a line of the main text."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    texts = [block.text for block in page.blocks]
    labels = [False] * len(texts)
    for start, _, size in SequenceMatcher(None, texts, lines).get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def _join_selected_blocks(page: Page, mask: list[bool]) -> str:
    return "\n".join(
        block.text for block, keep in zip(page.blocks, mask, strict=True) if keep
    )
