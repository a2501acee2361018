"""Extract the main text of web pages by two-pass block classification (after Pomikálek, 2011).

The first pass classifies each block independently by length, stop word density and link density.
Prose is good, link lists are bad, and short blocks are undecided. The second pass reclassifies
undecided blocks from their nearest decided neighbours, since good and bad blocks tend to cluster.

Semantic markup is used where available: boilerplate (menus, adverts, comments) is always bad, and
if the page marks its article, only that is used and its boundaries count as good neighbours.
Without such markup, notices, advert labels and comment headings are detected by text patterns.
"""

import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.llm.arrays import slices, to_python_strings
from classpulse.llm.html_blocks import TextBlock, parse_blocks

GOOD = "good"
NEAR_GOOD = "near-good"
SHORT = "short"
BAD = "bad"

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    """a about an and are as at be been but by can for from had has have he her his i if in is it
    its not of on or she so than that the their there they this to was we were when which will
    with would you
    au aux avec ce dans de des du elle en est et il la le les mais ne nous ou par pas pour que qui
    se son sont sur un une
    als auch auf aus bei das dem den der die ein eine er es für im ist mit nach nicht sich sie sind
    und von war wie zu
    al como con del el fue las lo los más no para pero por su sus una y""".split()
)

# Patterns for common site notices, advert labels and comment section headings.
_NOTICE_RE = re.compile(
    r"(?:we|(?:this|our) (?:web)?site) uses? cookies|(?:subscribe to|sign up for) our newsletter"
    r"|please enable javascript|(?:nous utilisons|ce site utilise) des cookies"
    r"|(?:wir verwenden|diese website verwendet) cookies|(?:utilizamos|este sitio utiliza) cookies",
    re.IGNORECASE,
)
_ADVERT_LABEL_RE = re.compile(
    r"\W?\s?(?:advertisement|sponsored(?: content)?)\s?\W?", re.IGNORECASE
)
_COMMENTS_HEADING_RE = re.compile(
    r"(?:(?:\d+ )?(?:readers?'? |user )?(?:comments|commentaires|kommentare|comentarios)"
    r"|\d+ (?:comment|reply|replies|responses?)|leave a (?:comment|reply))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS


def classify_block(block: TextBlock, rules: BlockRules, in_article: bool) -> str:
    """Classify a block as GOOD or BAD, or as NEAR_GOOD or SHORT if it depends on its neighbours."""
    length = len(block.text)
    is_title = block.place.heading == "h1"
    if in_article and is_title:
        return GOOD
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    if block.place.furniture or block.link_density > max_link_density:
        return BAD
    if not in_article and "©" in block.text and length < rules.long_length:
        return BAD
    if length < rules.short_length or _NOTICE_RE.match(block.text):
        return NEAR_GOOD if is_title else SHORT
    words = block.text.lower().replace(",", " ").replace(".", " ").split()
    stop_density = sum(map(rules.stop_words.__contains__, words)) / max(len(words), 1)
    if stop_density >= rules.high_stop_density and length >= rules.long_length:
        return GOOD
    if stop_density >= rules.low_stop_density or in_article or block.place.heading:
        return NEAR_GOOD
    return SHORT if block.text.endswith((".", "!", "?", "。")) else BAD


def _find_decided_neighbours(
    labels: list[str], undecided_labels: tuple[str, ...]
) -> list[tuple[int, int]]:
    """Return the indices of the previous and next decided block for each block, or -1 if none."""

    def scan(indices: range) -> list[int]:
        last_decided = [-1]
        for i in indices:
            last_decided.append(
                last_decided[-1] if labels[i] in undecided_labels else i
            )
        return last_decided[:-1]

    block_indices = range(len(labels))
    return list(zip(scan(block_indices), reversed(scan(block_indices[::-1]))))


def reclassify_by_context(
    blocks: list[TextBlock], labels: list[str], in_article: bool
) -> list[bool]:
    """Return a keep flag for each block, resolving undecided blocks from their neighbours.

    Between a good and a bad neighbour, a heading takes the label of what follows it. Any other
    short block there is kept if it is in an article, if only the good neighbour is its sibling, or
    if a near-good block separates it from the bad one.
    """
    decided_neighbours = _find_decided_neighbours(labels, (SHORT, NEAR_GOOD))
    non_short_neighbours = _find_decided_neighbours(labels, (SHORT,))
    labels = [*labels, GOOD if in_article else BAD]
    parent_ids = [*(block.parent for block in blocks), 0]

    def should_keep(i: int) -> bool:
        if labels[i] in (GOOD, BAD):
            return labels[i] == GOOD
        decided_labels, non_short_labels = (
            [labels[j] for j in pairs[i]]
            for pairs in (decided_neighbours, non_short_neighbours)
        )
        if labels[i] == NEAR_GOOD:
            return in_article or GOOD in decided_labels
        if blocks[i].place.heading:
            return non_short_labels[1] != BAD and (in_article or GOOD in decided_labels)
        if in_article:
            return non_short_labels != [BAD, BAD]
        sibling_labels = [
            labels[j]
            for j in decided_neighbours[i]
            if parent_ids[j] == parent_ids[i] != 0
        ]
        return (
            sibling_labels == [GOOD]
            or GOOD in decided_labels
            and BAD not in non_short_labels
        )

    return list(map(should_keep, range(len(blocks))))


def _find_comments_start(blocks: list[TextBlock], labels: list[str]) -> int | None:
    """Return the index of the heading that starts the comment section, or None.

    The heading must follow prose, with no later prose under another heading of its level or higher.
    """
    start = None
    comments_heading = ""
    has_prose = False
    section_ended = False
    for i, (block, label) in enumerate(zip(blocks, labels)):
        heading = block.place.heading if label != BAD else ""
        if heading and has_prose and _COMMENTS_HEADING_RE.fullmatch(block.text):
            start = start or i
            comments_heading = heading
            section_ended = False
        elif heading:
            section_ended = section_ended or heading <= comments_heading
        elif label in (GOOD, NEAR_GOOD):
            has_prose = True
            if section_ended:
                start = None
    return start


def _detect_article_level(blocks: list[TextBlock]) -> int:
    """Return the highest article level that covers at least a third of the page's prose, or 0."""
    prose_chars_by_level: Counter[int] = Counter()
    for block in blocks:
        if not block.place.furniture:
            prose_chars_by_level[block.place.article] += len(block.text) * (
                1 - block.link_density
            )
    covered_chars = 0.0
    for level in sorted(prose_chars_by_level, reverse=True):
        covered_chars += prose_chars_by_level[level]
        if 3 * covered_chars >= prose_chars_by_level.total():
            return level
    return 0


def _find_page_wrapper(blocks: list[TextBlock], rules: BlockRules) -> str:
    """Return the start tag of a page wrapper misclassified as boilerplate, or an empty string.

    It must contain prose and the title or article, and all prose outside it must be boilerplate.
    """
    prose_contexts = [
        block.place
        for block in blocks
        if len(block.text) >= rules.short_length
        and block.link_density <= rules.max_link_density
    ]
    main_contexts = [
        b.place for b in blocks if b.place.heading == "h1" or b.place.article == 3
    ]
    if any(
        not context.furniture
        for context in prose_contexts + [c for c in main_contexts if c.article]
    ):
        return ""
    wrappers = {context.wrapper for context in main_contexts} - {""}
    return next(
        (context.wrapper for context in prose_contexts if context.wrapper in wrappers),
        "",
    )


def extract_page_text(
    html: str, rules: BlockRules = BlockRules(), separator: str = " "
) -> str:
    """Return the main text of one page by joining its content blocks in page order."""
    blocks = parse_blocks(html)
    if wrapper := _find_page_wrapper(blocks, rules):
        blocks = parse_blocks(html, unmarked=wrapper)
    blocks = [
        b
        for b in blocks
        if b.place.heading == "h1" or not _ADVERT_LABEL_RE.fullmatch(b.text)
    ]
    article_level = _detect_article_level(blocks)
    if article_level:
        blocks = [
            b
            for b in blocks
            if b.place.article >= article_level and not b.place.furniture
        ]
    labels = [classify_block(block, rules, article_level > 0) for block in blocks]
    comments_start = _find_comments_start(blocks, labels)
    blocks, labels = blocks[:comments_start], labels[:comments_start]
    if not article_level and GOOD not in labels and NEAR_GOOD in labels:
        # If the page has only short paragraphs, fall back to treating the longest as prose.
        near_good_indices = [i for i, label in enumerate(labels) if label == NEAR_GOOD]
        labels[max(near_good_indices, key=lambda i: len(blocks[i].text))] = GOOD
    keep_mask = reclassify_by_context(blocks, labels, article_level > 0)
    return separator.join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules = BlockRules(), separator: str = " "
) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from `html`.

    Character references are decoded and whitespace within a block is collapsed. Null and empty
    pages, and those without main text, yield an empty string. Pages are parsed in linear time
    without truncation. Rows are processed independently and the row count is preserved.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.string())]
        for batch in slices([pa.record_batch({"html": html})], "html"):
            chunks.append(
                pa.array(
                    extract_page_text(page, rules, separator)
                    for page in to_python_strings(batch[0])
                )
            )
        return pa.concat_arrays(chunks)

    return pages_df.withColumn("text", extract_text_udf(F.col("html").cast("string")))
