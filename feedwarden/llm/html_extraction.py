"""Extract the main text of web pages using maximum subsequence segmentation.

Labelled pages are used to estimate the probability `p` that a token belongs to the article, given
its feature and zone (see `html_tokens`). A word scores `p` (positive) and a tag scores `log p`
(negative). A linear scan finds the contiguous span with the highest total (Pasternack and Roth,
2009). Scores are summed per block first, so a span never ends in the middle of a paragraph.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwarden.llm.frames import with_text_analysis, iter_chunks, deterministic_uniform
from feedwarden.llm.html_tokens import (
    FURNITURE,
    INLINE_TAGS,
    INSIDE,
    LINK,
    OUTSIDE,
    UNMARKED,
    HtmlSegment,
    read_pieces,
)

_PROSE_TAGS = "p h1 h2 h3 h4 h5 h6 br blockquote pre figure figcaption".split()
_LIST_AND_TABLE_TAGS = "ul ol li dl dt dd table thead tbody tr th td".split()
_LAYOUT_TAGS = "html body main article section header div".split()
_OTHER_FEATURE = "other"

# Prior probabilities for tags and words on pages without article markup.
_TAG_PRIORS = {
    **dict.fromkeys([*_PROSE_TAGS, *INLINE_TAGS], 0.9),
    **dict.fromkeys(_LIST_AND_TABLE_TAGS, 0.8),
    **dict.fromkeys([*_LAYOUT_TAGS, FURNITURE, _OTHER_FEATURE], 0.1),
    LINK: 0.5,
}
_WORD_PRIORS = {
    **dict.fromkeys(_PROSE_TAGS, 0.9),
    **dict.fromkeys([*_LIST_AND_TABLE_TAGS, *_LAYOUT_TAGS, _OTHER_FEATURE], 0.6),
    LINK: 0.1,
}
_PRIORS = {f"<{name}>": prior for name, prior in _TAG_PRIORS.items()} | _WORD_PRIORS

# Priors for pages with article markup. Link lists may be boilerplate even inside the article.
_ZONE_PRIORS = {INSIDE: 0.99, OUTSIDE: 0.001}
_LINK_FEATURES = (LINK, f"<{LINK}>")

# Weight of a prior, as a pseudo-count of labelled tokens.
_PRIOR_STRENGTH = 20


def _normalize_feature(feature: str) -> str:
    """Map out-of-vocabulary features to a placeholder to keep the model size fixed."""
    if feature in _PRIORS:
        return feature
    return f"<{_OTHER_FEATURE}>" if feature.startswith("<") else _OTHER_FEATURE


@dataclass(frozen=True)
class ContentModel:
    """Token scoring model that stores (in-article, total) token counts per zone and feature."""

    counts: Mapping[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    def weight(self, zone: str, feature: str) -> float:
        """Return the score of a single token with the given zone and feature."""
        prior = _PRIORS[feature]
        if zone == UNMARKED:
            # Pages with article markup are laid out differently, so they only get half weight.
            prior = (prior + self._chance(feature, [INSIDE, OUTSIDE], prior)) / 2
        elif zone == OUTSIDE or feature not in _LINK_FEATURES:
            prior = _ZONE_PRIORS[zone]
        probability = self._chance(feature, [zone], prior)
        return math.log(probability) if feature.startswith("<") else probability

    def _chance(self, feature: str, zones: list[str], prior: float) -> float:
        article_count, total_count = map(
            sum, zip(*(self.counts.get((z, feature), (0, 0)) for z in zones))
        )
        return (article_count + prior * _PRIOR_STRENGTH) / (
            total_count + _PRIOR_STRENGTH
        )


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the slice of `scores` with the largest positive sum, preferring the first on ties."""
    best_span = slice(0, 0)
    best_total = 0.0
    start = 0
    total = 0.0
    for index, score in enumerate(scores):
        if total <= 0:
            start, total = index, 0.0
        total += score
        if total > best_total:
            best_span = slice(start, index + 1)
            best_total = total
    return best_span


def _join_text_blocks(segments: Iterable[HtmlSegment]) -> str:
    return "\n".join(segment.text for segment in segments if segment.text)


def label_by_markup(pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Build (`html`, `text`) training rows from pages that have article markup.

    Samples about `max_pages` pages by hashing `page_id`. Hand-labelled data can be used instead.
    """

    def extract_marked_text(htmls: pa.Array) -> dict[str, list[str]]:
        parsed_pages = map(read_pieces, htmls.to_pylist())
        return {
            "text": [
                _join_text_blocks(s for s in segments if s.zone == INSIDE)
                for segments in parsed_pages
            ]
        }

    sampled_pages = pages.where(
        deterministic_uniform("page_id") * pages.count() < max_pages
    ).select("html")
    return with_text_analysis(
        sampled_pages, "html", extract_marked_text, "text STRING"
    ).where(F.col("text") != "")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    article_counts = Counter()
    total_counts = Counter()
    for chunk in iter_chunks(batches, "html"):
        for page, text in zip(chunk["html"].to_pylist(), chunk["text"].to_pylist()):
            segments, article_lines = read_pieces(page), {
                " ".join(line.split()) for line in text.split("\n")
            }
            match_indices = [
                i
                for i, segment in enumerate(segments)
                if segment.text and segment.text in article_lines
            ]
            article_span = (
                range(match_indices[0], match_indices[-1] + 1)
                if match_indices
                else range(0)
            )
            for index, segment in enumerate(segments):
                is_article = (
                    segment.text in article_lines
                    if segment.text
                    else index in article_span
                )
                for feature, count in segment.tokens:
                    total_counts[segment.zone, _normalize_feature(feature)] += count
                    article_counts[segment.zone, _normalize_feature(feature)] += (
                        count * is_article
                    )
    if total_counts:
        columns = zip(
            *((*key, article_counts[key], count) for key, count in total_counts.items())
        )
        yield pa.record_batch(
            list(map(list, columns)), ["zone", "feature", "in_article", "seen"]
        )


def train_content_model(labelled_pages: DataFrame) -> ContentModel:
    """Train a model from the token counts of each `html` and its article `text` (one block per line).

    Rows with a null in either column are skipped, and duplicate rows are counted each time. Empty
    input produces a model that uses only the priors.
    """
    token_counts = (
        labelled_pages.select("html", "text")
        .dropna()
        .mapInArrow(
            _count_tokens, "zone STRING, feature STRING, in_article BIGINT, seen BIGINT"
        )
        .groupBy("zone", "feature")
        .sum("in_article", "seen")
        .collect()
    )
    return ContentModel(
        {
            (zone, feature): (in_article, total)
            for zone, feature, in_article, total in token_counts
        }
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel = ContentModel()
) -> DataFrame:
    """Add a `text` column with the article extracted from the full `html`, one block per line.

    Null, empty and boilerplate-only pages produce an empty string. Unclosed and unmatched tags are
    tolerated, and a line break tag ends a block. If spans tie on score, the first is used.
    Duplicate rows get identical results, an existing `text` column is replaced, and empty input
    produces empty output.
    """
    zones = (INSIDE, OUTSIDE, UNMARKED)
    weights = {
        zone: {feature: model.weight(zone, feature) for feature in _PRIORS}
        for zone in zones
    }

    def extract_page(page: str) -> str:
        segments = read_pieces(page)
        scores = (
            sum(weights[s.zone][_normalize_feature(f)] * n for f, n in s.tokens)
            for s in segments
        )
        return _join_text_blocks(segments[find_max_subarray(scores)])

    def extract_chunk(htmls: pa.Array) -> dict[str, list[str]]:
        return {"text": [extract_page(page) for page in htmls.to_pylist()]}

    return with_text_analysis(pages, "html", extract_chunk, "text STRING")
