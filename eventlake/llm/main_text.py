"""Extract the main text of web pages using consensus across pages from the same host.

Scoring a page in isolation is unreliable: its article may be shorter than an unmarked sidebar.
However, pages on a host share a layout. Each page therefore votes for the DOM path (tags and
classes) of its highest-scoring container, and is then parsed again to extract the text under its
host's consensus paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, lit, sort_array, struct
from xxhash import xxh3_64_intdigest

from eventlake.llm.batches import apply_batch_udf, encode_utf8
from eventlake.llm.columns import ColumnOrName, column
from eventlake.llm.html_outline import Outline
from eventlake.llm.url_rules import host_of
from eventlake.operators.skew import LookupTable, with_group_values
from eventlake.runtime import materialize

# Text has full weight in its nearest container and decays by this factor per ancestor container.
_DECAY = 0.6
# Score multipliers for containers with an article-like name and for those that contain the title.
_NAME_BONUS = 1.5
_TITLE_BONUS = 2.6


def extract_main_text(
    pages: DataFrame,
    *,
    page_id: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
    min_votes: int = 2,
    min_share: float = 0.2,
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, extracted ``text`` and ``by_consensus`` flag.

    The text is the article's blocks joined by spaces, with HTML entities decoded and boilerplate
    (menus, adverts, forms, comments, etc.) removed. Extraction uses the host's top-ranked path from
    ``find_consensus_paths`` that occurs in the page. Pages with no such path or no host fall back
    to their own highest-scoring container. Null HTML and boilerplate-only pages yield empty text.
    """
    pages_with_host_df = pages.select(
        column(page_id).alias("page_id"),
        column(url).alias("url"),
        host_of(url).alias("host"),
        encode_utf8(html).alias("html"),
    )
    consensus_lookup = LookupTable(
        find_consensus_paths(pages_with_host_df, min_votes, min_share), ["host"]
    )
    extraction = apply_batch_udf(
        _extract_page_text,
        "text string, by_consensus boolean",
        col("html"),
        col("paths"),
    )
    extracted_df = consensus_lookup.join(pages_with_host_df, "left").select(
        "page_id", "url", extraction.alias("read")
    )
    return extracted_df.select("page_id", "url", "read.*")


def find_consensus_paths(
    pages: DataFrame, min_votes: int, min_share: float
) -> DataFrame:
    """Return the hashed ``paths`` that meet the vote thresholds per ``host``, most votes first.

    Every row with a ``host`` and some text in its binary ``html`` votes, including duplicates.
    """
    best_path = apply_batch_udf(
        lambda html: _Page(html).best_path(), "long", col("html")
    )
    votes_df = pages.filter("host != ''").select("host", best_path.alias("path"))
    vote_counts_df = materialize(votes_df.groupBy("host", "path").count()).filter(
        "path IS NOT NULL"
    )
    ranked_paths = sort_array(collect_list(struct("count", "path")), asc=False)
    return (
        with_group_values(vote_counts_df, ["host"], F.sum("count").alias("total"))
        .filter(col("count") >= greatest(lit(min_votes), min_share * col("total")))
        .groupBy("host")
        .agg(ranked_paths["path"].alias("paths"))
    )


def _extract_page_text(html: bytes, winners: list[int] | None) -> tuple[str, bool]:
    page = _Page(html)
    consensus_path = next((path for path in winners or () if path in page.paths), None)
    return (
        page.text_under(page.best_path() if consensus_path is None else consensus_path),
        consensus_path is not None,
    )


class _Page:
    """A parsed HTML outline with a path hash per element, or None for elements in boilerplate."""

    def __init__(self, html: bytes) -> None:
        self.outline = Outline(html.decode(errors="replace").removeprefix("\ufeff"))
        self.paths: list[int | None] = [0]
        for element in self.outline.elements[1:]:
            parent_path = self.paths[element.parent]
            is_content = parent_path is not None and not element.is_furniture
            self.paths.append(
                xxh3_64_intdigest(element.step.encode(), parent_path) >> 1
                if is_content
                else None
            )

    def best_path(self) -> int | None:
        """Return the highest-scoring path. An ``article`` with a title and text takes precedence."""
        scores = self._scores()
        article_paths = [
            path
            for element, path in zip(self.outline.elements, self.paths)
            if element.tag == "article"
            and element.has_title
            and element.chars
            and path is not None
        ]
        best = max(article_paths or scores, key=scores.get)
        return best if scores[best] else None

    def _scores(self) -> dict[int, float]:
        """Score each path by the non-link text in its containers, discounted by nesting depth."""
        elements = self.outline.elements
        containers = self.outline.containers()
        weights = [0.0] * len(elements)
        has_title = [element.tag == "h1" for element in elements]
        for block in self.outline.blocks:
            weights[block.element] += len(block.text) - 0.95 * block.link_chars
        scores = {}
        max_child_weights = [0.0] * len(elements)
        for index in range(len(elements) - 1, 0, -1):
            element, path, weight = elements[index], self.paths[index], weights[index]
            if path is None:
                continue
            if index in containers:
                bonus = (
                    _NAME_BONUS**element.is_article * _TITLE_BONUS ** has_title[index]
                )
                scores[path] = scores.get(path, 0) + weight * bonus
                # Skip the decay for a container that only wraps another container.
                if weight > max_child_weights[index]:
                    weight *= _DECAY
                max_child_weights[element.parent] = max(
                    max_child_weights[element.parent], weight
                )
            weights[element.parent] += weight
            has_title[element.parent] |= has_title[index]
        return scores | {0: weights[0]}

    def text_under(self, path: int | None) -> str:
        """Concatenate the text blocks under all elements with this path, excluding boilerplate."""
        is_selected: list[bool] = []
        for element, element_path in zip(self.outline.elements, self.paths):
            is_parent_selected = bool(is_selected) and is_selected[element.parent]
            is_selected.append(
                element_path is not None
                and (element_path == path or is_parent_selected)
            )
        return " ".join(
            block.text for block in self.outline.blocks if is_selected[block.element]
        )
