"""Match posts against a single subscription or a table of subscriptions.

A post matches if it passes the language filter and either contains a keyword or lies in the
bounding box.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.text import (
    has_keyword,
    extract_search_terms,
    mark_word_boundaries,
)
from tagtide.operators.joins import LookupTable
from tagtide.operators.projection import with_computed

# Bounding boxes are indexed by the grid cells they intersect. Cell size does not affect results.
CELL_DEGREES = 10


class BoundingBox(NamedTuple):
    """A geographic rectangle in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


@dataclass(frozen=True)
class Subscription:
    """One user's filters. Empty `languages` matches any language; `keywords=None` matches any text."""

    keywords: Sequence[str] | None
    languages: Sequence[str] = ("en",)
    box: BoundingBox | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keywords, str) or isinstance(self.languages, str):
            raise TypeError(
                "keywords and languages are sequences of strings, not single strings"
            )

    def by_language(self) -> Column:
        """Return whether `lang` passes the language filter."""
        return F.col("lang").isin(*self.languages) if self.languages else F.lit(True)

    def by_keyword(self) -> Column:
        """Return whether `text` contains a keyword. Never null."""
        return (
            F.lit(True) if self.keywords is None else has_keyword("text", self.keywords)
        )

    def by_box(self) -> Column:
        """Return whether `lon` and `lat` lie in the bounding box. Never null."""
        if self.box is None:
            return F.lit(False)
        return F.coalesce(_is_inside_box(*self.box), F.lit(False))

    def matches(self) -> Column:
        """Return whether a post matches the subscription."""
        return self.by_language() & (self.by_keyword() | self.by_box())


def _is_inside_box(*box: Column | float) -> Column:
    west, south, east, north = box
    return F.col("lon").between(west, east) & F.col("lat").between(south, north)


def _normalize_keywords() -> Column:
    """Return a subscription's distinct lowercase keywords, excluding nulls and empty strings."""
    lowercased = F.transform(F.array_compact("keywords"), F.lower)
    return F.coalesce(F.array_distinct(F.array_remove(lowercased, "")), F.array())


def _index_by_term(keywords: DataFrame) -> DataFrame:
    """Add each `keyword`'s longest search `_term` and the `_marked` form used to verify a match."""
    terms_with_length = F.transform(
        extract_search_terms("keyword"),
        lambda term: F.struct(F.length(term), term.alias("term")),
    )
    return keywords.withColumns(
        {
            "_term": F.array_max(terms_with_length).term,
            "_marked": mark_word_boundaries("keyword"),
        }
    )


def _matches_keyword() -> Column:
    """Verify a candidate match found by term. Single-term keywords need no further check."""
    text = F.col("_lowered")
    keyword = F.col("keyword")
    is_full_match = text.contains(keyword) & mark_word_boundaries(text).contains(
        F.col("_marked")
    )
    return (keyword == F.col("_term")) | is_full_match


def _grid_index(coordinate_col: str) -> Column:
    """Return a coordinate's grid index, after clamping it to [-180, 180] degrees."""
    return F.floor(
        F.greatest(F.least(coordinate_col, F.lit(180.0)), F.lit(-180.0)) / CELL_DEGREES
    )


def _cell_term(grid_x: Column, grid_y: Column) -> Column:
    """Build a grid cell's index term, in uppercase so it cannot collide with lowercase text terms."""
    return F.concat(
        F.lit("X"), grid_x.cast("string"), F.lit("Y"), grid_y.cast("string")
    )


class KeywordIndex:
    """The distinct lowercase keywords of a subscription table, indexed for an equi-join.

    Each keyword is indexed by one of its terms. A post is compared only with keywords indexed by
    its own terms, so cost scales with the number of candidate matches, not posts times keywords.
    """

    def __init__(self, subscriptions: DataFrame):
        keywords = subscriptions.select(
            F.explode(_normalize_keywords()).alias("keyword")
        ).distinct()
        self._index = LookupTable(_index_by_term(keywords))

    def keywords(self) -> DataFrame:
        """Return one row per `keyword`."""
        return self._index.rows.select("keyword")

    def match(self, posts: DataFrame) -> DataFrame:
        """Return each row of `posts` once for every `keyword` in its `text`."""
        lowercased = posts.withColumn("_lowered", F.lower("text"))
        terms = lowercased.withColumn(
            "_term", F.explode(extract_search_terms("_lowered"))
        )
        matches = self._index.join(terms, ["_term"]).filter(_matches_keyword())
        return matches.select("keyword", *posts.columns)


class SubscriptionIndex:
    """A subscription table, indexed by keyword and grid cell for an equi-join with posts.

    There is one small entry per keyword and per cell, so neither the size of an entry nor the cost
    of a match depends on how many other keywords a subscription has.
    """

    def __init__(self, subscriptions: DataFrame):
        keyword = F.explode(_normalize_keywords()).alias("keyword")
        keywords = _index_by_term(
            subscriptions.select("subscription_id", "languages", keyword)
        )
        boxes = self._box_entries(subscriptions)
        self.entries = LookupTable(
            keywords.unionByName(boxes, allowMissingColumns=True)
        )

    @staticmethod
    def _box_entries(subscriptions: DataFrame) -> DataFrame:
        # Spark orders NaN above every number, so only the upper bounds need a NaN check.
        is_valid_box = (
            (F.col("west") <= F.col("east"))
            & (F.col("south") <= F.col("north"))
            & ~F.isnan("east")
            & ~F.isnan("north")
        )
        cells = (
            subscriptions.filter(is_valid_box)
            .withColumn(
                "_column",
                F.explode(F.sequence(_grid_index("west"), _grid_index("east"))),
            )
            .withColumn(
                "_row",
                F.explode(F.sequence(_grid_index("south"), _grid_index("north"))),
            )
        )
        return cells.select(
            "subscription_id",
            "languages",
            _cell_term(F.col("_column"), F.col("_row")).alias("_term"),
            *BoundingBox._fields,
        )

    def match(self, posts: DataFrame) -> DataFrame:
        """Return each row of `posts` once per matching `subscription_id`, adding `by_keyword`."""
        posts_with_id = posts.withColumn("_row", F.monotonically_increasing_id())
        lowercased = posts_with_id.withColumn(
            "_lowered", F.coalesce(F.lower("text"), F.lit(""))
        )
        has_location = F.col("lon").isNotNull() & F.col("lat").isNotNull()
        cell = F.when(has_location, _cell_term(_grid_index("lon"), _grid_index("lat")))
        prepared = with_computed(
            lowercased, _words=extract_search_terms("_lowered"), _cell=cell
        )
        terms = prepared.withColumn(
            "_term", F.explode(F.concat("_words", F.array("_cell")))
        )

        allows_any_language = F.coalesce(F.array_size("languages"), F.lit(0)) == 0
        matches_language = allows_any_language | F.array_contains(
            "languages", F.col("lang")
        )
        by_keyword = F.col("keyword").isNotNull()
        is_match = F.when(by_keyword, _matches_keyword()).otherwise(
            _is_inside_box(*map(F.col, BoundingBox._fields))
        )
        candidates = self.entries.join(terms, ["_term"]).filter(matches_language)
        matches = with_computed(candidates, _matches=is_match).filter("_matches")
        # Deduplicate a post's multiple matches for one subscription map-side, before the shuffle.
        columns = [F.any_value(name).alias(name) for name in posts.columns]
        grouped = matches.groupBy("_row", "subscription_id")
        return grouped.agg(*columns, F.max(by_keyword).alias("by_keyword")).drop("_row")
