"""Tokenization of search phrases and SKU names, and the resulting keyword statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.functions.text import HAN, OTHER_LETTER_OR_DIGIT, script_runs
from tillhouse.operators.windows import with_window_bounds, aggregate_by_window

SEARCH_WINDOW_MS = 10_000

# The search results page id, and the source labels used in keyword statistics.
RESULT_PAGE = "good_list"
SEARCH_SOURCE = "search"
PRODUCT_SOURCES = {"click": "click_ct", "order": "order_ct", "cart": "cart_ct"}

# A word can begin at each Han character and at each run of other letters and digits.
_TOKEN_PATTERN = f"{HAN}|{OTHER_LETTER_OR_DIGIT}+"


def extract_searches(pages: DataFrame) -> DataFrame:
    """Return the search result page events, with the search query as `phrase`."""
    is_search = (F.col("page.page_id") == RESULT_PAGE) & F.col("page.item").isNotNull()
    return pages.where(is_search).withColumn("phrase", F.col("page.item"))


def explode_keywords(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each text into distinct `word`s without a dictionary, leaving Han runs unsegmented."""
    return df.withColumn(
        "word", F.explode(F.array_distinct(script_runs(F.col(text_col))))
    )


def segment_text(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Segment each distinct value of `text_col` into an ordered array of `words`.

    A run of non-Han letters and digits is one word. Han runs use forward maximum matching: the
    longest matching dictionary word, or else a single character. Texts without words are dropped.

    Every position of a text is joined to the dictionary words starting there, so the dictionary
    can be of any size, the cost is linear in text length, and duplicate texts are segmented once.
    """
    lookahead, word = F.col("ahead"), F.col("word")
    han_words = dictionary.select("word").where(word.rlike(rf"\A{HAN}{{2,}}\z"))
    spans = [1, *sorted(han_words.agg(F.collect_set(F.length(word))).first()[0])]
    is_prefix_match = (
        lookahead.substr(1, 2) == word.substr(1, 2)
    ) & lookahead.startswith(word)
    candidate = F.struct(
        "pos",
        F.coalesce(F.length(word), F.lit(1)).alias("span"),
        F.coalesce(word, F.regexp_extract(lookahead, _TOKEN_PATTERN, 0)).alias("word"),
    )
    return (
        _explode_positions(df, text_col, reach=spans[-1])
        .join(han_words.distinct(), is_prefix_match, "left")
        .groupBy("digest")
        .agg(
            # Unlike max, this does not copy the text for every position.
            F.collect_list(text_col)[0].alias(text_col),
            F.sort_array(F.collect_list(candidate)).alias("options"),
        )
        .select(text_col, _forward_max_match(F.col("options"), spans).alias("words"))
    )


def _explode_positions(df: DataFrame, text_col: str, reach: int) -> DataFrame:
    """Explode each distinct text into one row per token position `pos`, with lookahead `ahead`.

    `reach` is the maximum lookahead in Han characters. The text is kept only on its first row;
    the other rows identify it by its `digest`.
    """
    pattern = f"(?=({HAN}{{1,{reach}}}|{OTHER_LETTER_OR_DIGIT}+))(?:{_TOKEN_PATTERN})"
    lookaheads = F.regexp_extract_all(F.lower(text_col), F.lit(pattern), 1)
    return (
        df.select(text_col)
        .distinct()
        .withColumn("digest", F.unhex(F.sha2(text_col, 256)))
        .select("*", F.posexplode(lookaheads).alias("pos", "ahead"))
        .withColumn(text_col, F.when(F.col("pos") == 0, F.col(text_col)))
    )


def _forward_max_match(candidates: Column, spans: list[int]) -> Column:
    """Greedily pick the longest non-overlapping words from candidates sorted by position and span.

    The longest candidate at each position is encoded as `span:word `. A regex then captures one
    such item and skips those covered by its span, in a single pass.
    """
    longest = F.filter(
        candidates, lambda x, i: ~x.pos.eqNullSafe(F.get(candidates, i + 1).pos)
    )
    encoded = F.transform(
        longest, lambda x: F.concat(x.span, F.lit(":"), x.word, F.lit(" "))
    )
    skip_pattern = "|".join(f"{span}:(?:[^ ]+ ){{{span}}}" for span in spans)
    return F.regexp_extract_all(
        F.array_join(encoded, ""), F.lit(rf"(?=\d+:([^ ]+))(?:{skip_pattern})"), 1
    )


def with_keywords(df: DataFrame, text_col: str, dictionary: DataFrame) -> DataFrame:
    """Explode each row into one per distinct `keyword`. Aggregate duplicate texts beforehand."""
    segmented = df.join(segment_text(df, text_col, dictionary), text_col, "left")
    return segmented.withColumn("keyword", F.explode(F.array_distinct("words"))).drop(
        "words"
    )


def count_search_phrases(
    searches: DataFrame, window_ms: int = SEARCH_WINDOW_MS
) -> DataFrame:
    """Count timestamped searches per window and phrase as `ct`."""
    return aggregate_by_window(
        searches, window_ms, ["phrase"], [F.count("*").alias("ct")]
    )


def search_keyword_stats(
    phrase_counts: DataFrame,
    dictionary: DataFrame,
    report_ms: int,
    window_ms: int = SEARCH_WINDOW_MS,
) -> DataFrame:
    """Count searches per window and keyword, from complete windows of `count_search_phrases`."""
    counts = (
        with_keywords(phrase_counts, "phrase", dictionary)
        .groupBy("start_ms", "keyword")
        .agg(F.sum("ct").alias("ct"), F.lit(SEARCH_SOURCE).alias("source"))
    )
    return _with_report_time(with_window_bounds(counts, window_ms), report_ms)


def filter_active_products(product_stats: DataFrame) -> DataFrame:
    """Keep the product windows with at least one click, order or cart addition."""
    return product_stats.where(F.greatest(*PRODUCT_SOURCES.values()) > 0)


def unpivot_counts(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the positive click, order and cart counts into (`source`, `ct`) rows."""
    count_cols = [F.col(name).alias(source) for source, name in PRODUCT_SOURCES.items()]
    return df.unpivot(list(keys), count_cols, "source", "ct").where(F.col("ct") > 0)


def product_keyword_stats(
    product_stats: DataFrame, dictionary: DataFrame, report_ms: int
) -> DataFrame:
    """Attribute a SKU's full counts to every keyword in its name, per window and source."""
    group_keys = ["stt", "edt", "keyword"]
    keyword_counts = (
        with_keywords(filter_active_products(product_stats), "sku_name", dictionary)
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in PRODUCT_SOURCES.values()])
    )
    return _with_report_time(unpivot_counts(keyword_counts, *group_keys), report_ms)


def _with_report_time(counts: DataFrame, report_ms: int) -> DataFrame:
    timestamped = counts.withColumn("ts", F.lit(report_ms).cast("long"))
    return timestamped.select(schemas.KEYWORD_STATS.names)
