"""URL filter: host and path rules first, then a model over character n-grams.

The model is a logistic regression on hashed n-grams of host and path, fitted on a
small table of labelled URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varzea.llm.tables import read_table

#: Verdict, host and path of each rule.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: Made-up URLs that show what to block (1) and what to allow (0).
LABELLED_URLS = (
    ("http://www.discount-pharmacy.example.com/en/12", 1),
    ("https://buy-pills-online.example.net/fr/408", 1),
    ("https://no-prescription-meds.example.com/order/now", 1),
    ("http://cheapest-viagra.example.com/en/77", 1),
    ("https://seo-spam.example.com/de/301", 1),
    ("https://backlinks-farm.example.net/buy/links", 1),
    ("https://bulk-spam-mailer.example.com/en/5", 1),
    ("http://royal-casino.example.com/en/bonus", 1),
    ("https://online-casino-slots.example.net/free/spins", 1),
    ("https://poker-win-big.example.com/es/61", 1),
    ("http://sports-bets.example.net/en/640", 1),
    ("https://www.best-betting-odds.example.com/es/18", 1),
    ("http://free-lottery-prizes.example.com/claim", 1),
    ("https://win-prizes-now.example.com/click", 1),
    ("https://adult-videos.example.com/xxx/1", 1),
    ("http://hot-xxx-cams.example.net/live", 1),
    ("https://adult-dating.example.com/fr/233", 1),
    ("http://m.sexy-singles.example.net/en/9", 1),
    ("http://replica-watches.example.net/sale", 1),
    ("https://cheap-designer-bags.example.com/en/31", 1),
    ("https://payday-loans-fast.example.com/apply", 1),
    ("http://instant-credit-cash.example.net/en/402", 1),
    ("http://torrent-warez.example.net/crack/keygen", 1),
    ("https://free-movie-downloads.example.com/de/88", 1),
    ("https://ads-network.example.com/en/51", 1),
    ("http://click-tracker.example.net/pixel/7", 1),
    ("https://m.popup-ads.example.com/en/19", 1),
    ("http://lose-weight-fast.example.com/en/98", 1),
    ("https://work-from-home-cash.example.net/fr/340", 1),
    ("https://news.example.com/politics/2021/report", 0),
    ("http://library.example.com/en/catalogue", 0),
    ("https://university.example.net/research/papers", 0),
    ("https://recipes.example.com/soup/1", 0),
    ("http://docs.example.net/guide/install", 0),
    ("https://museum.example.com/visit", 0),
    ("http://gardening.example.net/roses", 0),
    ("https://weather-service.example.com/today", 0),
    ("http://www.northern-times.example.com/en/12", 0),
    ("https://blog.mountain-walks.example.net/fr/408", 0),
    ("https://www.thornton.example.com/de/301", 0),
    ("https://m.bookshop.example.net/es/533/", 0),
    ("http://blog.astronomy.example.net/en/960", 0),
    ("http://www.kitchen.example.com/en/451", 0),
    ("https://history.example.net/en/138.html", 0),
    ("http://m.theatre.example.com/es/27", 0),
    ("https://nationalpark.example.net/en/702", 0),
    ("https://www.stationery.example.com/en/366/", 0),
    ("http://blog.birdwatch.example.com/en/849", 0),
    ("https://chess.example.net/fr/590", 0),
    ("http://language.example.com/en/215", 0),
    ("https://m.another.example.com/en/77", 0),
    ("http://city-council.example.net/en/640", 0),
    ("https://www.railway.example.com/es/18", 0),
    ("http://orchestra.example.net/en/5", 0),
    ("https://physics.example.com/fr/233", 0),
    ("http://m.village-school.example.com/en/98", 0),
    ("https://blog.thimble.example.net/en/31", 0),
    ("", 0),
)

GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 14


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits (``name``, ``verdict``), else null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = [
        F.when(
            ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path),
            F.struct(
                F.lit(len(rule_host + rule_path)).alias("length"),
                F.lit(rule_host + rule_path).alias("name"),
                F.lit(verdict).alias("verdict"),
            ),
        )
        for verdict, rule_host, rule_path in rules
    ]
    return F.array_max(F.array(*fits))


def _grams(host: Column, path: Column) -> Column:
    """Distinct character n-grams of host and path, each marked by where it is from."""

    def of(text: Column, mark: str, size: int) -> Column:
        marked = F.concat(F.lit(mark), text, F.lit(mark))
        grams = F.transform(
            F.sequence(F.lit(1), F.length(marked) - (size - 1)), lambda at: F.concat(F.lit(mark), F.substring(marked, at, size))
        )
        return F.when(F.length(marked) >= size, grams).otherwise(F.array().cast("array<string>"))

    return F.array_distinct(F.concat(*(of(text, mark, size) for text, mark in ((host, "^"), (path, "~")) for size in GRAM_SIZES)))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the model on a small table of ``url`` and ``label`` (1: block)."""
    rows = labelled.select(
        _grams(url_host(F.col("url")), url_path(F.col("url"))).alias("grams"), F.col("label").cast("double")
    ).coalesce(1).cache()
    model = Pipeline(
        stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=BUCKETS, binary=True),
            LogisticRegression(maxIter=50, regParam=0.01, standardization=False),
        ]
    ).fit(rows)
    rows.unpersist()
    return model


def filter_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """Judge the URL of each page.

    Takes ``page_id`` and ``url`` and returns ``page_id``, ``host``, ``path``, ``rule`` (the
    longest that fits, else null), ``verdict`` (the rule's, else the model's) and
    ``block_score`` (the model's probability to block).

    A null URL, or one without ``://``, has an empty host and path and is left to the model.
    Repeated rows stay; other columns are ignored.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ready = parts.select(
        "*",
        matching_rule(F.col("host"), F.col("path"), rules).alias("fit"),
        _grams(F.col("host"), F.col("path")).alias("grams"),
    )
    scored = fit_url_model(labelled).transform(ready)
    model_verdict = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        F.element_at(vector_to_array("probability"), 2).alias("block_score"),
    )


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages of a corpus folder."""
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, label int")
    return filter_urls(read_table(spark, folder, "pages"), labelled)
