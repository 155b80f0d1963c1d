"""URL verdicts: host and path rules first, then a logistic regression on character n-grams.

The regression learns from a small table of labelled URLs. A hand-labelled one comes
with this module; it tells advertising, tracking, adult, gambling and piracy hosts and
paths from ordinary ones, so that those with similar names are judged alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.batches import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (verdict, host, start of the path): a rule holds for its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Probability from which the model blocks a URL; below it there is too little to go by.
BLOCK_FROM = 0.8

# Hand-labelled hosts and paths, all invented. A URL is blocked for its host or for its path.
BLOCKED_HOSTS = """
    ads.example.org ads-network.example.com adserver.sample.net www.adclick.org banner-ads.example.net m.ads-pop.org
    track.example.net tracker.sample.com click-track.example.com www.trackpixel.net
    adult.example.com adult-video.example.org www.adultchat.net m.adult-cam.com xxx.example.net www.sex-x.org porn.sample.com
    casino.example.org online-casino.net www.casinobet.com bet-poker.example.net free-spins.sample.org
    warez.example.net torrent.sample.com www.crackz.org spam.example.org cheap-pills.example.com www.pills-x.net
""".split()
ALLOWED_HOSTS = """
    www.example.org example.com blog.example.net m.example.com news.example.org www.sample.net sample.com blog.sample.org
    library.example.net museum.sample.org www.cityschool.com garden.example.com recipes.sample.net m.weather.org
    www.history.example.net science.example.org blog.travel.com music.sample.org www.theatre.net health.example.com
    docs.sample.com wiki.example.org m.sports.example.net www.university.org shop.example.com books.sample.net
    www.radio.example.com maps.example.org
""".split()
BLOCKED_PATHS = """
    /ads/banner.gif /ads/click.js /ads/ /en/ads/top /adserver/click /banner-ads/top.js /track/pixel.gif /tracker/click
    /adult/videos /en/adult/ /porn/video.html /porn /xxx/pictures /xxx/ /sex/chat /adult-cam/live
    /casino/slots /online-casino/ /casino /en/casino/ /poker/bet /free-spins/ /betting/poker.html
    /warez/download.zip /torrent/films /torrents/ /crack/serial.txt /spam/ /cheap-pills/order /pills/buy
""".split()
ALLOWED_PATHS = """
    / /en/12 /de/345.html /es/67/ /fr/890 /en/8731 /en/409.html /de/2094 /es/5518.html /fr/3620 /about /contact.html
    /news/2021/weather /en/news/34 /blog/garden/56 /blog /products/shoes/78.html /wiki/history /recipes/bread
    /images/logo.gif /static/main.js /download/manual.zip /library/books/9 /videos/lesson/21 /pictures/museum /music/live
    /shop/order /buy/tickets /films/43 /chat/help /school/science.html /health/advice/65 /address /uploads/87 /threads/ /heads/ /top/stories
    /sports/tennis /travel/maps.txt /click/here
""".split()


def hand_labelled(spark: SparkSession) -> DataFrame:
    """(url, blocked) of the hand-labelled hosts and paths.

    Every allowed host comes with every allowed path. Blocked hosts and paths come with some
    ordinary ones and with each other, so that most labelled URLs are allowed, as most URLs are.
    """
    def some(values: list[str], at: int, count: int) -> list[str]:
        return [values[(5 * at + more) % len(values)] for more in range(count)]

    allowed = [host + path for host in ALLOWED_HOSTS for path in ALLOWED_PATHS]
    blocked = [host + path for at, host in enumerate(BLOCKED_HOSTS) for path in some(ALLOWED_PATHS, at, 8)]
    blocked += [host + path for at, path in enumerate(BLOCKED_PATHS)
                for host in some(ALLOWED_HOSTS, at, 12) + some(BLOCKED_HOSTS, at, 2)]
    return spark.createDataFrame([(f"https://{url}", verdict) for verdict, urls in enumerate((allowed, blocked)) for url in urls],
                                 "url string, blocked int")


def url_host(url: Column) -> Column:
    """The text after the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The text after the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits as struct(verdict, rule), or null; of equally long ones the first given."""
    longest_first = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    chosen = F.lit(None)
    for verdict, rule_host, rule_path in reversed(longest_first):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"),
                                       F.lit(rule_host + rule_path).alias("rule"))).otherwise(chosen)
    return chosen


def character_ngrams(host: Column, path: Column, size: int = 4) -> Column:
    """The n-grams of `^host$` and of `^path$`, marked apart; shorter texts give themselves."""
    def grams(text: Column, mark: str) -> Column:
        framed = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - size + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.concat(F.lit(mark), F.substring(framed, start, F.lit(size))))

    return F.concat(grams(host, "h"), grams(path, "p"))


def train_url_model(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel | None:
    """A logistic regression over hashed n-grams, from `labelled` (host, path, blocked as 0.0 or 1.0).

    Returns None when the labels do not hold both classes.
    """
    if labelled.select("blocked").where(F.col("blocked").isNotNull()).distinct().count() < 2:
        return None
    rows = labelled.select(character_ngrams(F.col("host"), F.col("path")).alias("ngrams"), "blocked")
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="ngram_counts", numFeatures=buckets, binary=True),
        LogisticRegression(featuresCol="ngram_counts", labelCol="blocked", regParam=0.01, maxIter=30,
                           threshold=BLOCK_FROM),
    ]).fit(rows.where(F.col("blocked").isNotNull()))


def judge_urls(pages: DataFrame, rules=RULES, labelled: DataFrame | None = None,
               max_labelled: int = 5_000) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of `pages` (page_id, url).

    `verdict` is the longest fitting rule's, else the model's. The model learns
    from `labelled` (url, blocked), by default from the hand-labelled ones; at most
    `max_labelled` distinct ones, a fixed pseudo-random choice. Without labels of
    both kinds, URLs that no rule fits are allowed. A null url, or one without
    `://`, has an empty host and path and is judged like any other. Repeated rows
    each give a row; other columns are not read.
    """
    parts = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
             .withColumn("decided", matching_rule(F.col("host"), F.col("path"), rules)))
    labelled = hand_labelled(pages.sparkSession) if labelled is None else labelled
    examples = labelled.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                               F.col("blocked").cast("double").alias("blocked"))
    examples = examples.distinct().orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_labelled)
    model = train_url_model(examples)
    if model is None:
        judged = parts.withColumn("prediction", F.lit(0.0))
    else:
        judged = model.transform(parts.withColumn("ngrams", character_ngrams(F.col("host"), F.col("path"))))
    by_model = F.when(F.col("prediction") == 1.0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("decided.rule").alias("rule"),
                         F.coalesce("decided.verdict", by_model).alias("verdict"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on every url of the pages table under RULES."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
