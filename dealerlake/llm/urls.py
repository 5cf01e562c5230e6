"""Which web pages to crawl or keep, judged by their address.

A short list of host and path rules decides first. Every other address is
judged by association rules: from labelled addresses, FP-growth mines which
combinations of tokens come with "block" or "allow". Rules with too little
support or confidence are pruned, and the rest are matched through an index
from one of each rule's tokens to the rule.

Everything runs as column expressions, joins and Spark's FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import read_source

MIN_SUPPORT = 0.003  # about half the addresses that each word is in
MIN_CONFIDENCE = 0.9
MAX_RULES = 1000   # host and path rules; they are compared in turn, so the list must be short

# (verdict, host/path): fits the host, its subdomains, and paths that start alike.
HOST_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)

# What editors look for in addresses: words of unwanted sites by kind, and of
# ordinary ones. Labelled addresses are made of them, and of words that both use.
UNWANTED_WORDS = """\
gambling: casino casinos bet bets betting gambling poker slots jackpot roulette blackjack bookmaker lotto bingo
adult: adult xxx porn porno sex sexy erotic escort escorts nude cams hentai milf
pills: pills viagra cialis levitra steroids pharmacy4u slimming
advertising: ads adserver adservice banner banners popunder tracker tracking doubleclick pixel
links: spam linkfarm backlinks backlink seo pbn
piracy: warez crack cracked keygen nulled torrent torrents serialz
money: payday forex getrich bitcoindoubler moneyfast
fraud: phishing malware trojan fakeid replica replicas
"""
ORDINARY_WORDS = """\
places: city museum library park school university hospital harbour village station
topics: news weather science physics history garden roses recipes bread travel alps sports music health sleep books
work: shop farm bank office research jobs company studio law energy software docs support download
people: forum community family club church team friends kids art photos
"""
SHARED_WORDS = "free best online win cheap big top buy play bonus my new order x club24 page"
ADDRESS_FRAMES = """\
http://{word}.test/
http://www.{word}.test/en/{shared}
https://{word}-{shared}.test/de
http://{shared}-{word}.test/fr/1
http://m.{shared}.{word}.test/es?page=2
http://blog.{word}{digit}.test/{word}/{shared}
"""


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path); both empty for a null address or one without "://"."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def tokens(url: Column) -> Column:
    """The different runs of letters and digits behind "://", lower case."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[^:/?#]*://", "")
    return F.array_remove(F.array_distinct(F.split(F.lower(rest), r"[^\p{L}\p{N}]+")), "")


def host_rule(host: Column, path: Column, rules: tuple = HOST_RULES) -> Column:
    """The longest fitting (verdict, rule) as a struct, or null."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} host rules")
    found = None
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0] != "block", r[1])):
        site, _, rest = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{rest}")
        value = F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
        found = F.when(fits, value) if found is None else found.when(fits, value)
    return found


def labelled_urls(spark: SparkSession, unwanted: str = UNWANTED_WORDS, ordinary: str = ORDINARY_WORDS,
                  shared: str = SHARED_WORDS, frames: str = ADDRESS_FRAMES) -> DataFrame:
    """(url, verdict): each word in every frame, with each of the shared words."""

    def words(listing: str) -> Column:
        return F.split(F.lit(" ".join(line.split(": ")[1] for line in listing.strip().splitlines())), " ")

    rows = (spark.range(1).select(F.explode(F.create_map(F.lit("block"), words(unwanted), F.lit("allow"), words(ordinary)))
                                  .alias("verdict", "words"))
            .select("verdict", F.explode("words").alias("word"))
            .select("*", F.posexplode(F.split(F.lit(shared), " ")).alias("digit", "shared"))
            .select("*", F.explode(F.split(F.lit(frames.strip()), "\n")).alias("url")))
    url = F.col("url")
    for name in ("word", "shared", "digit"):
        url = F.replace(url, F.lit(f"{{{name}}}"), F.col(name).cast("string"))
    return rows.select(url.alias("url"), "verdict").distinct()


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, verdict, confidence, support) of the token combinations that tell a verdict."""
    baskets = labelled.where(F.col("verdict").isin("block", "allow")).select(
        F.concat(tokens(F.col("url")), F.array(F.concat(F.lit("verdict="), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    told = F.col("consequent").getItem(0)
    return model.associationRules.where(told.startswith("verdict=")).select(
        F.col("antecedent").alias("tokens"), F.substring(told, 9, 5).alias("verdict"), "confidence", "support")


def judge_by_tokens(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, verdict) for each different url that a mined rule fits.

    The rule with the highest confidence, then support, decides; block wins ties.
    """
    index = rules.select(F.array_min("tokens").alias("token"), F.col("tokens").alias("needed"),
                         "verdict", "confidence", "support")
    read = urls.select("url").distinct().select("url", tokens(F.col("url")).alias("tokens"))
    met = read.select("url", "tokens", F.explode("tokens").alias("token")).join(index, "token").where(
        F.size(F.array_except("needed", "tokens")) == 0)
    return met.groupBy("url").agg(F.max(F.struct("confidence", "support", "verdict")).alias("best")).select(
        "url", F.col("best.verdict").alias("verdict"))


def judge(pages: DataFrame, labelled: DataFrame, rules: tuple = HOST_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of `pages`.

    An address that neither a host rule nor a mined rule fits is allowed,
    as are null ones.
    """
    host, path = address_parts(F.col("url"))
    read = pages.select("page_id", F.col("url").cast("string").alias("url")).select(
        "page_id", "url", host.alias("host"), path.alias("path"))
    ruled = read.withColumn("fit", host_rule(F.col("host"), F.col("path"), rules))
    open_urls = ruled.where(F.col("fit").isNull() & F.col("url").isNotNull())
    mined = judge_by_tokens(open_urls, mine_rules(labelled)).select(
        F.col("url").alias("_url"), F.col("verdict").alias("_verdict"))
    return ruled.join(mined, F.col("url").eqNullSafe(F.col("_url")), "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return judge(read_source(spark, tables_dir, "pages"), labelled_urls(spark))
