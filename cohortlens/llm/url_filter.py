"""URL filtering by rules and, where none fits, by a classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path.  It is trained on a small table of labelled URLs: the caller's, or the one
of ``labelled_urls``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.columns import ascii_lower, table

#: Words in hosts of gambling, drug, adult, advertising, fraud and spam sites.
BLOCKED_WORDS = """
casino poker betting bets slots jackpot lottery roulette gamble bingo pills viagra cialis pharma-discount steroids
weight-loss adult porn xxx sex nude escort camgirls hookup ads adserver ad-click tracker track-pixel popunder banner-ads
affiliate spam link-farm seo-links bulk-mail phishing malware keygen crack-download warez free-money win-prize payday
loan-fast get-rich replica-watch fake-id cheap-meds free-spins
""".split()
#: Words in hosts of ordinary sites.
ALLOWED_WORDS = """
news times herald journal university college school library museum science physics biology history archive weather
travel recipes cooking garden music concert theatre books publisher novel poetry city council government health-service
hospital clinic research institute football cycling running mountain river forest farming engineering software docs
developer forum community wiki encyclopedia dictionary language translation photo camera film review family parents
kitchen furniture house building energy transport railway airport hotel restaurant market bank insurance law court
economy finance energy-lab ocean climate animal veterinary chess puzzle craft design fashion art gallery
""".split()
#: Made-up addresses in the manner of gambling, drug, adult, advertising, fraud and piracy sites.
BLOCKED_URLS = """
https://www.royal-casino.example.com/bonus/free-spins
http://casino-nights.example.net/en/slots/212.html
https://poker-room.example.org/tournament/deposit-now
http://m.poker4cash.example/signup?ref=8812
https://free-bets.example.net/football/odds
http://www.livebetting.example.com/fr/promo/88
https://betwinner.example.org/jackpot/claim
https://mega-slots.example/en/play/slot-machine
http://slots-paradise.example.com/de/31
https://blog.jackpot-city.example.net/how-to-win-roulette
http://lottery-winner.example.org/claim-your-prize.html
https://roulette-system.example.com/es/777/
http://bingo-bonus.example.net/register/free-cash
https://www.gamble-online.example/casino/blackjack
http://cheap-pills.example.org/buy/viagra-online
https://viagra-store.example.com/en/order/100mg
http://www.cialis-discount.example.net/no-prescription
https://pills-express.example.com/de/216.html
http://online-meds.example/buy-cheap-pills
https://m.steroids-shop.example.org/fr/9
http://diet-pills.example.net/lose-weight-fast
https://weight-loss-miracle.example.com/order-now.html
http://buy-meds-cheap.example.org/en/55
https://www.adult-cams.example.com/live/girls
http://xxx-videos.example.net/watch/4411
https://free-porn.example.org/de/videos/12
http://hot-sex-chat.example/join
https://nude-gallery.example.com/en/8.html
http://escort-service.example.net/es/city/3
https://m.camgirls.example.org/xxx/free
http://adult-hookup.example.com/meet-singles-tonight
https://sexy-dating.example.net/fr/profile/90
https://ads.tracker.example.com/click?id=91827
http://adserver7.example.net/banner/468x60
https://pixel.ad-click.example.org/track/open.gif
http://www.popunder-ads.example.com/serve/js/11
https://click.affiliate-cash.example/redirect/778
http://banner-ads.example.net/en/impression/5
https://trk.adnetwork.example.org/de/redirect
http://bulk-mail.example.com/email-lists/buy
https://seo-links.example.net/buy-backlinks
http://link-farm.example.org/en/directory/404
https://cheap-backlinks.example.com/fr/order/2
http://spam-tools.example/bulk-sender/download
http://secure-login-verify.example.net/account/update-password
https://bank-verify-account.example.com/login/confirm
http://paypa1-login.example.org/en/verify.php
https://free-gift-card.example.net/claim/winner
http://win-prize-now.example.com/de/survey/31
https://you-won.example/claim-your-prize
http://free-iphone.example.org/es/winner/7
https://www.payday-loans.example.com/apply/fast-cash
http://fast-cash-loan.example.net/en/no-credit-check
https://instant-loan.example.org/fr/apply-now
http://get-rich-quick.example.com/secret-system
https://make-money-fast.example.net/en/work-from-home/12
http://crypto-doubler.example/deposit-now
https://bitcoin-profit.example.org/double-your-money
http://forex-profit.example.com/de/sign-up-bonus
http://keygen-download.example.net/crack/serial
https://warez-zone.example.org/full-version-crack
http://www.crack-serial.example.com/en/keygen/40
https://free-movies-torrent.example.net/download/hd-full
http://torrent-cracks.example/fr/22.html
https://replica-watches.example.org/buy/cheap-luxury
http://fake-rolex.example.com/en/replica/9
https://replica-handbags.example.net/es/discount-sale
http://fake-id-cards.example.org/order-now
https://essay-writers.example.com/buy-essay-cheap
http://cheap-followers.example.net/en/buy-likes
https://hacked-accounts.example/buy/premium
http://m.toolbar-install.example.org/download/setup.exe
https://pc-cleaner-free.example.com/de/download-now.exe
http://virus-alert.example.net/your-computer-is-infected
https://files.malware-host.example.org/payload/setup.exe
http://www.myblog.example.com/buy-viagra-online
https://forum.garage.example.net/casino-bonus-free-spins
http://photos.lakeside.example.org/xxx/porn-videos
https://shop.corner.example.com/replica-watches/sale
http://news7.example.net/payday-loans/apply-now
""".split()
#: Made-up addresses in the manner of ordinary sites.
ALLOWED_URLS = """
https://www.morning-news.example.com/politics/2021/city-budget
http://news.valley.example.net/en/article/212.html
https://herald.example.org/weather/storm-warning
http://m.daily-times.example/world/europe
https://journal-of-botany.example.net/volume/12/issue/3
http://www.physics-letters.example.com/fr/abstract/88
https://university.example.org/department/history
https://library.example/en/catalogue/rare-books
http://public-library.example.com/de/31
https://blog.science-museum.example.net/how-steam-engines-work
http://school-district.example.org/calendar.html
https://college-admissions.example.com/es/120/
http://biology-notes.example.net/lessons/cell-division
https://www.math-teacher.example/geometry/triangles
http://recipes.example.org/soup/lentil-and-carrot
https://home-cooking.example.com/en/bread/rye
http://www.kitchen-garden.example.net/planting-tomatoes
https://gardener.example.com/de/216.html
http://wild-flowers.example/meadow/seeds
https://m.bird-watching.example.org/fr/9
http://hiking-trails.example.net/mountain/north-ridge
https://river-walks.example.com/maps/lower-valley.html
http://travel-notes.example.org/en/55
https://www.railway-museum.example.com/visit/opening-hours
http://city-council.example.net/minutes/4411
https://health-service.example.org/de/clinics/12
http://hospital.example/departments/cardiology
https://weather-station.example.com/en/8.html
http://fire-brigade.example.net/es/city/3
https://m.local-history.example.org/archive/letters
http://family-doctor.example.com/appointments
https://parents-forum.example.net/fr/topic/90
https://docs.compiler.example.com/reference?id=91827
http://developer.example.net/guide/getting-started
https://wiki.open-maps.example.org/page/projections
http://www.software-forum.example.com/thread/sorting/11
https://code.toolkit.example/tutorial/778
http://dictionary.example.net/en/word/5
https://encyclopedia.example.org/de/volcano
http://language-school.example.com/grammar/verbs
https://poetry-review.example.net/spring-issue
http://book-club.example.org/en/reading/404
https://publisher.example.com/fr/novels/2
http://theatre.example/programme/autumn
http://chamber-music.example.net/concerts/tickets
https://art-gallery.example.com/exhibition/landscapes
http://film-archive.example.org/en/silent-era.html
https://photo-club.example.net/members/portfolio
http://football-league.example.com/de/results/31
https://chess-club.example/puzzles/endgame
http://cycling-team.example.org/es/stage/7
https://www.running-club.example.com/training/marathon
http://community-bank.example.net/en/branches
https://insurance-advice.example.org/fr/household
http://law-review.example.com/court-decisions
https://economy-today.example.net/en/labour-market/12
http://farmers-market.example/saturday
https://dairy-farm.example.org/our-cows
http://forest-research.example.com/de/tree-rings
http://bridge-engineering.example.net/steel/arches
https://climate-data.example.org/temperature-series
http://www.ocean-lab.example.com/en/tides/40
https://energy-agency.example.net/report/solar-power
http://house-builders.example/fr/22.html
https://furniture-maker.example.org/oak/tables
http://pottery-workshop.example.com/en/glazes/9
https://knitting-patterns.example.net/es/winter-socks
http://animal-shelter.example.org/adopt-a-dog
https://veterinary-clinic.example.com/vaccination
http://astronomy-club.example.net/en/saturn-rings
https://blog.hartwin.example/en/78
http://m.lorrin.example.org/de/606
https://www.thessal.example.com/fr/839.html
http://rethan.example.net/en/930
https://blog.andrith.example.org/es/231
http://www.orlen.example.com/about/our-team
https://forum.garage.example.net/engine-repair
http://photos.lakeside.example.org/sunrise/album
https://shop.corner.example.com/stationery/notebooks
http://news7.example.net/schools/exam-results
""".split()
#: Share of blocked addresses that the classifier expects; a labelled table holds far more of them than the web does.
BLOCKED_SHARE = 0.2
HASH_BUCKETS = 1 << 16
GRAMS = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return f"{self.host}{self.path}"


RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(str(r)), str(r)))
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url`` and ``blocked`` (0 or 1): a small table to start from; one of your own can take its place.

    It holds whole addresses, and each word in a host and in a path, with the same surroundings for both classes.
    """
    around = ("https://www.{}.com/en/12", "http://{}.net/de/345.html", "https://blog.{}.org/fr/6", "http://m.my-{}.net/es/78/",
              "https://example.com/{}", "http://www.example.org/blog/{}/9.html", "https://m.example.net/en/{}-3")
    rows = [
        (url, blocked)
        for blocked, urls, words in ((1.0, BLOCKED_URLS, BLOCKED_WORDS), (0.0, ALLOWED_URLS, ALLOWED_WORDS))
        for url in [*urls, *(around[(i + j) % 7].format(word) for i, word in enumerate(words) for j in (0, 2, 4))]
    ]
    return spark.createDataFrame(rows, "url string, blocked double")


def _grams(text: Column, mark: str) -> Column:
    chars = F.filter(F.split(text, ""), lambda c: c != "")

    def of_length(n: int) -> Column:
        grams = F.transform(F.sequence(F.lit(1), F.size(chars) - n + 1), lambda i: F.concat(F.lit(mark), F.array_join(F.slice(chars, i, n), "")))
        return F.when(F.size(chars) >= n, grams).otherwise(F.array().cast("array<string>"))

    return F.concat(*[of_length(n) for n in GRAMS])


def _featured(urls: DataFrame) -> DataFrame:
    grams = urls.withColumn("grams", F.concat(_grams(F.concat(F.lit("."), F.col("host"), F.lit(".")), "h"), _grams(F.col("path"), "p")))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=HASH_BUCKETS, binary=True).transform(grams)


def fit_url_classifier(labelled: DataFrame, blocked_share: float = BLOCKED_SHARE) -> LogisticRegressionModel | None:
    """Fit on ``url`` and ``blocked``; None if the usable rows have no two classes.

    Rows are weighted so that blocked ones have the given share, whatever their number.
    An address unlike all labelled ones is therefore allowed.
    """
    usable = labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
    counts = {r.blocked: r["count"] for r in usable.groupBy(F.col("blocked").cast("double").alias("blocked")).count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("blocked") == 1, blocked_share / counts[1.0]).otherwise((1 - blocked_share) / counts[0.0])
    rows = usable.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("blocked").cast("double").alias("blocked"), weight.alias("weight"))
    return LogisticRegression(labelCol="blocked", weightCol="weight", regParam=0.01, maxIter=60).fit(_featured(rows))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel | None, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_probability`` of every row.

    A rule decides before the classifier does.  Without a classifier, what no
    rule fits is allowed.  Null urls and those without ``://`` have an empty host
    and path, and are judged like all others.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    if model is None:
        judged = urls.withColumn("blocked_probability", F.lit(0.0))
    else:
        judged = model.transform(_featured(urls)).withColumn("blocked_probability", vector_to_array("probability")[1])
    judged = judged.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("blocked_probability") > 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fits.rule", F.coalesce("fits.verdict", own).alias("verdict"), "blocked_probability")


def url_report(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """The verdict for every page of the folder; ``labelled`` has ``url`` and ``blocked`` to learn from."""
    model = fit_url_classifier(labelled_urls(spark) if labelled is None else labelled)
    return judge_urls(table(spark, folder, "pages"), model)
