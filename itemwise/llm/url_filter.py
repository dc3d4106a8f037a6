"""URL filter: domain rules first, then a word model for addresses that no rule covers.

Host names and paths often join several words. A unigram Viterbi search splits each name in them
into its most probable words, counted over the visible text of all pages, and a multinomial naive
Bayes model trained on lists of site names scores these words together.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Collection, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemwise.operators.joins import checkpointed, join_measured

#: (verdict, host and path prefix); a rule also covers the host's subdomains.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
         ("allow", "org/fr/")]

#: Names of sites that a text corpus should not take from, in words.
UNWANTED_NAMES = """
adult videos, adult dating, adult toys, adult chat, adult movies, live sex, sex chat, sex videos, sex dating
porn tube, porn videos, free porn, xxx movies, xxx tube, hot cams, live cams, cam girls, nude girls
nude pics, escort service, escort girls, erotic stories, fetish club, hookup tonight, milf tube
online casino, casino bonus, casino royal, vip casino, casino slots, best bets, sports bets, bets online
sports betting, betting tips, betting odds, poker bonus, poker room, slots jackpot, jackpot city
mega jackpot, lucky spin, spin win, win cash, win big, win prizes, roulette table, bingo bonus
gambling online, lottery winner, bookmaker odds, blackjack online
diet pills, sleeping pills, pills online, pills shop, cheap meds, cheap viagra, cheap watches
cheap replica, buy viagra, buy cialis, online pharmacy, discount meds, discount viagra, weight loss
keto diet, steroids shop, male enhancement, miracle cure
spam mail, spam bot, spam network, mass spam, link farm, content farm, click farm, seo links
seo backlinks, buy backlinks, buy followers, buy likes, traffic exchange, free traffic, bot traffic
ads server, ads network, pop ads, banner ads, ads click, click ads, ad server, ad network, ad click
click tracker, pixel tracker, track clicks, track pixel, popup banner, affiliate clicks, doubleclick
free crack, crack serial, keygen serial, warez torrents, free torrents, cracked games, free money
free cash, free gift cards, free iphone, free spins, free bonus, easy money, fast cash, payday loans
quick loans, bad credit loans, crypto doubler, forex signals, binary options, replica watches
fake passports, fake diplomas, essay writers, phishing kit, malware download, hacked accounts
"""

#: Names of ordinary sites, in words; among them some that contain an unwanted word by chance.
WANTED_NAMES = """
daily news, city times, weather report, science journal, history museum, public library, evening post
state university, open course, math forum, language school, book review, poetry archive, world news
garden club, cooking recipes, travel guide, mountain hiking, bird watch, music theory, chess club
software docs, code blog, linux help, data portal, health service, medical center, city hospital
city council, town hall, law review, parliament records, film archive, art gallery, photo blog
free library, free encyclopedia, free software, online dictionary, online course, online journal
cheap flights, cheap hotels, free fonts, free recipes, diet advice, healthy diet
track and field, race track, farm market, family farm, organic farm, farm shop, wind farm, dairy farm
adult education, student chat, book shop, music shop, coffee shop, school network, research network
sports club, sports news, football club, swimming club, running club, rail network, hotel guide
high school, primary school, art school, community college, institute of physics, national park
animal rescue, car repair, bike shop, wine bar, tea room, bakery, kitchen garden, home design
church, charity, foundation, theatre, orchestra, observatory, planetarium, aquarium, zoo
bank, insurance, credit union, student loans, post office, job center, real estate, architects
essex, sussex, middlesex, wessex, unisex, scunthorpe, analytics, therapist, winter, winner, window
windows, winchester, darwin, edwin, baldwin, twin, spinning, camera, campus, camping, camp, cambridge
roads, heads, leads, beads, threads, downloads, uploads, alphabets, tibet, diabetes, sextant, soundtrack
"""

MAX_LABEL = 63  # letters that a part of a host name may have by the rules of domain names
MAX_WORD = 24

MIN_PART = 3  # shorter words than this occur in many longer ones by chance

#: What readers of a page do not see, and addresses such as ``www.example.com/a`` in its text.
_NOT_PROSE = (r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"
              r"|\b[\w-]++[.:/@]++\w[\w.:/@?=&%#-]*+")

_WORD = re.compile("[a-z]+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both are empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits as ``struct<verdict, rule>``, else null."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        domain, slash, prefix = rule.partition("/")
        fits = (host == domain) | host.endswith("." + domain)
        found = F.when(fits & path.startswith(slash + prefix),
                       F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))
                       ).otherwise(found)
    return found


def train_words(unwanted: str = UNWANTED_NAMES, wanted: str = WANTED_NAMES) -> dict[str, float]:
    """Log-odds of each trained word for unwanted sites, with add-one smoothing.

    Words seen in neither class say nothing and count 0.
    """
    bad, good = (Counter(_WORD.findall(names)) for names in (unwanted, wanted))
    known = bad.keys() | good.keys()
    n_bad, n_good = (sum(c.values()) + len(known) for c in (bad, good))
    return {w: math.log((bad[w] + 1) / n_bad) - math.log((good[w] + 1) / n_good) for w in known}


def _most_probable(name: str, counts: Mapping[str, int], total: int,
                   but: str | None = None) -> list[str]:
    """The most probable words that spell ``name``, with ``but`` taken for an unknown one."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - MAX_WORD), end):
            word = name[start:end]
            seen = counts.get(word, 0) if word != but else 0
            cost = (math.log(total / seen) if seen
                    else math.log(total) + (end - start) * math.log(10))
            options.append((best[start][0] + cost, start))
        best.append(min(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def split_name(name: str, counts: Mapping[str, int], total: int,
               trained: Collection[str] = ()) -> list[str]:
    """The most probable words that spell ``name``; unknown ones cost more per letter.

    Texts also mention joined names as if they were words. A counted word is therefore split
    further if it is joined from words that are each ``trained`` or more frequent than itself.
    """
    words = []
    for word in _most_probable(name, counts, total):
        parts = [word]
        if word in counts and word not in trained:
            parts = _most_probable(word, counts, total, but=word)
        if len(parts) > 1 and all(
                p in trained or len(p) >= MIN_PART and counts.get(p, 0) > counts[word]
                for p in parts):
            words += [w for p in parts for w in split_name(p, counts, total, trained)]
        else:
            words.append(word)
    return words


def name_words(names: DataFrame, texts: DataFrame, trained: dict[str, float]) -> DataFrame:
    """``name, words`` for distinct ``names``, split by word counts over all ``texts``.

    ``texts`` have a ``text`` and the names of their ``own`` host, which are not counted in it.

    Only the counts of words that occur inside some name are brought together with it, so
    neither the vocabulary nor the names have to fit in one place.
    """
    spark = names.sparkSession
    prose = F.lower(F.regexp_replace("text", _NOT_PROSE, " "))
    words = texts.select("own", F.explode(F.split(prose, "[^a-z]+")).alias("word"))
    counted = words.where(F.length("word").between(1, MAX_WORD)
                          & ~F.array_contains("own", F.col("word"))).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    # The trained words (a short constant list) are words of the language in any case.
    known = spark.createDataFrame([(w, 1) for w in sorted(trained)], "word string, n long")
    counted = checkpointed(counted.unionByName(known).groupBy("word").agg(F.sum("n").alias("n")))
    total = counted.agg(F.sum("n")).first()[0]

    start = F.explode(F.sequence(F.lit(1), F.length("name")))
    size = F.explode(F.sequence(F.lit(1), F.least(F.lit(MAX_WORD),
                                                  F.length("name") - F.col("start") + 1)))
    parts = (names.withColumn("start", start)
             .withColumn("size", size)
             .select("name", F.expr("substring(name, start, size)").alias("word")).distinct())
    found = parts.join(counted, "word").groupBy("name").agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))

    @F.pandas_udf("array<string>")
    def split(name: pd.Series, words: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([split_name(x, dict(zip(w, c)), total, trained)
                          for x, w, c in zip(name, words, counts)])

    return found.select("name", split("name", "words", "counts").alias("words"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               unwanted: str = UNWANTED_NAMES, wanted: str = WANTED_NAMES) -> DataFrame:
    """``page_id, host, path, rule, verdict, odds`` for every page.

    ``odds`` are the log-odds of an unwanted site, with both kinds equally likely at first, and
    decide where no rule fits; an address of unknown words only is allowed, and parts too long
    for a domain name say nothing. The model learns from
    the names of ``unwanted`` and ``wanted`` sites, given in words. A null url or one without
    ``://`` has an empty host and path and is allowed. Repeated rows are judged each; a table
    without rows gives none.
    """
    trained = train_words(unwanted, wanted)
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    def labels(host: Column) -> Column:
        # The last label, such as com, is not a name.
        return F.regexp_extract_all(F.regexp_replace(host, r"\.[^.]*$", ""), F.lit("[a-z]+"),
                                    F.lit(0))

    path_names = F.regexp_extract_all(F.lower("path"), F.lit("[a-z]+"), F.lit(0))
    # Each distinct host and path is one row, however many pages have it.
    names = checkpointed(
        urls.select(F.lit("host").alias("part"), F.col("host").alias("value")).distinct()
        .select("part", "value", F.explode(labels(F.col("value"))).alias("name"))
        .where(F.length("name") <= MAX_LABEL)
        .unionByName(urls.select("path").distinct().select(
            F.lit("path").alias("part"), F.col("path").alias("value"),
            F.explode(path_names).alias("name"))))
    words = name_words(names.select("name").distinct(),
                       pages.select(F.col("html").alias("text"), labels(host).alias("own")), trained)

    @F.pandas_udf("double")
    def word_odds(words: pd.Series) -> pd.Series:
        return pd.Series([float(sum(trained.get(w, 0.0) for w in own)) for own in words])

    # Most names have no trained word: only the others go back to the addresses.
    telling = words.select("name", word_odds("words").alias("_odds")).where("_odds != 0")
    odds = checkpointed(join_measured(names, telling, "name").groupBy("part", "value")
                        .agg(F.sum("_odds").alias("_odds")))

    def odds_of(part: str) -> DataFrame:
        return odds.where(F.col("part") == part).select(
            F.col("value").alias(part), F.col("_odds").alias(f"_{part}_odds"))

    judged = join_measured(join_measured(urls, odds_of("host"), "host", "left"),
                           odds_of("path"), "path", "left")
    return (judged.withColumn("odds", F.coalesce("_host_odds", F.lit(0.0))
                              + F.coalesce("_path_odds", F.lit(0.0)))
            .withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("odds") > 0, "block")
                               .otherwise("allow")).alias("verdict"), "odds"))
