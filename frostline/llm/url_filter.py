"""Allow or block web addresses: rules first, then a word model of host and path.

Host names often run words together. A unigram Viterbi search splits them at the most probable
places, and multinomial naive Bayes scores the words of host and path. How common words are, and
which class they speak for, is counted over all given pages; a short list of seed words starts it.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.session import cut_lineage

#: Seeds of addresses to block: gambling, drugs, adult content, adverts, fraud, malware.
BLOCKED_WORDS = """
casino casinos poker slots jackpot betting bets gamble gambling roulette blackjack wager bookmaker
pills viagra cialis steroids porn xxx adult nude escorts ads adserver popup clickbait doubleclick
spam scam scams payday giveaway phishing malware warez keygen torrents
"""

#: Seeds of addresses to allow: publishing, learning, public life.
ALLOWED_WORDS = """
news wiki docs journal magazine press school university college library science research learning education
museum government hospital health weather encyclopedia community charity church
"""

#: Log odds that a seed word speaks for its class, before any page is read.
SEED_WEIGHT = 3.0
#: Different blocked seeds in a text from which on the page speaks for blocking.
TEXT_SEEDS = 3
#: Hosts that the prior weight of a word is worth.
PRIOR_HOSTS = 10.0
#: Least share of all occurrences of a learned word, which bounds their number by 500,000.
RAREST_SHARE = 2e-6
#: Occurrences that the words known beforehand are worth.
BASE_COUNT = 1e6

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host after the first `://`, ASCII-lower-cased, and path; empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, "^([^/?#]*)", 1)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _LETTERS, _LETTERS.lower()), path


def _matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path, or null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith("." + host)
        chosen = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(chosen)
    return chosen


class AddressModel:
    """Splits names into words by how common these are, and adds up what the words speak for."""

    #: Log probability of a run of letters that is no word: its start, and each of its letters.
    UNKNOWN_START, UNKNOWN_LETTER = -10.0, -2.0

    def __init__(self, counts: dict[str, float], weights: dict[str, float], prior_blocked: float = 0.1):
        total = sum(counts.values())
        self.log_word = {w: math.log(n / total) for w, n in counts.items()}
        self.longest = max(map(len, counts), default=1)
        self.weights = weights
        self.prior = math.log(prior_blocked) - math.log(1 - prior_blocked)

    def split(self, name: str) -> list[str]:
        """Most probable words of a run of letters; letters that fit no word stay together."""
        best = [(0.0, 0, True)] + [(-math.inf, 0, True)] * len(name)
        for end in range(1, len(name) + 1):
            # One more letter of an unknown run, which starts here or goes on.
            score, _, known = best[end - 1]
            unknown = score + self.UNKNOWN_LETTER + (self.UNKNOWN_START if known else 0.0)
            options = [(unknown, end - 1, False)]
            for start in range(max(0, end - self.longest), end):
                if (log_word := self.log_word.get(name[start:end])) is not None:
                    options.append((best[start][0] + log_word, start, True))
            best[end] = max(options)
        words, end, run = [], len(name), ""
        while end:
            _, start, known = best[end]
            if known:
                words += [run] * bool(run) + [name[start:end]]
                run = ""
            else:
                run = name[start:end] + run
            end = start
        return (words + [run] * bool(run))[::-1]

    def words(self, host: str, path: str) -> list[str]:
        """Words of host and path, run-together names split."""
        return [w for run in re.findall(r"[a-z]+", f"{host} {path}".lower()) for w in self.split(run)]

    def log_odds(self, host: str, path: str) -> float:
        """Log odds of blocking; a word counts once, and words never seen say nothing."""
        return self.prior + sum(self.weights.get(w, 0.0) for w in set(self.words(host, path)))


def common_words(vocabulary_file: str) -> list[str]:
    """Whole ASCII words of a tokenizer file with word ends, the most common first."""
    with open(vocabulary_file, encoding="utf-8") as file:
        ids = json.load(file)["model"]["vocab"]
    words = ((i, token.removesuffix("</w>")) for token, i in ids.items() if token.endswith("</w>"))
    return [w for _, w in sorted(words) if re.fullmatch("[a-z]{2,}", w)]


def seed_model(common: list[str] | None = None) -> AddressModel:
    """Model of the seed words alone; `common` words, the most common first, help to split names."""
    seeds = _seed_weights()
    counts = dict.fromkeys([*seeds, "www", "com", "org", "net"], 1.0)
    for rank, word in enumerate(common or [], 1):
        counts[word] = counts.get(word, 0.0) + BASE_COUNT / (rank + 10)
    return AddressModel(counts, seeds)


def _seed_weights() -> dict[str, float]:
    return dict.fromkeys(BLOCKED_WORDS.split(), SEED_WEIGHT) | dict.fromkeys(ALLOWED_WORDS.split(), -SEED_WEIGHT)


def _page_words(html: Column) -> Column:
    """Lower-case words of a page's text, in time linear in its length however broken the markup."""
    parts = F.split(html, r"(?i)<(?=/?(?:script|style)\b)")
    shown = F.array_join(F.filter(parts, lambda part: ~part.rlike(r"^(?i)(?:script|style)\b")), "<")
    return F.split(F.lower(F.regexp_replace(shown, r"<[^<>]*>?|&#?\w+;", " ")), r"[^\p{L}]+")


def learn_address_model(pages: DataFrame, start: AddressModel, url_col: str = "url", html_col: str = "html") -> AddressModel:
    """Count words over all addresses and texts of `pages`, and learn what they speak for.

    A page speaks for blocking if `start` blocks its address, or if its text holds at least
    `TEXT_SEEDS` different blocked seeds and more of them than allowed ones. A word's weight is
    how much likelier hosts with such pages use it than other hosts, so one large host counts once.
    Its weight in `start` is the prior, worth `PRIOR_HOSTS` hosts. Words rarer than `RAREST_SHARE` of
    all occurrences are left out, so the model never has more than 1 / `RAREST_SHARE` learned words.
    Null addresses and pages count as empty; without pages the result behaves as `start`.
    """

    @F.pandas_udf("blocked boolean, words array<string>")
    def by_address(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [(start.log_odds(h, p) > 0, start.words(h, p)) for h, p in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["blocked", "words"])

    def seeds_in(words: str, listed: str) -> Column:
        return F.size(F.array_intersect(words, F.array(*map(F.lit, listed.split()))))

    host, path = _host_and_path(F.coalesce(F.col(f"`{url_col}`").cast("string"), F.lit("")))
    text = F.coalesce(F.col(f"`{html_col}`").cast("string"), F.lit(""))
    bad, good = seeds_in("text", BLOCKED_WORDS), seeds_in("text", ALLOWED_WORDS)
    uses = (
        pages.select(host.alias("host"), path.alias("path"), _page_words(text).alias("text"))
        .select("host", "text", by_address("host", "path").alias("address"))
        .select(
            "host",
            (F.col("address.blocked") | ((bad >= TEXT_SEEDS) & (bad > good))).alias("blocked"),
            F.concat(F.array(F.lit("")), "text", "address.words").alias("words"),  # "" counts the hosts
        )
        .select("host", "blocked", F.explode("words").alias("word"))
        .where(F.col("word").rlike("^([a-z]{2,24})?$"))
        .groupBy("word", "host")
        .agg(F.count("*").alias("n"), F.max("blocked").alias("blocked"))
    )
    by_word = uses.groupBy("word").agg(F.sum("n").alias("n"), F.count_if("blocked").alias("bad"), F.count_if(~F.col("blocked")).alias("good"))
    by_word = cut_lineage(by_word)
    hosts = by_word.where("word = ''").first()
    base = (hosts.bad + 1) / (hosts.good + 9) if hosts else 1 / 9
    by_word = by_word.where("word <> ''")
    total = by_word.agg(F.sum("n")).first()[0] or 0
    counts = {w: BASE_COUNT * math.exp(p) for w, p in start.log_word.items()}
    weights = dict(start.weights)
    for word, n, bad_hosts, good_hosts in by_word.where(F.col("n") >= total * RAREST_SHARE).toPandas().itertuples(index=False):
        counts[word] = counts.get(word, 0.0) + n
        odds = base * math.exp(start.weights.get(word, 0.0))
        share = odds / (1 + odds)
        weights[word] = math.log((bad_hosts + PRIOR_HOSTS * share) / (good_hosts + PRIOR_HOSTS * (1 - share)) / base)
    return AddressModel(counts, weights)


def judge_addresses(pages: DataFrame, rules: dict[str, str], model: AddressModel | None = None, url_col: str = "url") -> DataFrame:
    """`pages` with columns host, path, rule and verdict (`allow` or `block`).

    A rule `host/path` covers the host and its subdomains where the address's path starts with the
    rule's path; the longest rule that fits decides. Without one the word model does, by default that
    of the seed words. A null address has empty host and path and is allowed. Input columns with the
    names of results are replaced.
    """
    model = model or seed_model()

    @F.pandas_udf("boolean")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        score = lru_cache(maxsize=100_000)(model.log_odds)
        return pd.Series([score(h, p) > 0 for h, p in zip(hosts, paths)], dtype=bool)

    results = ("host", "path", "rule", "verdict")
    row = F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row")
    host, path = _host_and_path(F.col("url"))
    found = (
        pages.select(row, F.col(f"`{url_col}`").cast("string").alias("url"))
        .select("row", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
        .select("*", _matching_rule(rules).alias("rule"))
    )
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_model = F.when(blocked("host", "path"), "block").otherwise("allow")
    return found.select("*", F.coalesce(by_rule, by_model).alias("verdict")).select(
        *(F.col(f"row.`{c}`") for c in pages.columns if c not in results), *results
    )
