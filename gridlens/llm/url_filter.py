"""URL filter: names run together in hosts are split into words, and a naive Bayes model judges hosts and paths by those words.

Words and their frequencies come from the texts of the crawled pages. No labels
are needed: addresses with a word from a short list teach the model which other
words such addresses use.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.common import ascii_lower, read, run_folder, staged

# Verdicts by host and start of path; the longest that fits wins.
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]
# Words that mark an address as unwanted: gambling, pornography, spam and malware.
UNWANTED = [
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "hentai", "jackpot", "malware", "nude", "phishing",
    "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
]
# A word is known if it makes up this share of all words, so there can't be more than a million known words.
LEAST_SHARE = 1e-6
LONGEST_WORD = 24
# Stands for letters that are no known word.
UNKNOWN = "?"
_HOSTS_KEPT = 200_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both are empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, parts, k), F.lit(""))
    return ascii_lower(part(1)), part(2)


class Rules:
    """Rules by host, for lookups of a host and all domains above it."""

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits and its verdict, or None twice."""
        names, fits = host.split("."), []
        for k in range(len(names)):
            fits += [(len(rule), rule, verdict) for start, rule, verdict in self.by_host.get(".".join(names[k:]), ()) if path.startswith(start)]
        return max(fits)[1:] if fits else (None, None)


class Segmenter:
    """Splits run-together letters into the likeliest words, each as likely as it is frequent."""

    def __init__(self, counts: dict[str, int]):
        total = max(2, sum(counts.values()))
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        self.unknown = [math.log(total) + math.log(10) * n for n in range(LONGEST_WORD + 1)]

    def split(self, letters: str) -> list[str]:
        """The words of ``letters``; what isn't a known word becomes :data:`UNKNOWN`."""
        best: list[tuple[float, int, str]] = [(0.0, 0, "")]
        for end in range(1, len(letters) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                word = letters[start:end]
                cost = self.cost.get(word)
                known = cost is not None
                options.append((best[start][0] + (cost if known else self.unknown[end - start]), start, word if known else UNKNOWN))
            best.append(min(options))
        words, at = [], len(letters)
        while at:
            _, at, word = best[at]
            words.append(word)
        return words[::-1]

    def words(self, name: str) -> list[str]:
        """Words of a host or path."""
        return [word for letters in re.findall("[a-z]+", name.lower()) for word in self.split(letters)]


def word_counts(texts: DataFrame) -> dict[str, int]:
    """Counts of the words that make up at least :data:`LEAST_SHARE` of all words in the column ``text``."""
    words = texts.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = staged(counts, run_folder(texts.sparkSession, "url-filter"), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return {r["word"]: r["n"] for r in counts.where(F.col("n") >= LEAST_SHARE * total).collect()}


def learn_odds(urls: DataFrame, segmenter: Segmenter, unwanted: Iterable[str]) -> tuple[dict[str, float], float]:
    """Log odds of every word for unwanted addresses, and those of an address without words.

    Takes ``host`` and ``path``. Addresses that differ only in numbers count once.
    """
    shared = urls.sparkSession.sparkContext.broadcast((segmenter, frozenset(unwanted)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter, unwanted = shared.value
        for batch in batches:
            counts: Counter = Counter()
            for host, path in zip(batch["host"], batch["path"]):
                words = segmenter.words(host) + segmenter.words(path)
                bad = not unwanted.isdisjoint(words)
                counts.update((bad, w) for w in words)
                counts[bad, ""] += 1  # addresses
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["bad", "word", "n"])

    kinds = urls.select("host", F.regexp_replace("path", "[0-9]+", "0").alias("path")).distinct()
    found = kinds.mapInPandas(count, "bad boolean, word string, n long").groupBy("word").pivot("bad", [True, False]).agg(F.sum("n")).fillna(0).collect()
    counts = {r["word"]: (r["true"], r["false"]) for r in found}
    bad, good = counts.pop("", (0, 0))
    all_bad, all_good = (sum(n[k] for n in counts.values()) + len(counts) for k in (0, 1))
    odds = {word: math.log((b + 1) / all_bad) - math.log((g + 1) / all_good) for word, (b, g) in counts.items()}
    return odds, math.log((bad + 0.5) / (good + 0.5)) if bad else -math.inf


def judge_urls(pages: DataFrame, texts: DataFrame, rules: Iterable[tuple[str, str]] = RULES, unwanted: Iterable[str] = UNWANTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, the model's ``score`` and the ``verdict`` for every row of ``pages``.

    ``texts`` has the column ``text`` to learn words from. Without a rule the
    verdict is ``block`` if the score (log odds) is above 0, else ``allow``.
    A NULL ``url``, or one without ``://``, has an empty host and path, so only
    the model's prior judges it. Without unwanted addresses to learn from, the
    model allows everything. Repeated rows are judged each; other columns are
    left aside.
    """
    unwanted = [w.lower() for w in unwanted]
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    counts = word_counts(texts)
    usual = max(1, sum(counts.values()) // max(1, len(counts)))
    segmenter = Segmenter({**counts, **{w: max(usual, counts.get(w, 0)) for w in unwanted}})
    shared = pages.sparkSession.sparkContext.broadcast((segmenter, Rules(rules), *learn_odds(urls, segmenter, unwanted)))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter, rules, odds, prior = shared.value
        by_name: dict[str, float] = {}

        def weigh(name: str) -> float:
            if name not in by_name:
                if len(by_name) > _HOSTS_KEPT:
                    by_name.clear()
                by_name[name] = sum(odds.get(w, 0.0) for w in segmenter.words(name))
            return by_name[name]

        for batch in batches:
            found = [rules.find(h, p) for h, p in zip(batch["host"], batch["path"])]
            scores = [prior + weigh(h) + weigh(re.sub("[^A-Za-z]+", "/", p)) for h, p in zip(batch["host"], batch["path"])]
            verdicts = [verdict or ("block" if score > 0 else "allow") for (_, verdict), score in zip(found, scores)]
            yield batch.assign(rule=[rule for rule, _ in found], verdict=verdicts, score=scores)

    page_id = urls.schema["page_id"].dataType.simpleString()
    return urls.mapInPandas(judge, f"page_id {page_id}, host string, path string, rule string, verdict string, score double")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the address of every crawled page of a folder; words are learned from the pages' own texts."""
    pages = read(spark, data_dir, "pages")
    text = F.regexp_replace(F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>", " "), "<[^>]*>", " ")
    return judge_urls(pages, pages.select(text.alias("text")))
