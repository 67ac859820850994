"""Operators against short plain versions, on made-up texts, items and urls."""

from __future__ import annotations

import random
import re
from fnmatch import fnmatchcase

from pyspark.sql import functions as F

from skein.llm import decontaminate, line_dedup, quality_rules, url_rules

WORD = r"[^\x20\x09-\x0D]+"


def shingles(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_benchmark_items_equal_all_pairs(spark):
    pick = random.Random(11)
    vocabulary = ["".join(pick.choices("abcdefg", k=5)) for _ in range(3000)]
    items = [pick.choices(vocabulary, k=pick.choice([4, 5, 8, 20, 60, 300])) for _ in range(60)]
    texts = [None, "", "two words", " ".join(items[0])]
    for n in range(200):
        held = list(items[n % 60])
        # Some copies are whole; of others, up to a third is missing or changed.
        for _ in range(pick.choice([0, 0, 1, len(held) // 12, len(held) // 8])):
            held[pick.randrange(len(held))] = "changed"
        around = [pick.choices(vocabulary, k=pick.choice([0, 3, 200, 900])) for _ in range(2)]
        texts.append(" ".join([*around[0], *held, *around[1]]))
    texts += texts[:30]
    benchmark = [(i, " ".join(item)) for i, item in enumerate(items)] + [(90, None), (91, ""), (0, " ".join(items[0]))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_items(df, spark.createDataFrame(benchmark, "item_id long, text string"))
    expected = set()
    held = [shingles(text) for text in texts]
    for item, text in set(benchmark):
        wanted = shingles(text)
        expected |= {(doc, item) for doc, own in enumerate(held) if wanted and len(wanted & own) >= 0.8 * len(wanted)}
    rows = [(r.doc_id, r.item_id) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_repeated_lines_equal_a_plain_search(spark):
    pick = random.Random(14)
    # Few different lines, so that common ones occur in many surroundings.
    lines = ["", " ", "a", "b", "b ", "c", "d d", "e", "f f f f f", "g g g g", "h " * 8, "i " * 20, "漢字" * 40]
    texts = ["\n".join(pick.choices(lines, k=pick.choice([0, 1, 2, 3, 4, 9, 30]))) for _ in range(40)]
    texts += ["\n".join([f"own {n} {i}" for i in range(5)] + pick.choices(lines, k=4)) for n in range(60)]
    texts += texts[:5] + ["\n".join(["a"] * 3000)]

    def words(line):
        return max(line.strip(" ").count(" ") + 1, len(line.strip(" ")) // 8)

    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        held = text.split("\n")
        worded = [i for i, line in enumerate(held) if line.strip(" ")]
        gone = set()
        for start in range(len(worded)):
            for run in (worded[start : start + length] for length in (1, 2, 3) if start + length <= len(worded)):
                if len(run) == 3 or sum(words(held[i]) for i in run) >= 8:
                    name = tuple(held[i].strip(" ") for i in run)
                    gone |= set(run) if name in seen else set()
                    seen.add(name)
        expected[doc] = "\n".join(line for i, line in enumerate(held) if i not in gone)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.dedup_lines(df.union(df)).collect()} == expected


def test_text_statistics_equal_plain_counts(spark):
    def plain(text):
        words = re.findall(WORD, text or "")
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    pick = random.Random(12)
    texts = ["".join(pick.choices(["a", "B", "é", "#", "<", " ", " ", "\n", "\t", "\x0b", " ", "日"], k=pick.randint(0, 400))) for _ in range(300)]
    texts += [None, "", " \n ", "x " * 5000, "\n".join(["one line of words"] * 9)] + texts[:20]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = df.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).select("doc_id", "s.*").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: plain(t) for i, t in enumerate(texts)}


def test_url_rules_equal_plain_matching(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]

    def plain(url):
        _, found, rest = (url or "").partition("://")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), re.split("[/?#]", rest)[0]) if found else ""
        path = re.split("[?#]", rest[len(host) :])[0] if found else ""
        fitting = [
            (len(site + start), site + start, verdict)
            for site, start, verdict in rules
            if (host == site or host.endswith("." + site)) and path.startswith(start)
        ]
        if fitting:
            return host, path, *max(fitting)[1:]
        unwanted = any(fnmatchcase(f".{host}{url_rules.SEPARATOR}{path}", p) for p in url_rules.UNWANTED_HOSTS)
        return host, path, None, "block" if unwanted else "allow"

    pick = random.Random(13)
    parts = ["http://", "://", "example", ".", ".", "net", "com", "org", "/", "/en/", "/de/", "/fr/", "?", "#", "NET", "casino", "é", "x"]
    urls = ["".join(pick.choices(parts, k=pick.randint(0, 9))) for _ in range(4000)]
    urls += [f"https://{h}{p}" for h in ("example.net", "a.EXAMPLE.com", "x.org", "net") for p in ("", "/", "/en/a", "/de/?q", "/fr/")]
    urls += [None, "", "https://long.org/fr/" + "a/" * 20_000]
    column = F.col("url")
    judged = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string").select(
        "id", url_rules.url_host(column).alias("h"), url_rules.url_path(column).alias("p"), url_rules.judge(column).alias("j")
    )
    found = {r.id: (r.h or "", r.p or "", r.j.rule, r.j.verdict) for r in judged.collect()}
    wrong = {urls[i]: (got, plain(urls[i])) for i, got in found.items() if got != plain(urls[i])}
    assert not wrong, list(wrong.items())[:3]
