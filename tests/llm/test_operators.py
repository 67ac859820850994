"""The corpus operators on small texts, against plain versions of what they compute.

All texts, names and numbers are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import pytest
import tiktoken
from pyspark.sql import functions as F

from skein.llm import (
    byte_bpe,
    decontaminate,
    html_text,
    jaccard_join,
    line_dedup,
    passages,
    personal_data,
    quality_rules,
    toxicity,
    url_rules,
)

DOCUMENT = "doc_id long, text string, first string"


def prose(seed: int, words: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(words)]


def documents(spark, *texts):
    """Numbered documents with a column named like one inside the operators."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCUMENT)


def test_similar_documents_equal_all_pairs(spark):
    base = prose(1, 120)
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[60:]]), None, "", "a b", "a b"]
    texts += [" ".join([*base[:n], *prose(n, 120 - n)]) for n in (60, 100, 112)] + [" ".join(prose(9, 90))]

    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in texts]
    links = [
        sum(1 for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b))
        for i, a in enumerate(sets)
    ]
    df = documents(spark, *texts)
    rows = {r.doc_id: r for r in jaccard_join.similar_documents(df).collect()}
    assert [rows[i].n_links for i in range(len(texts))] == links
    assert rows[2].class_id == 0 and rows[6].class_id == 5 and rows[3].class_id == 3
    kept = jaccard_join.drop_similar(df.union(df))
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in rows.values()})


def test_repeated_lines_go_where_they_occur_later(spark):
    run = "one\ntwo\n\nthree\nfour"
    df = documents(spark, f"top\n{run}\nend", f"{run}\nmine", "two\nthree\nother", run, None, "")
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(df).collect()}
    assert [rows[i].text for i in range(6)] == [f"top\n{run}\nend", "\nmine", "two\nthree\nother", "", None, ""]
    assert [rows[i].n_removed_lines for i in range(3)] == [0, 4, 0]
    assert line_dedup.dedup_lines(df.limit(0)).count() == 0


def test_a_single_line_goes_if_it_is_long(spark):
    notice, unspaced = " ".join(prose(2, 9)), "漢字" * 40
    halves = "a b c d\ne f g h"
    texts = [f"one\n{notice}\n{unspaced}\n{halves}", f"two\n{notice}\nthree\n{unspaced}", f"one\nfour\n{halves}\ntwo", "a b c d\nfive"]
    rows = {r.doc_id: r for r in line_dedup.dedup_lines(documents(spark, *texts)).collect()}
    assert [rows[i].text for i in range(4)] == [texts[0], "two\nthree", "one\nfour\ntwo", "a b c d\nfive"]


def test_items_are_found_inside_long_documents(spark):
    item, short = prose(3, 40), prose(4, 12)
    df = documents(
        spark,
        " ".join([*prose(5, 3000), *item, *prose(6, 2000)]),
        " ".join([*prose(7, 50), *item[:20], *prose(8, 50)]),
        " ".join([*prose(10, 9), *short]),
        None,
    )
    items = spark.createDataFrame(
        [(1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "")], "item_id long, text string"
    )
    found = decontaminate.find_items(df, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (2, 2)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(df, items).collect()) == [1, 3]
    assert decontaminate.find_items(df, items.limit(0)).count() == 0


def test_fuzzy_passages_are_found_with_their_borders(spark):
    shared = prose(11, 90)
    changed = [*shared[:45], "changed", *shared[46:]]
    texts = [" ".join([*prose(12, 70), *shared, *prose(13, 30)]), " ".join([*prose(14, 200), *changed, *prose(15, 9)])]
    rows = passages.shared_passages(documents(spark, *texts, None, "", " ".join(prose(16, 300)))).collect()
    assert [(r.doc_id, r.other_id, r.n_words) for r in rows] == [(1, 0, 90)]
    assert texts[1][rows[0].begin : rows[0].end] == " ".join(changed)
    assert texts[0][rows[0].other_begin : rows[0].other_end] == " ".join(shared)


def test_neighbouring_passages_are_rows_of_their_own(spark):
    first, second = prose(31, 60), prose(32, 70)
    texts = [" ".join([*prose(n, 50), *first, *prose(n + 1, 40), *second, *prose(n + 2, 50)]) for n in (33, 36)]
    rows = passages.shared_passages(documents(spark, *texts)).collect()
    assert sorted(texts[1][r.begin : r.end] for r in rows) == sorted([" ".join(first), " ".join(second)])


def test_passages_with_many_small_edits_are_found(spark):
    # 60 words, every eighth or so replaced, between texts of their own.
    pick, texts = random.Random(30), []
    for n in range(80):
        base = prose(100 + n, 60)
        edits = set(pick.sample(range(60), 8))
        changed = ["new" + w if i in edits else w for i, w in enumerate(base)]
        texts += [" ".join(prose(s, 80) + body + prose(s + 1, 80)) for s, body in ((1000 + 4 * n, base), (1002 + 4 * n, changed))]
    rows = passages.shared_passages(documents(spark, *texts)).collect()
    assert all(r.doc_id == r.other_id + 1 and r.other_id % 2 == 0 for r in rows)
    assert len({r.doc_id for r in rows}) >= 0.9 * 80


def test_passages_are_found_whose_parts_occur_earlier_in_others(spark):
    # Made-up texts: each part of the passage stands in one earlier text, then in 40 of them.
    for copies in (1, 40):
        shared = prose(41, 64)
        parts = [shared[:32], shared[32:]] if copies > 1 else [shared[n : n + 16] for n in range(0, 64, 16)]
        bodies = [part for part in parts for _ in range(copies)] + [shared, shared]
        texts = [" ".join([*prose(500 + 2 * n, 60), *body, *prose(501 + 2 * n, 60)]) for n, body in enumerate(bodies)]
        rows = passages.shared_passages(documents(spark, *texts)).collect()
        assert [(r.doc_id, r.other_id, r.n_words) for r in rows] == [(len(texts) - 1, len(texts) - 2, 64)]


def test_every_two_documents_with_a_passage_are_paired(spark):
    shared = prose(43, 60)
    texts = [" ".join([*prose(700 + 2 * n, 50), *shared, *prose(701 + 2 * n, 50)]) for n in range(6)]
    rows = passages.shared_passages(documents(spark, *texts)).collect()
    assert sorted((r.doc_id, r.other_id, r.n_words) for r in rows) == [(a, b, 60) for a in range(6) for b in range(a)]


def test_chains_keep_the_order_of_both_texts():
    assert passages.chain([0, 50, 100, 150], [10, 60, 5, 160])[0] == [0, 1, 3]


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pattern = byte_bpe.WORDS.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(5)
    texts = ["".join(pick.choices("abcdehilnorst é \x1c\x85漢字\n'1🙂_!", k=n)) for n in range(150)]
    texts += ["a" * 5000, "thequick" * 300, None, "<|endoftext|>"]
    ids = byte_bpe.encode(F.col("text"), ranks)
    rows = documents(spark, *texts).select("text", ids.alias("ids")).select("*", byte_bpe.decode(F.col("ids"), ranks).alias("back"))
    for row in rows.collect():
        assert row.ids == " ".join(map(str, library.encode_ordinary(row.text or "")))
        assert bytes(row.back).decode() == (row.text or "")


def test_statistics_of_a_text(spark):
    eight = "a b c d e f g h"
    df = documents(spark, f"{eight}\n{eight}\n# é\n\n", None, "x\nx \nx")
    rows = df.select("doc_id", quality_rules.statistics(F.col("text")).alias("s")).select("s.*").collect()
    assert tuple(rows[0])[:5] == (18, 18, 1, 1, 16)
    assert tuple(rows[1])[:5] == (0, 0, 0, 0, 0)
    assert tuple(rows[2])[:5] == (3, 3, 0, 1, 0)


def test_rules_are_learned_from_thresholds(spark):
    import numpy as np
    import pandas as pd

    random_rows = np.random.default_rng(1).random((3000, len(quality_rules.FEATURES)))
    rows = pd.DataFrame(random_rows, columns=list(quality_rules.FEATURES))
    bad = ((rows.symbol_share > 0.8) | ((rows.upper_share > 0.7) & (rows.word_length < 0.3))).to_numpy()
    rules = quality_rules.learn_rules(rows[:2000], bad[:2000])
    fired = np.any([quality_rules._covered(rule, rows[2000:]) for rule in rules], axis=0)
    assert (fired == bad[2000:]).mean() > 0.97
    assert quality_rules.learn_rules(rows.iloc[:0], bad[:0]) == []


def test_personal_data_follows_its_patterns(spark):
    text = "é a.b@c.de, x@y 10.0.0.255 1.2.3.256 card 4111 1111 1111 1111 or +1 (456) 555-2186; a@b@c.d IBAN DE89370400440532013000"
    found = documents(spark, text, None).select(personal_data.personal_data(F.col("text")).alias("p")).select("p.*")
    row, empty = found.collect()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 1, 1)
    kinds = [s.split(":") for s in row.spans.split(",")]
    cut = [text[int(a) : int(b)] for _, a, b in kinds]
    assert cut == ["a.b@c.de", "b@c.d", "10.0.0.255", "4111 1111 1111 1111", "+1 (456) 555-2186", "DE89370400440532013000"]
    assert empty.spans == ""


def test_formulas_are_text():
    parsed = html_text.PageText("<article><p>The area is <math><mn>5</mn></math> metres.</p></article>")
    assert parsed.text_in(parsed.best_path()) == "The area is 5 metres."


def test_personal_data_equals_plain_patterns():
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    plain = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    pick, automaton = random.Random(8), personal_data.anchors()
    for _ in range(20_000):
        text = "".join(pick.choices(["1", "25", "4111", "0", ".", "-", " ", "@", "+", "a", "é", "(", "%"], k=pick.randint(0, 40)))
        found = personal_data.find_spans(text, automaton)
        for kind, (pattern, holds) in plain.items():
            assert found[kind] == [m.span() for m in re.finditer(pattern, text) if holds(m[0])], (kind, text)


def test_a_million_digits_are_read_once():
    begun = time.perf_counter()
    found = personal_data.find_spans("7" * 1_000_000 + " 10.0.0.1", personal_data.anchors())
    assert found["ip"] == [(1_000_001, 1_000_009)] and time.perf_counter() - begun < 5


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        # None of these logins exist; they are made up for the test.
        ("password: hunter2.", ["hunter2"]),
        ('{"api_key": "abcdefGHIJKL", "passwd" : "two words"}', ["abcdefGHIJKL", "two words"]),
        ("SECRET_KEY=zyx-wvu&Token 123456 78", ["zyx-wvu", "123456 78"]),
        ("the password is secret: no. Account: savings", []),
    ],
)
def test_login_secrets_need_no_digits(text, expected):
    spans = personal_data.find_spans(text, personal_data.anchors())
    assert [text[begin:end] for begin, end in spans["account"]] == expected


@pytest.mark.parametrize(
    ("url", "expected"),
    [
        ("https://A.Example.NET/en/1?q", ("a.example.net", "/en/1", "example.net/en/", "allow")),
        ("https://example.net/de/", ("example.net", "/de/", "net/", "block")),
        ("http://x.org/a.example.com/de/", ("x.org", "/a.example.com/de/", None, "allow")),
        ("http://my-casino.org#x", ("my-casino.org", "", None, "block")),
        ("no scheme", ("", "", None, "allow")),
        (None, ("", "", None, "allow")),
    ],
)
def test_url_verdicts(spark, url, expected):
    column = F.col("url")
    row = (
        spark.createDataFrame([(url,)], "url string")
        .select(url_rules.url_host(column).alias("h"), url_rules.url_path(column).alias("p"), url_rules.judge(column).alias("j"))
        .first()
    )
    assert (row.h or "", row.p or "", row.j.rule, row.j.verdict) == expected


def test_page_text_is_the_article(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class='ad'>Buy this</div>"
        "<article><h1>Head &amp; line</h1><p>Some  text<br>goes <b>on.<p>More text follows here.</p>"
        "<div class='comments'><p>First!</p></div></article><footer>foot</footer></body></html>"
    )
    df = spark.createDataFrame(
        [(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, page)], "page_id long, url string, html string"
    )
    rows = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    article = "Head & line\n\nSome text goes on.\n\nMore text follows here."
    assert rows == {1: article, 2: "", 3: article}


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article><div class='sidebar-left'>Side</div></div>",
        "<div class='comments-open'><div class='post'>{}</div><div id='comments-area'>First!</div></div>",
        "<div class='widget'><article>{}</article></div><div class='ad'>Buy this</div>",
        "<div class='widget'>{}</div><div class='ad'>Buy</div>",
        "<article>{}</article><div class='comments'><article class='comment'>Long answer. Long answer.</article></div>",
        "<form id='page'><article>{}</article><input name='q'></form>",
        "<article>{}<form><p>Your name and message</p></form><div class='reader-comments'><p>First!</p></div></article>",
    ],
)
def test_class_names_do_not_drop_the_article(page):
    parsed = html_text.PageText(page.format("<p>The text of the article.</p>"))
    assert parsed.text_in(parsed.best_path()) == "The text of the article."


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>{}</h1><p>{}</p><div class='entry-content'><p>{}</p></div></article>",
        "<main><h1>{}</h1><article><p>{}</p><p>{}</p></article></main>",
        "<div><p>Top</p></div><div class='post'><p>{}</p><p>{}</p><blockquote>{}</blockquote></div>",
        "<div><p>Top</p></div><div class='post'><h1>{}</h1><div class='lead'>{}</div><div class='text'>{}</div></div>",
    ],
)
def test_title_and_lead_belong_to_the_article(page):
    parts = [" ".join(prose(n, words)) for n, words in ((20, 12), (21, 30), (22, 120))]
    parsed = html_text.PageText(page.format(*parts))
    assert parsed.text_in(parsed.best_path()) == "\n\n".join(parts)


def test_toxic_words_are_learned_and_found(spark):
    texts = [" ".join([*prose(i, 60), *(["vilefoo", "nastybar"][i % 2 : i % 2 + 1] if i % 4 == 0 else [])]) for i in range(400)]
    df = documents(spark, *texts, None)
    marks = df.selectExpr("doc_id", "0 AS poor", "CAST(doc_id % 4 = 0 AS INT) AS toxic").where("doc_id < 300")
    chain = toxicity.learn_toxicity(df, marks, ("poor", "toxic"))
    judged = toxicity.judge_toxicity(df, chain, "toxic").where("doc_id >= 300 AND doc_id < 400")
    assert {r.doc_id for r in judged.where("is_toxic").collect()} == set(range(300, 400, 4))
