"""Quality rules, personal data, URL rules and source mixing on small tables with odd rows."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyloom.llm import mixing, personal_data, quality, url_filter

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_measures(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a", "a b a b a b", "same line\nsame line\n\n\nx", "#*$ %&|<> é", "word " * 30_000]
    texts += ["".join(rng.choice(["a", "b", " ", "\n", "é", "#", "　"]) for _ in range(rng.randrange(80))) for _ in range(300)]
    rows = list(enumerate(texts))
    found = {r.doc_id: r for r in quality.measure_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        text = text or ""
        words, lines = WORDS.findall(text), text.split("\n")
        runs = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                sum(bool(WORDS.search(x)) and x in lines[:k] for k, x in enumerate(lines)) if len(lines) < 1000 else 0, len(covered))
        r = found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_boilerplate_is_removed_and_depleted_documents_are_rejected(spark):
    letter = lambda i: chr(97 + i % 26)
    own = lambda i: f"document {letter(i)}{letter(i // 26)} " + " ".join(f"{letter(i)}{letter(i // 26)}{letter(j)}{end}" for j in range(26) for end in "xyz")
    menu = "Home  Products 12 Contact"
    rows = [(i, f"{menu}\n{own(i)}", "a") for i in range(60)]
    rows += [(100 + i, own(70), "a") for i in range(60)]                                   # copies of one document stay
    rows += [(200, "\n".join([menu] * 20 + ["few own words"]), "a"), (201, f"{menu}\n{own(5)}", "b"), (202, None, None), (203, "", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("text_hash", F.lit(1))
    found = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i].removed_lines == [0] and found[i].kept for i in range(60))
    assert all(found[100 + i].removed_lines is None and found[100 + i].kept for i in range(60))
    assert not found[200].kept and found[201].removed_lines is None and not found[202].kept and not found[203].kept
    assert found[1].text_hash == 1
    text = docs.where("doc_id = 1").select(quality.without_lines(F.col("text"), F.array(F.lit(0)))).first()[0]
    assert text == own(1)


def test_lines_beside_a_longer_shared_line_are_boilerplate(spark):
    """Pages whose longest lines are the same two notices, with a menu and a text of their own."""
    notices = ["this notice stands on every page and is longer than all other lines " * n for n in (8, 9)]
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    own = lambda i: "\n".join(" ".join(f"{name(i)}{name(j)}{name(k)}" for k in range(6)) for j in range(10))
    rows = [(i, "\n".join(["Home Products Contact", own(i), *notices]), "a") for i in range(60)]
    rows += [(100 + i, "\n".join(["Home Products Contact", f"only {name(i)}", *notices]), "a") for i in range(30)]
    found = quality.boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: sorted(r.removed_lines) for r in found} == {i: [0, 11, 12] for i in range(60)} | {100 + i: [0, 2, 3] for i in range(30)}


def test_copies_of_another_page_do_not_hide_a_menu(spark):
    name = lambda i: chr(97 + i % 26) + chr(97 + i // 26)
    rows = [(i, f"Home Products Contact\nown words of page {name(i)}", "a") for i in range(60)]
    rows += [(100 + i, "one page that the host has very often", "a") for i in range(13_000)]
    found = quality.boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {i: [0] for i in range(60)}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


BASE = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]


def test_personal_data_equals_plain_patterns(spark):
    # Made-up numbers and addresses, cut up and joined at random.
    parts = ["a", "@", ".", "1", "25", "+", " ", "-", "(", ")", "é", "\U0001f600", "%", "4111 1111 1111 1111", "a@b.c", "\n", "1.2.3.4", "+1 (303) 555-1234"]
    rng = random.Random(1)
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.choice([3, 10, 40])))) for i in range(3000)] + [(3000, None), (3001, ""), (3002, "9 " * 20_000)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    certain = [k for k, _, _ in BASE]
    for r in found:
        want = [(k, m.start(), m.end()) for k, p, holds in BASE for m in re.finditer(p, r.text or "") if holds(m[0])]
        assert [(s.kind, s.start, s.end) for s in r.spans if s.kind in certain] == want


@pytest.mark.parametrize("text, kinds", [
    ("IBAN GB82 WEST 1234 5698 7654 32", ["iban"]), ("IBAN GB82 WEST 1234 5698 7654 33", []), ("GB82WEST12345698765432", ["iban"]),
    ("call 303 555 1234 now", ["national_phone"]), ("order 303 555 1234", []), ("303-555-1234", []), ("SSN 123-45-6789", ["social_security"]), ("123-45-6789", []),
    ("phone 303-555-1234, 303-555-9999", ["national_phone"] * 2), ("SSN 123-45-6789 and 123-45-6780", ["social_security"] * 2),
    ("phone 303-555-1234" + " filler" * 6 + " 303-555-9999", ["national_phone"])])
def test_checksums_and_context_decide(spark, text, kinds):
    # Example numbers from public documentation, and made-up ones.
    row = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).withColumn(
        "hidden", personal_data.redacted(F.col("text"), F.col("spans"))).first()
    assert [s.kind for s in row.spans if s.kind in ("iban", "national_phone", "social_security")] == kinds
    assert all(f"<{k}>" in row.hidden for k in kinds[:1] if not any(s.kind == "card" for s in row.spans))


RULES = [("allow", "com", "/"), ("block", "bad.com", "/x/"), ("block", "evil.org", "")]


def test_url_rules_and_aliases(spark):
    canonical = lambda to: f'<html><LINK href="{to}" rel=canonical></html>'
    rows = [(1, "http://a.COM/p", None), (2, "https://www.bad.com/x/1?q", ""), (3, "http://bad.com/y", None), (4, None, None), (5, "no scheme", None),
            (6, "http://mirror.net/1", canonical("http://evil.org/1.html")), (7, "https://www.mirror.net/1/?utm_source=a#top", None),
            (8, "http://other.net/", '<meta http-equiv="refresh" content="0; url=/moved">'), (9, "http://other.net/moved", canonical("http://a.com/p")),
            (10, "http://evil.org/1", None), (11, "http://notevil.org/", None), (12, "://", None), (13, "http://evil.org?a", None),
            (14, "http://copy.net/", canonical("http://evil.org/never-crawled")), (15, "http://copy.net/a", canonical("http://a.com/never-crawled"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    links = url_filter.alias_links(pages)
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages.drop("html"), RULES, links).collect()}
    assert found == {
        1: ("a.com", "/p", "com/", "allow"), 2: ("www.bad.com", "/x/1", "bad.com/x/", "block"), 3: ("bad.com", "/y", "com/", "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("mirror.net", "/1", None, "block"), 7: ("www.mirror.net", "/1/", None, "block"),
        8: ("other.net", "/", None, "allow"), 9: ("other.net", "/moved", None, "allow"), 10: ("evil.org", "/1", "evil.org", "block"),
        11: ("notevil.org", "/", None, "allow"), 12: ("", "", None, "allow"), 13: ("evil.org", "", "evil.org", "block"),
        14: ("copy.net", "/", None, "block"), 15: ("copy.net", "/a", None, "allow")}
    assert url_filter.judge_urls(pages.where("false"), RULES, links.where("false")).count() == 0


def test_poisson_steps(spark):
    for rate in (0.0, 0.3, 4.0, 900.0):
        steps = spark.range(1).select(mixing.poisson_steps(F.lit(rate))).first()[0]
        total, want = 0.0, []
        for k in range(len(steps)):
            total += math.exp(-rate + (k * math.log(rate) if rate else 0) - math.lgamma(k + 1)) if rate or not k else 0
            want.append(total)
        assert steps == pytest.approx(want, abs=1e-9) and steps[-1] > 1 - 1e-9


def test_sources_reach_their_weights(spark, monkeypatch):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"),
                                      F.when(F.col("id") % 4 == 0, "small").otherwise("large").alias("source"), F.lit(5).alias("size"))
    mixed = mixing.mix_sources(docs, weights={"small": 3, "large": 1})
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["small"] == pytest.approx(30_000, rel=0.03) and counts["large"] == pytest.approx(10_000, rel=0.05)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.exceptAll(mixing.mix_sources(docs, weights={"small": 3, "large": 1})).count() == 0
    monkeypatch.setattr(mixing, "MOST_COPIED_BYTES", 0)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights={"small": 3, "large": 1})).count() == 0
    odd = spark.createDataFrame([(None, None, None), (1, "", "a"), (2, "x", None), (2, "x", None)], "doc_id long, text string, source string")
    assert {r.doc_id for r in mixing.mix_sources(odd, epochs=50.0).collect()} == {None, 1, 2}
    assert mixing.mix_sources(odd.where("false")).count() == 0
