"""Languages, licenses, personal data, mixing and URL filters."""

import math
import re
import textwrap

from rows import documents, prose

from sprocket.llm import languages, licenses, mixing, url_filters

SENTENCES = {
    "en": "the quick brown fox jumps over the lazy dog while the children are watching from the window of their house",
    "de": "der schnelle braune fuchs springt über den faulen hund während die kinder aus dem fenster ihres hauses schauen",
    "ru": "быстрая коричневая лиса прыгает через ленивую собаку пока дети смотрят из окна своего дома",
}


def test_languages_by_text_and_span(spark):
    known = documents(spark, [*SENTENCES.values(), None], [*SENTENCES, "en"])
    model = languages.learn(known)
    assert model.languages == ["de", "en", "ru"]
    texts = ["the house of the children", "die kinder schauen aus dem haus", "дети смотрят", f"{SENTENCES['en']}. {SENTENCES['de']} {SENTENCES['de']}", None, "", "123 — 45", "漢字", "ქართული ენა", "漢字漢 the"]
    got = {r.doc_id: r for r in languages.identify(documents(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(7)] == ["en", "de", "ru", "de", "und", "und", "und"]
    assert [got[i].in_script for i in range(10)] == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0.5]
    assert [s.lang for s in got[3].spans] == ["en", "de"] and 0.5 < got[3].score < 0.8
    nothing = languages.identify(documents(spark, texts), languages.learn(known.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = languages.identify_held_out(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_licenses_by_phrase_and_template(spark):
    mit = licenses.TEMPLATES["mit"]
    texts = [
        "Released under the MIT License. CC-BY-NC", f"x\n{mit.upper()}\ny", mit.replace("software", "program"), " ".join(mit.split()[:12]), None, "",
        "Apache License\nVersion 2.0; apache license, version 2", "under the\tmit", "\n".join(mit.split()),
        *("x y z\n" + "\n * ".join(textwrap.wrap(licenses.TEMPLATES[x], 72)) + "\nx" for x in ("mit", "gpl", "bsd")), (" x" * 60).join(mit.split()),
    ]
    got = {r.doc_id: r for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert [got[i].labels for i in range(13)] == ["cc-by-nc,mit", "mit", "mit", "", "", "", "apache-2", "", "mit", "mit", "gpl", "bsd", ""]
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].n_words) == (2, 1, 5, 8)
    assert (got[6].n_base, got[6].first_word, got[6].last_word) == (2, 0, 5)
    assert got[1].base_labels == "" and got[1].first_word is None and got[1].score == 1 and 0.9 <= got[2].score < 1


def test_mix_meets_targets(spark):
    texts = [prose(i, 20 + i % 50) for i in range(900)] + [None, ""]
    docs = documents(spark, texts, source=["a", "b", "c", None, "d" * 3, "b"])
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(texts) and all(r.taken <= 3 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    by_source = {}
    for r in rows:
        held = by_source.setdefault(r.source, [r.target, 0, r.source_size])
        held[1] += r.taken
    weights = dict(zip(["a", "b", "c", "ddd", None], [1, 2, 3, 1, 2]))
    for name, (target, taken, _) in by_source.items():
        assert abs(target - total * weights[name] / 9) < 1e-6 * total and abs(taken - target) <= 0.01 * target
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_makes_up_for_a_very_long_document(spark):
    sizes = {"a": [20_000, *[30] * 1000], "b": [9000, 4000, *[7] * 900, *[450] * 20], "c": [5000, 3000, *[11] * 2000]}
    texts, source = zip(*[("x " * n, name) for name, all_sizes in sizes.items() for n in all_sizes])
    docs = documents(spark, texts, source=source)
    for weights in ((1, 2, 3), (3, 1, 2), (1, 1, 9)):
        rows = mixing.mix_sources(docs, weights).join(docs.select("doc_id", "source"), "doc_id").collect()
        assert len(rows) == len(texts)
        for name in sizes:
            own = [r for r in rows if r.source == name]
            rate = own[0].target / own[0].source_size
            assert abs(sum(r.taken for r in own) - own[0].target) <= min(sizes[name]) / 2 + 1e-6
            assert {r.copies for r in own} <= {int(rate), math.ceil(rate - 1e-9)}


def test_full_sources_pass_on_what_they_cannot_take(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 20), ("d", 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["b"] == 30 and got["c"] == 60 and got["d"] == 0 and abs(got["a"] - 940) < 1e-6


def test_distrust_follows_a_long_chain_of_links(spark):
    # made-up hosts, each of which links to the next only; the last one links to a blocked page
    rows = [(i, f"http://h{i}.org/", f'<a href="http://h{i + 1}.org/">') for i in range(17)]
    rows += [(17, "http://h17.org/", '<a href="//bad.net/es/">'), (18, "http://bad.net/es/", None), (19, "http://alone.org/", "")]
    got = {r.page_id: r.verdict for r in url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "block" for i in range(19)} | {19: "allow"}


def test_pages_are_judged_by_rules_then_by_links(spark):
    link = '<a href="https://{}/x">x</a>'.format
    rows = [
        (1, "http://good.com/a?b", link("friend.org")), (2, "https://EXAMPLE.com/en/x", ""), (3, "http://www.example.com/en/", None), (4, "x://shop.net/fr/1#/es/", ""),
        (5, "http://friend.org/", ""), (6, "http://farm.org/1", link("shop.net")), (7, None, None), (8, "no address", ""), (9, "http://alone.org", ""), (10, "http://notcom/", ""),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge_pages(pages).collect()}
    assert got == {
        1: ("good.com", "/a", "com/", "allow"), 2: ("example.com", "/en/x", "example.com/en/", "block"), 3: ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        4: ("shop.net", "/fr/1", "net/fr/", "block"), 5: ("friend.org", "/", None, "allow"), 6: ("farm.org", "/1", None, "block"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("alone.org", "", None, "allow"), 10: ("notcom", "/", None, "allow"),
    }
