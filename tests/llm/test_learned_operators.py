"""Languages, quality and personal data: held-out accuracy and plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from landfall.llm.documents import documents
from landfall.llm.language import document_languages, even_share, identify_languages, learn_languages
from landfall.llm.personal_data import KINDS, find_personal_data, mask_personal_data
from landfall.llm.quality_model import learn_quality, quality_scores, score_quality
from landfall.llm.quality_rules import filter_by_rules, fit_rules, rule_verdicts
from landfall.llm.statistics import text_statistics
from landfall.tables import read_table
from tests.llm.conftest import prose

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(v - 9 * (v > 9) for v in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = []
    for number, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            valid = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match.group().split(".")),
                     "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            found += [(match.start(), number, match.end())] * valid
    return sorted(found)


def test_languages_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    found = document_languages(spark, folder).where("held_out").join(documents(spark, folder).select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.sum(F.expr("int(lang = lang_pred)")), F.count("*")).first()
    assert total > 1_500 and right / total > 0.98


def test_languages_of_odd_rows(odd_docs, no_docs, texts):
    model = learn_languages(odd_docs)
    found = identify_languages(odd_docs, model)
    assert found.columns == [*odd_docs.columns, "lang_pred", "lang_score"] and found.count() == odd_docs.count()
    blank = {r.doc_id for r in found.where("lang_pred = 'und'").collect()}
    assert blank == {k for k, t in texts.items() if not any(c.isalpha() for c in t or "")}
    assert {r.lang_pred for r in identify_languages(odd_docs, learn_languages(no_docs)).collect()} == {"und"}


def test_rare_languages_are_learned_in_a_large_corpus(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "if(id < 20, 'zu', 'en') AS lang",
                                          "if(id < 20, 'ngiyabonga kakhulu', 'thank you') AS text")  # made-up texts
    model = learn_languages(docs, most_texts=100)
    asked = spark.createDataFrame([(1, "ngiyabonga kakhulu"), (2, "thank you")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == {1: "zu", 2: "en"}
    assert even_share([20, 39_980], 100) == 80 and even_share([3, 4], 100) == 4 and even_share([], 100) == 0


def test_quality_of_held_out_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").where("quality is not null")
    found = quality_scores(spark, folder).where("held_out").join(labels, "doc_id")
    right, total = found.agg(F.sum(F.expr("int(predicted = quality)")), F.count("*")).first()
    assert total > 500 and right / total > 0.97


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (13, 0), (None, 1), (4, None), (7, 0)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(odd_docs, learn_quality(odd_docs, labels)).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in score_quality(odd_docs, learn_quality(no_docs, labels)).collect()} == {0.5}


def test_rules_keep_clean_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = read_table(spark, folder, "labels").where("quality is not null")
    found = rule_verdicts(spark, folder).where("not base_failed").join(labels, "doc_id")
    counts = {(r.quality, r.kept): r["count"] for r in found.groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) < 0.01 * counts[1, True] and counts.get((0, True), 0) < 0.1 * counts[0, False]


def test_statistics_equal_plain_counts(spark, odd_docs, texts):
    for row in text_statistics(odd_docs).where("doc_id is not null").collect():
        text = texts[row.doc_id] or ""
        words = text.encode().split()
        lines = [x for x in text.encode().split(b"\n") if x.split()]
        seen = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if seen[tuple(words[k:k + 8])] > 1 for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_rules(text_statistics(odd_docs), none) == []
    assert filter_by_rules(text_statistics(odd_docs), []).where("kept = base_failed").count() == 0


def test_personal_data_equals_plain_patterns(spark, odd_docs, texts, no_docs):
    made = ["a@b.com_x@d.com", "a@b.com.c@d.com x@y", "1.2.3.4.5.6.7.8 999.1.1.1 001.2.3.04", "é🎈 +49 (123) 456-7890 x 4111 1111 1111 1111",
            "1" * 5_000 + "." + "@" * 50, "x" * 50_000 + "@" + "b.c" * 3_000, "+1 1.2.3.4 5555 5555", "mail bob (at) example.org now"]
    own = texts | {100 + k: t for k, t in enumerate(made)}
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame([(k, own[k]) for k in own if k >= 100], "doc_id long, text string"))
    for row in find_personal_data(docs).where("doc_id is not null").collect():
        assert [(s.start, s.kind, s.end) for s in row.base] == plain_spans(own[row.doc_id] or "")
        assert all((own[row.doc_id] or "")[s.start:s.end] == s.value and s.kind < len(KINDS) for s in row.spans)
        assert {(s.start, s.kind) for s in row.base} <= {(s.start, s.kind) for s in row.spans}
    masked = mask_personal_data(odd_docs)
    assert masked.columns == odd_docs.columns
    left = {r.doc_id: r.text for r in masked.collect()}
    assert left[12] == "call [PHONE] or mail [EMAIL]" and left[4] is None and left[9] == texts[9]
    assert mask_personal_data(no_docs).count() == 0


def test_personal_data_of_a_text_with_many_matches(spark):
    # Made-up addresses and numbers: a log of 20,000 lines in one text.
    text = "\n".join(f"10.{k % 256}.{k // 256}.1 mail u{k}@example.org" if k % 3 else f"(555) 010-{k % 10_000:04} +1 555 010 {k % 10_000:04}"
                     for k in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs).first()
    assert [(s.start, s.kind, s.end) for s in found.base] == plain_spans(text) and len(found.base) > 30_000
    out, at = [], 0
    for span in found.spans:
        if span.start >= at:
            out += [text[at:span.start], f"[{KINDS[span.kind].upper()}]"]
        at = max(at, span.end)
    assert mask_personal_data(docs).first().text == "".join(out) + text[at:]


def test_every_language_is_learned(spark):
    # Made-up languages: each has words of its own, written with letters that all of them share.
    words = {f"l{k:03}": [prose(1_000 * k + j, 1) + prose(k, 1) for j in range(30)] for k in range(300)}
    rows = [(40 * k + j, " ".join(own[j % 20:] + own[:9]), name) for k, (name, own) in enumerate(words.items()) for j in range(20)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(k, " ".join(own[3:25])) for k, own in enumerate(words.values())], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(asked, model).collect()} == dict(enumerate(words))


def test_scores_equal_a_plain_backoff(spark):
    rows = [(1, "the cat and the hat", "en"), (2, "die katze und der hut", "de"), (3, "the end", "en"), (4, "das ende", "de")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    counts = {n: {"de": Counter(), "en": Counter()} for n in range(5)}
    for _, text, lang in rows:
        for word in text.split():
            counts[0][lang][word] += 1
            for n in range(1, 5):
                counts[n][lang].update((word[k:k + n] + "$" * n)[:n] for k in range(len(word)))

    def log_frequency(n: int, key: str, lang: str) -> float | None:
        known = counts[n]["de"] | counts[n]["en"]
        return math.log((counts[n][lang][key] + 0.5) / (counts[n][lang].total() + 0.5 * len(known) + 1)) if key in known else None

    def score(text: str, lang: str) -> float:
        total = 0.0
        for word in text.split():
            own = log_frequency(0, word, lang)
            backed = [next((x for n in range(4, 0, -1) if (x := log_frequency(n, (word[k:k + n] + "$" * n)[:n], lang)) is not None), 0.0)
                      for k in range(len(word))]
            total += sum(backed) / len(word) if own is None else own
        return total

    asked = {1: "the hut", 2: "katzen", 3: "hats and cats", 4: "qqq", 5: "undo the dent"}
    found = identify_languages(spark.createDataFrame(list(asked.items()), "doc_id long, text string"), model)
    for row in found.collect():
        de, en = (score(asked[row.doc_id], lang) for lang in ("de", "en"))
        assert row.lang_pred == ("en" if en > de else "de")
        assert math.isclose(row.lang_score, 1 / (1 + math.exp(-abs(de - en))), rel_tol=1e-5)
