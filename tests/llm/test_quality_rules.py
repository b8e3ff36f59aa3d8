"""Text statistics against a plain recomputation, and rules on texts that they were not learned on."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm import rules
from ledgerline.llm.rules import Condition

SCHEMA = "doc_id long, text string, n_words string, found string, poor string"


def prose(count, seed):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefgh", k=pick.randint(2, 8))) for _ in range(count))


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + j for i, window in enumerate(windows) if often[window] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_statistics(spark):
    pick = random.Random(2)
    texts = ["", None, " \n\t ", "a", "a b", "a b c", "a a a a", "x y z x y z x", "é ☃ #|é\n\n#|é\n #|é\r\n", "<b>$1 & up</b>\x0bend"]
    texts += ["".join(pick.choices("ab \n#", k=pick.randint(1, 80))) for _ in range(60)] + [prose(5000, 1) * 2]
    docs = spark.createDataFrame([(i % 70, text, "n", "f", "p") for i, text in enumerate(texts)], SCHEMA)
    found = Counter(tuple(row)[:6] for row in rules.text_statistics(docs).collect())
    assert found == Counter((i % 70, *plain_statistics(text or "")) for i, text in enumerate(texts))


def test_rules_hold_on_other_texts(spark):
    # Poor texts shout or are lists of names; both are made up.
    spoil = [lambda t: t, lambda t: t, lambda t: t.upper() + "!", lambda t: t.replace(" ", " | ")]
    texts = [(i, spoil[i % 4](prose(60 + i % 50, i))) for i in range(480)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    ratings = spark.createDataFrame([(i, i % 4 > 1) for i in range(360)] + [(None, True), (3, None), (2, False)],
                                    "doc_id long, poor boolean")
    statistics = rules.text_statistics(docs)
    learned = rules.learn_rules(statistics, ratings)
    assert 1 <= len(learned) <= 4
    others = rules.apply_rules(statistics.where("doc_id >= 360"), learned).collect()
    assert len(others) == 120
    assert all(row["kept"] == (row["doc_id"] % 4 < 2) for row in others)


def test_rules_apply_in_order(spark):
    ordered = [(Condition("symbols", True, 0.5),), (Condition("capitals", True, 0.5), Condition("words", False, 70.0))]
    texts = [prose(60, 1), prose(60, 2).replace(" ", "# "), prose(60, 3).upper(), prose(80, 4).upper(), "too short", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row for row in rules.apply_rules(rules.text_statistics(docs), ordered).collect()}
    assert [found[i]["kept"] for i in range(6)] == [True, False, False, True, False, False]
    assert [found[i]["base_failed"] for i in range(6)] == [False] * 4 + [True] * 2
    assert found[1]["rule"] == "symbols > 0.5"
    assert found[2]["rule"] == "capitals > 0.5 and words <= 70.0"


def test_without_ratings_or_texts(spark):
    docs = spark.createDataFrame([(1, prose(60, 1))], "doc_id long, text string")
    ratings = spark.createDataFrame([], "doc_id long, poor boolean")
    assert rules.learn_rules(rules.text_statistics(docs), ratings) == []
    assert rules.apply_rules(rules.text_statistics(docs.limit(0)), []).count() == 0
