"""Mined phrases against a count of every phrase in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from frostline.llm import collocations


def plain(rows, least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\\x0A-\\x0D]", lowered):
            found = re.findall("[^\\x20\\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in frequent.items():
            inside = any(100 * b >= 80 * a for longer, b in frequent.items() if len(longer) > len(phrase) and any(
                longer[i:i + len(phrase)] == phrase for i in range(len(longer))))
            cuts = [(2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                    for k in range(1, len(phrase))]
            score, _, left, right = min(cuts)
            if not inside:
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    pick = random.Random(5)
    vocabulary = ["the", "The", "old", "port", "of", "é", "漢字", "a b", "\U0001f600"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]
    texts = ["".join(pick.choice(vocabulary) + pick.choice(ends) for _ in range(pick.randrange(200))) for _ in range(60)]
    rows = [(pick.choice(["en", "und", None]), text) for text in texts] + [("en", None), ("en", ""), ("fr", " . ,"), ("en", texts[0])] * 2
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, phrase string, w1 int")
    for least, top in ((5, 2_000), (20, 10)):
        found = collocations.mine(docs, least=least, top=top).collect()
        assert sorted(tuple(r) for r in found) == plain(rows, least, top) != []


def test_no_documents_give_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine(docs).collect() == []
