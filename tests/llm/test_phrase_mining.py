"""Phrase mining against plain counting. The texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vaglio.llm import phrase_mining

SCHEMA = "doc_id long, text string, lang string, source string, phrase string, n long"


def counted(rows):
    """Occurrences of every phrase of up to three words, by language."""
    out = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                for k in range(len(words) - size + 1):
                    out[lang or "und"][tuple(words[k : k + size])] += 1
    return out


def expected(rows, least=10, top=2000):
    out = []
    for lang, f in counted(rows).items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in chosen.items():
            if len(p) == 3:
                for inner in {p[:2], p[1:]}:
                    longest[inner] = max(longest[inner], a)
        found = []
        for p, a in chosen.items():
            if len(p) == 2 and longest[p] and 100 * longest[p] >= 50 * a:
                continue
            score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n, -s) for k, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(2)
    known = ["New", "york", "city", "a", "b", "é", "漢字", "don't", "x\x01y", "of", "the"]
    text = lambda n: "".join(pick.choice(known) + pick.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", " \r\n"]) for _ in range(n))
    out = [(k, text(pick.randint(1, 80)), ["en", "de", None, "und"][k % 4], "s", "own", 1) for k in range(120)]
    return out + [(200, None, "en", None, None, None), (201, "", None, None, None, None), (202, " \t\n", "de", None, None, None), (203, "same " * 5000, "en", "s", "", 0), *out[:5]]


def test_phrases_equal_plain_counting(spark, rows):
    found = phrase_mining.collocations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == expected(rows)
    first = phrase_mining.collocations(spark.createDataFrame(rows, SCHEMA), top=3)
    assert sorted(map(tuple, first.collect())) == expected(rows, top=3)


def test_runs_end_between_pieces(monkeypatch, rows):
    text = ("\n".join(r[1] or "" for r in rows)).encode()
    whole = Counter(phrase_mining.parse(text))
    monkeypatch.setattr(phrase_mining, "RUN", 40)
    assert Counter(phrase_mining.parse(text)) == whole


def test_no_documents_give_no_phrases(spark):
    assert phrase_mining.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
