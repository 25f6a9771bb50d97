"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

import pytest

from vaglio.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def best_by_search(kinds):
    """The cheapest audit by trying every edit of every row and every place for up to two insertions."""
    ways = {("", ""): 0}
    for kind in [*kinds, None]:
        for (roles, audit), cost in list(ways.items()):
            for new in ("u", "a", "ua", "au"):
                ways.setdefault((roles + new, audit + "I" * len(new)), cost + 5 * len(new))
        if kind is None:
            break
        fault, initial = divmod(kind, 4)
        found = {}
        for (roles, audit), cost in ways.items():
            more = 5 * (fault == 1)
            ends = [("", "D", 2)] + ([("sua "[initial], "K", more), ("u", "R", 1 + more), ("a", "R", 1 + more)] if fault != 2 else [])
            for role, letter, price in ends:
                key = roles + role, audit + letter
                if re.fullmatch("(s?(ua)*u?)?", key[0]):
                    found[key] = min(found.get(key, 99), cost + price)
        ways = found
    return min((cost, audit) for (roles, audit), cost in ways.items() if re.fullmatch("(s?(ua)+)?", roles))


def test_the_cheapest_and_first_audit_is_found():
    pick = random.Random(3)
    cases = [list(c) for n in range(3) for c in product(range(12), repeat=n)] + [[pick.randrange(12) for _ in range(4)] for _ in range(40)]
    for kinds in cases:
        assert repair.cheapest_edits(bytes(kinds)) == best_by_search(kinds), kinds


def test_long_conversations_do_not_depend_on_where_integers_end(monkeypatch):
    pick = random.Random(5)
    cases = [bytes(pick.choice((0, 1, 1, 2, 2, 3, 5, 6, 9)) for _ in range(60)) for _ in range(40)]
    whole = [repair._edits(c) for c in cases]
    monkeypatch.setattr(repair, "ROWS", 3)
    assert [repair._edits(c) for c in cases] == whole


@pytest.fixture(scope="module")
def rows():
    return [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello?", None), (1, 2, "assistant", "Hi!", None),
        (2, 0, "user", "One.", None), (2, 0, "user", "One.", None), (2, 3, "assistant", "no end", None),
        (3, None, None, None, None), (3, None, "user", "", None),
        (4, 5, "assistant", "Only an answer. \n", None),
        (None, 1, "user", "Tell me.", None), (None, 2, "user", "Now!", None),
    ]


def test_report_on_odd_conversations(spark, rows):
    ids = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, None)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(3), ids).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!")),
        2: (2, 0, 1, 1, 1, 6, "DDD", digest("")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest("")),
        4: (0, 0, 0, 0, 0, 2, "D", digest("")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 1, 1, "KR", digest("user:Tell me.\nassistant:Now!")),
    }


def test_no_conversations_give_none(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair.conversation_report(nothing, nothing).count() == 0
