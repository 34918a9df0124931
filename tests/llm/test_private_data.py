"""Personal data: forms against plain patterns, and identifiers found by their context.

All names, numbers and addresses here are made up for the tests.
"""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import private_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+){3}",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", match[0])]
            double = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in match[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(double)) % 10 == 0
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *match.span()))
    return found


@settings(max_examples=1500, deadline=None)
@given(st.one_of(*(st.text(alphabet, max_size=60) for alphabet in ("a@.-é ", "12.3 -+(", "b@.c_%\n", "0123456789 -"))))
def test_forms_match_plain_patterns(text):
    assert private_data.spans_by_form(text) == plain_spans(text)


EVERY_PAIR = np.full(2**18, 2**64 - 1, np.uint64)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["Reach", "me", "(Zoë_k),", "--", "a@b.example", "<c@d.example>", "10.0.0.1", "+1 202 555 0143",
                                 "4111 1111 1111 1111", "\x1c", "\u2003", "\n", "ΟΔΟΣ", "東京"]), max_size=12).map(" ".join))
def test_places_beside_word_pairs(text):
    """Every word two words after or one before a pair's start counts, unless it overlaps a span by form."""
    words = [m.span() for m in re.finditer(r"\S+", text)]
    spans = private_data.spans_by_form(text)
    pairs = private_data.pair_hashes([text[a:b].lower() for a, b in words]).tolist()
    expected = sorted((side, pair, words[at]) for i, pair in enumerate(pairs) for side, at in (("before", i + 2), ("after", i - 1))
                      if 0 <= at < len(words) and not any(s < words[at][1] and words[at][0] < e for _, s, e in spans))
    assert sorted(private_data.pattern_places(text, EVERY_PAIR)) == [(side, pair) for side, pair, _ in expected]
    found = [(side, pair, start, end) for side, pair, _, start, end, _ in private_data.slots(text, EVERY_PAIR) if start < end]
    cores = [(side, pair, a + core.start(), a + core.end()) for side, pair, (a, b) in expected
             if (core := private_data.CORE.search(text[a:b]))]
    assert sorted(found) == sorted(cores)


def test_counting_places_names_no_words(monkeypatch):
    """Only the words around trusted patterns need names, not those at every place of a candidate."""
    monkeypatch.setattr(private_data, "_name", None)
    assert len(list(private_data.pattern_places("we met under the old bridge", EVERY_PAIR))) == 8


@pytest.mark.parametrize("text", ["a" * 500_000, "1" * 500_000, "1." * 250_000, "a.b" * 100_000 + "@", "+1" * 250_000])
def test_long_runs_take_no_longer_than_others(text):
    assert len(private_data.spans_by_form(text)) >= 0
    assert len(private_data.mentions(text, [])) <= 1


def test_context_reveals_identifiers_of_unknown_form(documents):
    rows = [(i, f"some text. Reach me under user{i}@mail.example any time") for i in range(30)]
    rows += [(100, "hello. Reach me under kz-4471x any time"), (101, "there are 12345 people in this town"),
             (102, None), (103, ""), (104, "call +1 202 555 0143 or 10.0.0.1 now"), (104, "call +1 202 555 0143 or 10.0.0.1 now")]
    found = private_data.find_private_data(documents(rows)).collect()
    spans = {r.id: [(s.kind, rows[[i for i, _ in rows].index(r.id)][1][s.start:s.end]) for s in r.spans] for r in found}
    assert len(found) == len(rows)
    assert spans[5] == [("email", "user5@mail.example")]
    assert spans[100] == [("identifier", "kz-4471x")]
    assert spans[101] == spans[102] == spans[103] == []
    assert spans[104] == [("ip", "10.0.0.1"), ("phone", "+1 202 555 0143")]


def test_context_reveals_names_without_digits(documents):
    rows = [(i, f"some text. Reach me under user{i}@mail.example any time") for i in range(30)]
    rows += [(100, "hello. Reach me under (marlowe_k), any time"), (101, "we met under the old bridge any day")]
    rows += [(200 + i, f"sent to u{i}@mail.example today") for i in range(3)]
    rows += [(300 + i, "it was sent to the office") for i in range(30)] + [(400, "Reach me under the bridge")]
    found = {r.id: [rows_text[s.start:s.end] for s in r.spans if s.kind == "identifier"]
             for r in private_data.find_private_data(documents(rows)).collect() for rows_text in [dict(rows)[r.id]]}
    assert {i: words for i, words in found.items() if words} == {100: ["marlowe_k"]}


def test_words_found_by_one_pattern_reveal_another(documents):
    rows = [(i, f"Reach me under user{i}@mail.example any time") for i in range(30)]
    rows += [(100 + i, f"Reach me under {name} any time") for i, name in enumerate(("marlowe", "quince", "tansy"))]
    rows += [(200 + i, f"the handle is {name} over there") for i, name in enumerate(("marlowe", "quince", "tansy", "sorrel"))]
    rows += [(300 + i, "the house over there is old") for i in range(9)]
    found = {r.id: [dict(rows)[r.id][s.start:s.end] for s in r.spans if s.kind == "identifier"]
             for r in private_data.find_private_data(documents(rows)).collect()}
    names = ["marlowe", "quince", "tansy"]
    wanted = {100 + i: [n] for i, n in enumerate(names)} | {200 + i: [n] for i, n in enumerate([*names, "sorrel"])}
    assert {i: words for i, words in found.items() if words} == wanted


def test_empty_table(documents):
    assert private_data.find_private_data(documents([])).count() == 0


def test_query_counts_its_spans(spark, sf01):
    found = private_data.document_private_data(spark, sf01).toPandas()
    assert len(found) == 1000 and found["n_card"].sum() > 0
    for kind in private_data.KINDS:
        assert found["spans"].str.count(f"{kind}:").equals(found[f"n_{kind}"].astype(int))
