"""Phrases against counting them all in plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.llm import phrases

PICK = random.Random(3)


def plain_phrases(rows, min_count, top):
    """(lang, rank, phrase, a, l, r, n, score) by trying every phrase."""
    seen, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = tuple(re.findall(r"[^ \t]+", piece))
            total[lang] += len(words)
            seen.update((lang, words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + 4) + 1))
    candidates = {k: a for k, a in seen.items() if a >= min_count and len(k[1]) > 1}
    found = {}
    for (lang, words), a in candidates.items():
        around = [b for (other, longer), b in candidates.items() if other == lang and len(longer) > len(words)
                  and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 80 * a for b in around):
            continue
        score, _, left, right = min((2_000_000 * a // (seen[lang, words[:k]] + seen[lang, words[k:]]), k,
                                     seen[lang, words[:k]], seen[lang, words[k:]]) for k in range(1, len(words)))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)]


def random_text(size):
    words = ["new", "York", "NEW", "city", "é", "É", "of", "the", "a b", " ", "x-1"]
    return "".join(PICK.choice(words) + PICK.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", "\x0b", ""])
                   for _ in range(size))


@pytest.mark.parametrize("block_bytes", [2**20, 40])
def test_equals_counting_every_phrase(spark, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block_bytes)
    rows = [(i, random_text(PICK.randint(0, 60)), PICK.choice(["en", "en", "fr", None])) for i in range(150)]
    rows += [(200, None, "en"), (201, "", "de"), (202, " ,. \n", None), (203, "new york city hall " * 40, "xx")]
    rows += rows[:20]
    found = phrases.mine_phrases(documents(rows), min_count=5, top=40).collect()
    wanted = plain_phrases([(text, lang) for _, text, lang in rows], 5, 40)
    assert len(wanted) > 60
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_blocks_end_where_pieces_end(monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 8)
    texts = [b"ab cd ef gh ij kl. mn", b"", b"one, two, three, four, five", b"x"]
    assert [b.split() for b in phrases.blocks(texts)] == [
        [b"ab", b"cd", b"ef", b"gh", b"ij", b"kl."], [b"mn"], [b"one,", b"two,"], [b"three,", b"four,"], [b"five", b"x"]]


def test_no_documents_and_no_words(documents):
    assert phrases.mine_phrases(documents([])).count() == 0
    assert phrases.mine_phrases(documents([(1, None), (2, "!")]), min_count=1).count() == 0


def test_tasks_hold_few_rows_at_a_time(spark, documents, monkeypatch):
    name, seen, stored = "spark.sql.execution.arrow.maxRecordsPerBatch", [], phrases.written
    monkeypatch.setattr(phrases, "written", lambda *given: seen.append(spark.conf.get(name)) or stored(*given))
    usual = spark.conf.get(name)
    docs = documents([(i, "a b", f"l{i}") for i in range(50)]).coalesce(1)
    relation = phrases.occurrences_of_words(docs, F.col("lang"), F.col("text"))
    frequent = phrases.count_phrases(relation)
    for rows in (relation, phrases.occurrences_of_longer(relation, frequent, 2)):
        files = Counter(row[0] for row in rows.select(F.input_file_name()).collect())
        assert sum(files.values()) == 50
        assert max(files.values()) <= phrases.ROWS_PER_FILE
    assert seen == [usual, str(phrases.ROWS_PER_BATCH)]
    assert spark.conf.get(name) == usual
