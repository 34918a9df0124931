"""Repeated passages on documents built for each case."""

import random

from landfall.llm import repeats
from landfall.llm.tables import stored

PICK = random.Random(4)


def sentence(words=9):
    return " ".join("".join(PICK.choices("abcdefgh", k=6)) for _ in range(words)) + "."


PASSAGE = " ".join(sentence() for _ in range(6))


def own_text():
    return " ".join(sentence() for _ in range(4))


def test_later_copies_go_and_the_first_stays(documents):
    texts = {8: f"{own_text()}\n{PASSAGE}\n{own_text()}", 3: f"{own_text()} {PASSAGE.upper()}", 9: f"{PASSAGE}\n",
             4: own_text(), 5: None, 6: "", 7: "\n \n"}
    found = {r.id: r for r in repeats.remove_repeats(documents(list(texts.items()))).collect()}
    assert set(found) == {8, 9}
    for doc_id, row in found.items():
        (span,) = row.removed
        assert texts[doc_id][span.start:span.end].split() == PASSAGE.split()
        assert span.kept_in == 3 and span.words == len(PASSAGE.split())
        assert row.text == texts[doc_id][:span.start] + texts[doc_id][span.end:]


def test_single_stock_phrases_stay(documents):
    stock = "All rights are reserved by the people who wrote this."
    rows = [(i, f"{own_text()}\n{stock}\n{own_text()}") for i in range(20)]
    assert repeats.find_repeats(stored(documents(rows))).count() == 0


def test_stock_phrases_from_different_documents_stay(documents):
    stock = [sentence() for _ in range(5)]
    rows = [(i, f"{own_text()}\n{phrase}\n{own_text()}") for i, phrase in enumerate(stock)]
    rows.append((9, f"{own_text()}\n{' '.join(stock)}\n{own_text()}"))
    assert repeats.find_repeats(stored(documents(rows))).count() == 0


def test_a_stock_phrase_inside_a_passage_goes_with_it(documents):
    stock, before, after = sentence(), *(" ".join(sentence() for _ in range(2)) for _ in range(2))
    rows = [(1, f"{own_text()}\n{stock}"), (2, f"{own_text()} {before} {stock} {after}"), (3, f"{before} {stock} {after} {own_text()}")]
    (row,) = repeats.find_repeats(stored(documents(rows))).collect()
    (span,) = row.removed
    assert (row.id, span.kept_in, rows[2][1][span.start:span.end].strip()) == (3, 2, f"{before} {stock} {after}")


def test_random_texts_lose_only_passages_that_stand_before(documents):
    known = [sentence(PICK.randint(5, 12)) for _ in range(40)]
    texts = []
    for _ in range(60):
        parts = []
        for _ in range(PICK.randint(1, 4)):
            if texts and PICK.random() < 0.5:
                source = PICK.choice(texts)
                first = PICK.randrange(len(source))
                parts += source[first:first + PICK.randint(2, 9)]
            else:
                parts += [PICK.choice(known) if PICK.random() < 0.3 else sentence(7) for _ in range(PICK.randint(1, 5))]
        texts.append(parts)
    rows = [(i, " ".join(parts)) for i, parts in enumerate(texts)]
    found = {r.id: r.removed for r in repeats.find_repeats(stored(documents(rows))).collect()}
    assert len(found) > 10
    for doc_id, removed in found.items():
        for span in removed:
            gone = rows[doc_id][1][span.start:span.end].strip()
            sentences = [s.strip() + "." for s in gone.split(".") if s.strip()]
            assert span.words >= repeats.MIN_WORDS
            earlier = " ".join(text for _, text in rows[:doc_id]) + rows[doc_id][1][:span.start]
            assert all(s in earlier for s in sentences)
            assert any(a + " " + b in earlier for a, b in zip(sentences, sentences[1:]))
    # Every long stretch of sentences that no other document has, copied from one before, is gone.
    first_in = {}
    for i, parts in enumerate(texts):
        for part in parts:
            first_in.setdefault(part, i)
    for i, parts in enumerate(texts):
        left = rows[i][1]
        for span in reversed(found.get(i, [])):
            left = left[:span.start] + left[span.end:]
        for at in range(len(parts) - 5):
            stretch = parts[at:at + 6]
            sources = {first_in[p] for p in stretch}
            if len(sources) == 1 and sources != {i} and " ".join(stretch) in rows[sources.copy().pop()][1]:
                assert " ".join(stretch) not in left


def test_repeated_rows_null_ids_and_repeats_within_a_text(documents):
    docs = documents([(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, f"{own_text()}\n" * 2)])
    found = sorted((str(r.id), r.text.strip() == "") for r in repeats.remove_repeats(docs).collect())
    assert found == [("1", True), ("2", False), ("None", True)]


def test_empty_table(documents):
    assert repeats.remove_repeats(documents([])).count() == 0


def test_short_sentences_before_a_passage_do_not_hide_its_start(documents):
    rows = [(1, PASSAGE), (2, f"{own_text()} No. Yes. {PASSAGE} So. {own_text()}")]
    (row,) = repeats.find_repeats(stored(documents(rows))).collect()
    (span,) = row.removed
    assert rows[1][1][span.start:span.end].strip() == PASSAGE


def test_units_are_sentences_and_lines():
    text = "(One.) Two three four five six! " + "word " * 60_000 + "\n\nThe end of 3.14 it is?\n"
    units = repeats.text_units(text)
    assert [u[2] for u in units] == [5, 60_000, 6]
    assert text[units[0][0]:units[0][1]] == "Two three four five six! " and units[-1][1] == len(text)


def test_short_lines_between_repeated_ones_stay_unless_they_are_repeated_too(documents):
    header, footer = (" ".join(sentence() for _ in range(3)) for _ in range(2))
    lists = ["\n".join(f"{name} {PICK.random()}" for name in ("Ada", "Ben", "Cleo")) for _ in range(2)]
    page = f"{header}\n{{}}\n{footer}"
    rows = [(1, page.format(lists[0])), (2, page.format(lists[1])), (3, page.format(lists[0]))]
    left = {r.id: r.text.strip() for r in repeats.remove_repeats(documents(rows)).collect()}
    assert left == {2: lists[1], 3: ""}


def test_lists_of_known_lines_in_a_new_order_stay(documents):
    lines = [f"item {i}" for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(PICK.sample(lines, 40)))]
    assert repeats.find_repeats(stored(documents(rows))).count() == 0


def test_passages_of_short_lines_are_found(documents):
    verse = "\n".join(sentence(PICK.randint(1, 4)) for _ in range(20))
    column = "\n".join(sentence(40).split())
    unspaced = "".join(chr(PICK.randint(0x4E00, 0x9FFF)) + "。" * (i % 12 == 11) for i in range(120))
    for passage in (verse, column, unspaced):
        rows = [(1, f"{own_text()}\n{passage}\n{own_text()}"), (2, f"Mine.\n{passage}\n{own_text()}"), (3, passage)]
        found = {r.id: r.removed for r in repeats.find_repeats(stored(documents(rows))).collect()}
        assert set(found) == {2, 3}
        for doc_id, (span,) in found.items():
            assert rows[doc_id - 1][1][span.start:span.end].strip() == passage


def test_a_line_said_over_and_over_keeps_its_first_stretch(documents):
    (row,) = repeats.remove_repeats(documents([(1, "la\n" * 100)])).collect()
    assert row.text == "la\n" * 13
