"""Packing: ids against the tokenizers library, and plans that lose nothing."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landfall.llm import packing
from landfall.llm.tables import written

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoders():
    with open(VOCABULARY, encoding="utf-8") as file:
        return packing.load_tokenizer(file.read()), Tokenizer.from_file(VOCABULARY)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"])))
def test_ids_equal_those_of_the_tokenizers_library(encoders, text):
    fast, reference = encoders
    for variant in (text, f"{text} it's <|endoftext|>{text}\n\n  {text}"):
        assert fast.encode(variant, allowed_special="all") == reference.encode(variant, add_special_tokens=False).ids


@pytest.mark.parametrize("run", [" " * 1_000_000, "\n" * 1_000_000, " " * 5_000_000, "\n" * 5_000_000])
def test_very_long_white_space_is_packed(spark, documents, encoders, run):
    pieces = packing.tokenise(documents([(1, f"some{run}text")])).orderBy("piece").collect()
    wanted = np.array([*encoders[1].encode(f"some{run}text", add_special_tokens=False).ids, packing.SEPARATOR], "<u4")
    assert b"".join(p.ids for p in pieces) == wanted.tobytes()


@settings(max_examples=200, deadline=None)
@given(size=st.integers(1, 40), data=st.data())
def test_plan_places_every_piece_without_gaps(size, data):
    counts = data.draw(st.dictionaries(st.integers(1, size), st.integers(0, 30)))
    taken, sequences = Counter(), defaultdict(list)
    for length, first, count, sequence, offset in packing.plan_sequences(counts, size):
        assert first == taken[length]
        taken[length] += count
        for i in range(count):
            sequences[sequence + i].append((offset, length))
    assert taken == +Counter(counts)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    # No two sequences could be one.
    fills = sorted(sum(length for _, length in places) for places in sequences.values())
    assert len(fills) < 2 or fills[0] + fills[1] > size


def test_many_small_pieces_fill_the_sequences():
    counts = {2048: 10, 1500: 400, 900: 300, 300: 2000, 37: 9000, 5: 4000}
    used = 1 + max(s + c - 1 for _, _, c, s, _ in packing.plan_sequences(counts))
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 2048 + 1


def test_documents_come_back_whole(documents, encoders):
    rows = [(1, "one two three " * 3000), (2, None), (3, ""), (4, "short"), (5, "short"), (5, "short"), (None, "x y")]
    pieces = written(packing.tokenise(documents(rows), VOCABULARY), "pieces")
    found = packing.pack(pieces).toPandas()
    assert found["length"].max() == 2048 and (found["offset"] + found["length"]).max() <= 2048
    long = found[found["id"] == 1].sort_values("piece")
    assert (long["length"].iloc[1:] == 2048).all()
    assert long["start"].tolist() == [0, *np.cumsum(long["length"])[:-1]]
    ids = np.frombuffer(b"".join(long["ids"]), "<u4")
    assert ids.tolist() == [*encoders[1].encode(rows[0][1], add_special_tokens=False).ids, 0]
    assert sorted(found.loc[found["id"].isin([2, 3]), "length"]) == [1, 1]
    assert len(found) == len(rows) - 1 + len(long)
    for _, places in found.groupby("sequence_id"):
        places = places.sort_values("offset")
        assert places["offset"].tolist() == [0, *np.cumsum(places["length"])[:-1]]


def test_checksums_and_empty_table(documents):
    row = packing.packed_documents(documents([(4, "")])).first()
    assert (row.length, row.ids_crc32) == (1, zlib.crc32(bytes(4)))
    assert packing.packed_documents(documents([])).count() == 0
