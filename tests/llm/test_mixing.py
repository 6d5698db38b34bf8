"""Test that a data mixture meets each source's token target and interleaves the sources evenly."""

import re
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from dunlin.errors import InputError
from dunlin.llm.mixing import MixturePlan
from dunlin.llm.queries import source_mix
from tests.llm.support import documents, make_text
from tests.support import assert_same_rows, read_rows

# Sorted by code point, the sources are "", "B", "a", "z" and null, so their weights are 5, 2, 1, 5 and 2.
ROWS = [
    *((i, make_text(i, 10), "") for i in range(10)),
    *((100 + i, make_text(i, 20), "B") for i in range(45)),
    *((200 + i, make_text(i, 20), "a") for i in range(150)),
    (400, make_text(1, 5000), "a"),
    (500, None, "z"),
    (501, " \n", "z"),
    (None, make_text(2, 400), None),
    *[(600, "\t " + make_text(3, 200).replace(" ", " \n"), None)] * 3,
]
# Of 10,000 words, "" is capped at 300 and "z" at 0, then "B" at 2,700 and null at 3,000. "a" gets the remainder.
TARGETS = {"": 300, "B": 2700, "a": 4000, "z": 0, "null": 3000}


@pytest.fixture(scope="module")
def mix(spark):
    return MixturePlan(documents(spark, ROWS, "source string"), block_tokens=16)


@pytest.fixture(scope="module")
def allocation(mix):
    return mix.allocation().toArrow()


def test_redistributes_excess_from_capped_sources(allocation):
    allocation_pdf = allocation.to_pandas().fillna({"source": "null"})
    by_source = allocation_pdf.groupby("source")
    assert len(allocation_pdf) == len(ROWS) and allocation_pdf["size"].sum() == 10_000
    assert by_source.target.first().to_dict() == pytest.approx(TARGETS)
    assert by_source.taken.sum().to_dict() == TARGETS
    assert by_source.source_size.first().equals(
        by_source["size"].sum().rename("source_size")
    )
    assert (allocation_pdf.taken <= 3 * allocation_pdf["size"]).all()


def test_allocation_is_independent_of_row_order(spark, allocation):
    assert_same_rows(
        MixturePlan(
            documents(spark, ROWS[::-1], "source string"), block_tokens=16
        ).allocation(),
        allocation,
    )


def test_blocks_are_full_and_sources_are_evenly_interleaved(mix):
    chunks_pdf = (
        mix.pieces()
        .selectExpr("*", "nvl(origin.source, 'null') AS source")
        .toArrow()
        .to_pandas()
    )
    chunks_pdf = chunks_pdf.sort_values(["slot", "position"])
    assert (chunks_pdf.groupby("slot").n_tokens.cumsum() - chunks_pdf.n_tokens).equals(
        chunks_pdf.position
    )
    slots_pdf = chunks_pdf.groupby(["slot", "source"], as_index=False).n_tokens.sum()
    assert (
        slots_pdf.slot.is_unique
        and (
            slots_pdf[slots_pdf.duplicated("source", keep="last")].n_tokens == 16
        ).all()
    )
    for source in slots_pdf.source.unique():
        source_mask = (slots_pdf.source == source).to_numpy()
        assert np.abs(np.cumsum(source_mask - source_mask.mean())).max() < 4


def test_mixed_document_word_counts_match_allocation(mix):
    mixed_pdf = mix.documents().toArrow().to_pandas().fillna({"source": "null"})
    assert (
        mixed_pdf.text.map(lambda text: len(text.split())).tolist()
        == mixed_pdf.taken.tolist()
    )
    assert mixed_pdf.groupby("source").taken.sum().to_dict() == {
        source: n for source, n in TARGETS.items() if n
    }
    assert (mixed_pdf.taken < mixed_pdf["size"]).sum() == 1 and set(mixed_pdf.key) == {
        "extra"
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_allocates_zero_tokens(spark, rows):
    actual = MixturePlan(documents(spark, rows, "source string")).allocation().collect()
    assert [(row.size, row.target, row.taken) for row in actual] == [(0, 0, 0)] * len(
        rows
    )


def test_weights_must_be_positive(spark):
    with pytest.raises(InputError):
        MixturePlan(documents(spark, [], "source string"), weights=(1, 0))


def test_schedule_matches_sequential_bit_reversal_reference(mix):
    block_sources = [
        source for source, target in TARGETS.items() for _ in range(0, target, 16)
    ]
    num_bits = (len(block_sources) - 1).bit_length()
    block_counts = Counter()
    expected = []
    for slot in range(2**num_bits):
        if (index := int(f"{slot:0{num_bits}b}"[::-1], 2)) < len(block_sources):
            expected.append(
                (slot, block_sources[index], block_counts[block_sources[index]])
            )
            block_counts[block_sources[index]] += 1
    schedule_df = mix.schedule().selectExpr(
        "slot", "nvl(origin.source, 'null')", "block"
    )
    assert sorted(map(tuple, schedule_df.collect())) == expected


def test_sample_mixture_matches_iterative_redistribution_reference(
    spark, larger_sample
):
    docs = {row["doc_id"]: row for row in read_rows(larger_sample, "documents")}
    sizes = Counter()
    for row in docs.values():
        row["size"] = len(re.findall(r"[^ \t-\r]+", row["text"] or ""))
        sizes[row["source"]] += row["size"]
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets, excess = Counter(), sizes.total()
    while excess > 1e-6:
        uncapped = [source for source in sizes if targets[source] < 3 * sizes[source]]
        shares = {
            source: excess * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        targets.update(
            {
                source: min(share, 3 * sizes[source] - targets[source])
                for source, share in shares.items()
            }
        )
        excess = sizes.total() - targets.total()
    allocated_tokens = Counter()
    for row in source_mix(spark, larger_sample).collect():
        input_doc = docs.pop(row.doc_id)
        source = input_doc["source"]
        assert (row.size, row.source_size, row.target) == (
            input_doc["size"],
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken <= 3 * row.size
        allocated_tokens[source] += row.taken
    assert not docs and dict(allocated_tokens) == pytest.approx(dict(targets), abs=1)
