"""Tests that the words of candidate lines are fetched one chunk of the corpus at a time."""

from dunlin.llm import lines
from dunlin.llm.line_segments import EditTolerance
from dunlin.llm.scratch import Scratch
from tests.llm.support import documents, replace_words, make_text


def test_each_candidate_join_shuffles_less_than_half_of_the_lines(spark, monkeypatch):
    texts = [make_text(seed, 20) for seed in range(300)]
    docs = documents(
        spark, enumerate([*texts, *(replace_words(text, 3, 11) for text in texts[:50])])
    )
    original_named_in = lines._named_in
    shuffled_counts = []

    def spy_named_in(df, *args):
        shuffled_counts.append(df.count())
        return original_named_in(df, *args)

    monkeypatch.setattr(lines, "_named_in", spy_named_in)
    with Scratch(spark) as scratch:
        candidates = lines._find_candidates(
            scratch.keep(lines._get_distinct_lines(docs)), EditTolerance(0.8), scratch
        ).suspects
        candidate_ids = sorted(
            doc_id for (doc_id,) in candidates.select("first.doc_id").collect()
        )
    assert candidate_ids == [*range(50), *range(300, 350)]
    assert sum(shuffled_counts) == 350 > 2 * max(shuffled_counts)
