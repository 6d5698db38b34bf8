"""Tests that only a fraction of the corpus's words is shuffled at once, however many large buckets a line is in."""

import random

from dunlin.llm import lines
from dunlin.llm.line_segments import telling_words
from tests.llm.support import documents, replace_words, make_text


def test_large_buckets_are_searched_in_batches_without_missing_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    passages = [make_text(seed, 10) for seed in range(40)]
    texts = [*passages, *(" ".join(rng.sample(passages, 6)) for _ in range(900))]
    # After these edits, the only intact segments lie inside a common passage.
    near_duplicates = [
        replace_words(text, 9, 10, 19, 20, 29, 30, 39, 40, 49, 50)
        for text in texts[100:160]
    ]
    words_per_batch = []

    def spy_telling_words(members, tolerance):
        words_per_batch.append(members.selectExpr("nvl(sum(n_words), 0)").first()[0])
        return telling_words(members, tolerance)

    monkeypatch.setattr(lines, "telling_words", spy_telling_words)
    deduplicated = lines.deduplicate_lines(
        documents(spark, enumerate(texts + near_duplicates))
    )
    removed_ids = {
        row.doc_id
        for row in deduplicated.filter("size(removed_lines) > 0")
        .select("doc_id")
        .collect()
    }
    assert removed_ids == set(range(len(texts), len(texts) + len(near_duplicates)))
    assert max(words_per_batch) < sum(words_per_batch) / 2 and sum(
        words_per_batch
    ) > 2 * sum(len(text.split()) for text in texts + near_duplicates)
