"""Queries that run each corpus operator on its full table with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm import toxicity
from dunlin.llm.decontamination import find_contamination
from dunlin.llm.languages import fit_language_model, identify_languages
from dunlin.llm.lines import deduplicate_lines
from dunlin.llm.main_text import extract_main_text
from dunlin.llm.minhash import find_near_duplicate_groups
from dunlin.llm.mixing import MixturePlan
from dunlin.llm.neighbours import find_nearest_neighbours
from dunlin.llm.personal_data import find_personal_data, train_personal_data_tagger
from dunlin.llm.personal_patterns import KINDS
from dunlin.llm.quality import THRESHOLD, fit_quality_model
from dunlin.llm.tables import read_corpus_table
from dunlin.llm.tokens import Tokenizer, attribute_tokens, get_default_vocabulary_path


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document and attribute them to its lines."""
    tokenizer = Tokenizer(vocabulary_path or get_default_vocabulary_path())
    counts_df = attribute_tokens(
        read_corpus_table(spark, data_dir, "documents"), tokenizer
    )
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "n_outside", "sections")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on two-word shingles."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, similarity=0.8
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduplicated_df = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated_df.select("doc_id", "text", "n_lines", "removed_lines")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and its spans, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "spans")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the regex matches, plus all spans as a string."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = find_personal_data(docs, train_personal_data_tagger(docs))
    regex_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(regex_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(regex_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mixture with source weights 5, 2, 1 and at most three epochs."""
    return MixturePlan(
        read_corpus_table(spark, data_dir, "documents"), weights=(5, 2, 1), max_epochs=3
    ).allocation()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one of five folds from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.withColumn("held_out", _in_fold(0, of=5))
    model = fit_quality_model(docs.filter("NOT held_out"), labels)
    scored_df = docs.select("doc_id", "held_out", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, holding out one of five folds from training."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    labels = read_corpus_table(
        spark, data_dir, "labels", {"doc_id": "bigint", "toxic": "int"}
    )
    model = toxicity.fit_toxicity_model(docs.filter("NOT held_out"), labels)
    scored_df = docs.select("doc_id", "held_out", model.score("text").alias("score"))
    return scored_df.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
