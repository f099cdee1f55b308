"""Queries that run each corpus operator over the full tables of a data directory, returning compact result rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    collect_list,
    crc32,
    expr,
    get,
    isnull,
    lit,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    trim,
)

from cropledger.functions import nested_literal
from cropledger.llm.chat import ChatTemplate, format_conversations, text_parts
from cropledger.llm.decontamination import find_contamination
from cropledger.llm.host_rules import apply_host_rules
from cropledger.llm.jaccard import JaccardJoin
from cropledger.llm.language import train_language_model
from cropledger.llm.mixing import fit_mixture, train_domain_classifier
from cropledger.llm.periodic import RunDetector
from cropledger.llm.phrases import mine_collocations
from cropledger.llm.quality import train_quality_classifier
from cropledger.llm.sharding import assign_shards
from cropledger.llm.substrings import remove_repeated_passages
from cropledger.llm.tables import read_corpus_table
from cropledger.llm.token_files import read_token_files, write_token_files
from cropledger.llm.toxicity import train_toxicity_model
from cropledger.session import generate_temp_path, materialize

SHARD_COUNT = 40
TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Target token share per domain: well-formed prose in each language, plus all low-quality text.
DOMAIN_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.11, "low_quality": 0.02}


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format plain-text ``turns``, then hash each conversation's turns and loss text as parsed from the output.

    Partial SHA-256 digests can't be merged, so unlike formatting, this check collects each conversation into one row.
    """
    segments = format_conversations(
        turns.withColumn("parts", text_parts("text")), template
    )
    segment_struct = struct(
        isnull("segment"), "segment", "portion", "formatted", "loss_spans"
    )
    sorted_segments = sort_array(collect_list(segment_struct))
    loss_texts = transform(
        "segments",
        lambda segment: template.loss_text(segment.formatted, segment.loss_spans),
    )
    grouped = segments.groupBy("conv_id").agg(sorted_segments.alias("segments"))
    texts = grouped.withColumns(
        {
            "formatted": array_join("segments.formatted", ""),
            "loss": array_join(loss_texts, ""),
        }
    )
    return texts.withColumn("turns", template.parse_turns("formatted")).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        r"sha2(array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), ''), 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity grade: 0 is non-toxic, 1 is toxic, and 2 is both toxic and low quality."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, data_dir, "labels")
    grades = labels.selectExpr("doc_id", "toxic * IF(quality = 0, 2, 1) AS grade")
    return train_toxicity_model(docs, grades).grade(docs).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, clustered by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = expr("crc32(binary(coalesce(text, ''))) AS text_crc32")
    assignments = assign_shards(
        docs, ("lang", "source", "n_chars"), shard_count=SHARD_COUNT, carry=[checksum]
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "carried.text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", expr("crc32(binary(string(doc_id))) % 4 = 2"))
    model = train_language_model(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates as connected components, linking documents with word 3-gram Jaccard similarity >= 0.9."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules and the failure rate of its source."""
    evaluated = apply_host_rules(read_corpus_table(spark, data_dir, "documents"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host", "host_failure_rate"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and hash the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", _hash_words("text").alias("kept_sha256")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and hash the ids of the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def compute_token_digests(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, then read them back and return each document's offset and checksum.

    ``out_dir`` defaults to a new shared temp directory, and ``tokenizer_dir`` to ``$TOKENIZER_DIR``.
    """
    output_path = out_dir or generate_temp_path(docs.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(
        docs, output_path, tokenizer_path, END_OF_DOCUMENT_ID, by_word=True
    )
    tokens = read_token_files(docs.sparkSession, output_path, as_bytes=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def packed_tokens(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files and read them back. See :func:`compute_token_digests`."""
    return compute_token_digests(
        read_corpus_table(spark, data_dir, "documents"), out_dir
    )


def derive_domain_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labelled document's ``domain``: its language, or ``low_quality`` regardless of language."""
    labelled = docs.select("doc_id", "lang").join(
        labels.select("doc_id", "quality"), "doc_id"
    )
    return labelled.selectExpr(
        "doc_id",
        "CASE quality WHEN 0 THEN 'low_quality' WHEN 1 THEN lang END AS domain",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates that rebalance the corpus to ``DOMAIN_TARGETS`` at its current size.

    Each row also has the document's most likely ``domain`` and that domain's target and expected token counts.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    classifier = train_domain_classifier(
        docs, derive_domain_labels(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    classified = materialize(
        classifier.classify(docs).select("doc_id", "source", "n_tokens", "posteriors")
    )
    mixture = fit_mixture(classified, classifier.domains, DOMAIN_TARGETS)
    argmax_index = expr("int(array_position(posteriors, array_max(posteriors))) - 1")
    domain = get(nested_literal(classifier.domains, "array<string>"), argmax_index)
    return mixture.assign(classified).select(
        "doc_id",
        "source",
        "n_tokens",
        domain.alias("domain"),
        array_max("posteriors").alias("posterior"),
        "rate",
        "copies",
        nested_literal(mixture.target_tokens, "map<string, double>")[domain].alias(
            "domain_target_tokens"
        ),
        nested_literal(mixture.expected_tokens, "map<string, double>")[domain].alias(
            "domain_expected_tokens"
        ),
    )


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Detect periodic runs and return each document's longest run, plus hashes of all runs and the collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> struct(-run.length AS shortness, run.start, run.period)))"
    run_lines_sql = r"transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n')"
    return (
        RunDetector()
        .detect(docs)
        .withColumn("longest", expr(longest_run_sql))
        .select(
            "doc_id",
            expr("bigint(size(runs)) AS n_runs"),
            "longest.start",
            expr("-longest.shortness AS length"),
            "longest.period",
            expr("-1000 * longest.shortness div longest.period AS exponent_milli"),
            expr(f"sha2(array_join({run_lines_sql}, ''), 256) AS runs_sha256"),
            _hash_words("collapsed").alias("collapsed_sha256"),
        )
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams in each language."""
    return mine_collocations(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and ``n_chars``, holding out a third of the labels from training."""
    held_out = expr("crc32(binary(string(doc_id))) % 3 = 1")
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    classifier = train_quality_classifier(
        docs, labels.filter(~held_out), metadata=["n_chars"]
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def _hash_words(text_col: str) -> Column:
    """Return the SHA-256 of a text's words, joined by single spaces."""
    single_spaced = regexp_replace(
        coalesce(text_col, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return sha2(trim(single_spaced), 256)
