"""Convert raw documents into packed training tokens with a five-stage :mod:`cropledger.llm` pipeline.

    spark-submit corpus_pipeline.py DATA OUT [RUN_ID]

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is
checkpointed to Parquet and read back, so losing an executor recomputes at most one stage, and a run
restarted with the same ``RUN_ID`` resumes from its first incomplete stage.

Every stage processes full texts of any length and returns empty output for empty input. All but the
last pass their input columns through, regardless of name. The first stage drops null and empty
texts. A null ``lang`` or label only excludes a row from training. Rows with the same ``doc_id`` and
text are kept or dropped together, and rows with a null ``doc_id`` are omitted from the token output.
"""

import sys
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cropledger.llm.decontamination import decontaminate
from cropledger.llm.jaccard import JaccardJoin
from cropledger.llm.language import train_language_model
from cropledger.llm.mixing import mix_documents
from cropledger.llm.queries import (
    DOMAIN_TARGETS,
    derive_domain_labels,
    compute_token_digests,
)
from cropledger.llm.tables import read_corpus_table
from cropledger.session import build_session
from cropledger.sources.output import Output

# Low enough to accept an even mix of two languages, but rejects text with no dominant language.
MIN_LANGUAGE_SCORE = 0.4
# Fraction of tokens to retain, so the mixture can meet its targets without oversampling documents.
TOKEN_BUDGET = 0.7


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language, dropping documents with no letters or a low confidence score."""
    predictions = train_language_model(docs).identify(
        docs.select(struct("*").alias("doc"), "text")
    )
    relabelled_doc = col("doc").withField("lang", col("lang_pred")).alias("doc")
    return (
        predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select(relabelled_doc)
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents so that the domain distribution matches ``DOMAIN_TARGETS``."""
    domains = derive_domain_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    return mix_documents(
        docs, domains, DOMAIN_TARGETS, budget=TOKEN_BUDGET, max_rate=1.0
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum, read back from those files."""
    return compute_token_digests(docs, out_dir)


STAGES: list[tuple[str, Callable[..., DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("jaccard_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_targets),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Writes one table per stage, plus the ``tokens`` files, to ``out_dir`` (default: a new shared directory).
    Existing output is overwritten, except for stages already completed there under the same ``run_id``.
    """
    output = Output(spark, out_dir, run_id)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output.stage(
            name,
            partial(
                _run_and_write_stage, output, name, partial(stage, spark, docs, sf_dir)
            ),
        )
        docs = spark.read.parquet(output.path(name))
    return docs


def _run_and_write_stage(output: Output, name: str, stage: partial) -> None:
    if stage.func is write_tokens:
        with output.replacing("tokens") as tokens_dir:
            output.write(name, stage(tokens_dir))
    else:
        output.write(name, stage())


if __name__ == "__main__":
    if len(sys.argv) not in (3, 4):
        sys.exit(__doc__)
    print(run(build_session(), *sys.argv[1:]).count(), "documents written")
