"""Identify measure rows in the sections of crops that have no label rules.

The rules for other crops provide labeled training data for a naive Bayes classifier, which learns
the wording of planted area, harvested area and yield rows. Wording alone is ambiguous: a corn
section also lists the areas of other feed grains. A crop's three rows are adjacent, however, so the
highest-scoring block of three consecutive rows is selected, provided it ends in a likely yield row.
"""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    element_at,
    explode,
    expr,
    forall,
    isnotnull,
    lag,
    lit,
    regexp_extract,
    regexp_extract_all,
)

from cropledger.domain import MEASURE_KEY, MEASURES, MONTH_KEY, VINTAGES
from cropledger.functions import evaluate_once
from cropledger.operators.ranking import get_top_n_per_key
from cropledger.operators.section_audits import explode_section_lines
from cropledger.operators.text_measures import parse_measure_lines

# Minimum predicted probability of its measure for a row in the best block to be accepted.
# Unseen labels score above this threshold; rows of another known class score far below it.
MIN_PROBABILITY = 0.02

# Class indices follow the order of MEASURES, with one extra class for all other rows.
_OTHER_CLASS = len(MEASURES)
_NUM_HASH_FEATURES = 2**14

# Match a label followed by at least two value-like tokens, even if they are malformed.
_LOOSE_VALUE_PATTERN = r"(?:n/?an?|-+|[+-]?\.?[0-9][^ ]*+(?<!/))"
_LOOSE_ROW_PATTERN = rf"\A([^0-9 ].*?)(?: {_LOOSE_VALUE_PATTERN}(?= |\z)){{2}}"


def find_candidate_rows(sections: DataFrame) -> DataFrame:
    """Return the lines that look like table rows, with their ``row_label``."""
    return (
        explode_section_lines(sections)
        .selectExpr(*MONTH_KEY, "line_no", "array_join(words, ' ') AS line_text")
        .withColumn(
            "row_label",
            evaluate_once(regexp_extract("line_text", _LOOSE_ROW_PATTERN, 1)),
        )
        .filter("row_label <> ''")
    )


def collect_rule_matched_lines(measure_lines: DataFrame) -> DataFrame:
    """Collect the three measures' line numbers as ``rule_lines`` for each section the rules fully parse."""
    line_no_exprs = (
        expr(f"max(line_no) FILTER (WHERE measure_name = '{name}' AND status = 'ok')")
        for name in MEASURES
    )
    files = (
        parse_measure_lines(measure_lines)
        .groupBy(MONTH_KEY)
        .agg(array(*line_no_exprs).alias("rule_lines"))
    )
    return files.filter(forall("rule_lines", isnotnull))


def train_row_classifier(
    candidates: DataFrame, rule_lines: DataFrame
) -> NaiveBayesModel | None:
    """Train a classifier that predicts a row's measure from its label, or return None without training data.

    Identical row labels are counted first, so the model is fitted on one weighted row per label and class.
    """
    if rule_lines.isEmpty():
        return None
    label = expr(
        f"double(coalesce(nullif(array_position(rule_lines, line_no), 0) - 1, {_OTHER_CLASS})) AS label"
    )
    label_counts = (
        candidates.join(rule_lines, MONTH_KEY).groupBy("row_label", label).count()
    )
    return NaiveBayes(weightCol="count", smoothing=1e-4).fit(
        _with_term_frequencies(label_counts)
    )


def classify_rows(
    model: NaiveBayesModel | None, files: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the predicted line, its ``probability`` and its parsed values for each file and measure."""
    if model is None:
        scored = candidates.withColumn("chances", lit([0.0] * len(MEASURES)))
    else:
        scored = model.transform(_with_term_frequencies(candidates))
        scored = scored.withColumn("chances", vector_to_array(scored["probability"]))
    predictions = (
        _select_best_blocks(scored)
        .selectExpr(*MONTH_KEY, "inline(block)")
        .filter(f"probability >= {MIN_PROBABILITY}")
    )
    expected_measures = files.select(
        *MONTH_KEY, explode(lit(list(MEASURES))).alias("measure_name")
    )
    lines = expected_measures.join(predictions, MEASURE_KEY, "left").withColumn(
        "strip_words", array("row_label")
    )
    return parse_measure_lines(lines).select(
        *MEASURE_KEY, "line_no", "row_label", "probability", "status", *VINTAGES
    )


def held_out_accuracy(
    candidates: DataFrame, rule_lines: DataFrame, held_out_share: float
) -> DataFrame:
    """Compute per-measure accuracy against the rule-matched lines on a random holdout set of series."""
    is_held_out = F.hash("series_id") / 2**32 + 0.5 < held_out_share
    model = train_row_classifier(candidates, rule_lines.filter(~is_held_out))
    predictions = classify_rows(
        model, rule_lines.filter(is_held_out), candidates.filter(is_held_out)
    )
    measure_position = array_position(lit(list(MEASURES)), col("measure_name")).cast(
        "int"
    )
    is_correct = col("line_no").eqNullSafe(element_at("rule_lines", measure_position))
    return (
        predictions.join(rule_lines, MONTH_KEY)
        .groupBy("measure_name")
        .agg(
            expr("count(*) AS files"), avg(is_correct.cast("double")).alias("accuracy")
        )
    )


def _with_term_frequencies(df: DataFrame) -> DataFrame:
    tokenized = df.withColumn(
        "words", regexp_extract_all("row_label", lit(r"\p{L}+"), 0)
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(tokenized)


def _select_best_blocks(scored: DataFrame) -> DataFrame:
    """Select each section's highest-scoring ``block`` of three consecutive rows, one per measure."""
    line_window = Window.partitionBy(MONTH_KEY).orderBy("line_no")
    block_rows = []
    for index, measure in enumerate(MEASURES):
        row_sql = f"struct('{measure}' AS measure_name, line_no, row_label, line_text, chances[{index}] AS probability)"
        block_rows.append(
            lag(expr(row_sql), len(MEASURES) - 1 - index).over(line_window)
        )
    planted_prob, harvested_prob, yield_prob = (
        f"coalesce(block[{index}].probability, 0)" for index in range(len(MEASURES))
    )
    candidate_blocks = scored.withColumn("block", array(*block_rows)).filter(
        f"{yield_prob} >= {MIN_PROBABILITY} AND {planted_prob} + {harvested_prob} + {yield_prob} > 1"
    )
    # Other grains have area rows but no yield row, so the yield row gets double weight.
    return get_top_n_per_key(
        candidate_blocks,
        MONTH_KEY,
        f"{planted_prob} + {harvested_prob} + 2 * {yield_prob} DESC, line_no",
        1,
    )
