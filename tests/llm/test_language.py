import numpy as np
import pytest

from cropledger.llm import gru
from cropledger.llm.frames import sample_labelled_documents
from cropledger.llm.language import (
    BOUNDARY_TOLERANCE,
    TRAINING_WINDOW_BYTES,
    _split_into_windows,
    fit_language_model,
    train_language_model,
)
from cropledger.llm.queries import language_predictions
from cropledger.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    with_conflicting_columns,
)
from tests.support import select_sorted

# Alphabets for two synthetic languages.
ALPHABETS = {"aa": "abcdé", "zz": "vwxyж"}


def random_text(lang: str, seed: int, n_words: int) -> str:
    return " ".join(random_words(seed, n_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 40 + ["zz"] * 4
    texts = [
        *(random_text(lang, seed, 20) for seed, lang in enumerate(langs)),
        None,
        "123",
        "vwxy",
    ]
    docs = make_documents(
        spark, texts, [*range(43), 0, 44, 45, 46], lang=[*langs, "none", "digits", None]
    )
    return train_language_model(with_conflicting_columns(docs, "label", "bytes"))


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 4, rng))
    )
    windows = rng.integers(0, 4, (9, 5)).astype(np.uint8)
    labels = np.array([0, 2, 1, 1, 0])
    windows[6:, 1] = gru.PADDING
    _, gradients = gru.loss_and_gradient(network, windows, labels)
    for name, gradient in gradients._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        perturbed_networks = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        loss_plus, loss_minus = (
            gru.loss_and_gradient(net, windows, labels)[0] for net in perturbed_networks
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(0))
    windows = np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8).T
    probabilities = gru.predict_positions(network, windows)
    assert len(set(probabilities[0, 1])) == 3
    padded = np.pad(windows, [(0, 5), (0, 0)], constant_values=gru.PADDING)
    assert np.allclose(
        gru.predict_positions(network, padded)[:, :3], probabilities, atol=1e-6
    )


def reference_byte_probabilities(
    network: gru.GruNetwork, text: np.ndarray
) -> np.ndarray:
    """Compute per-byte probabilities with the standard GRU equations, in one pass per direction over the full text."""
    logits = np.tile(network.bias, (len(text), 1))
    for direction, positions in enumerate(
        [range(len(text)), reversed(range(len(text)))]
    ):
        state = np.zeros(network.inputs.shape[-1])
        for pos in positions:
            input_proj = network.inputs[direction, :, text[pos]]
            hidden_proj = state @ network.recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[pos] += network.output[direction] @ state
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("tolerance", "error"), [(0, 1e-9), (BOUNDARY_TOLERANCE, 0.02)]
)
def test_windowed_inference_with_entry_states_matches_full_text_reference(
    tolerance, error
):
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 4, rng))
    )
    texts = [
        rng.integers(97, 123, length, np.uint8) for length in (300, 1, 0, 16, 17, 90)
    ]
    windows, window_counts = _split_into_windows([text.tobytes() for text in texts], 16)
    entry_states = gru.compute_entry_states(
        network, windows, np.repeat(np.arange(len(texts)), window_counts), tolerance
    )
    actual = gru.predict_positions(network, windows, entry_states).T[
        windows.T != gru.PADDING
    ]
    assert (
        np.abs(
            actual
            - np.concatenate(
                [reference_byte_probabilities(network, text) for text in texts]
            )
        ).max()
        < error
    )


@pytest.mark.parametrize("tolerance", [0, BOUNDARY_TOLERANCE])
@pytest.mark.parametrize("lengths", [(300, 1, 0, 16, 17, 90), (5,), (0,)])
def test_predict_texts_matches_second_pass_with_converged_entry_states(
    tolerance, lengths
):
    rng = np.random.default_rng(0)
    network = gru.GruNetwork(
        *(weights.astype(np.float64) for weights in gru.init_network(3, 4, rng))
    )
    network.bias[:] = rng.normal(size=3)
    windows, window_counts = _split_into_windows(
        [rng.integers(97, 123, length, np.uint8).tobytes() for length in lengths], 16
    )
    text_indices = np.repeat(np.arange(len(lengths)), window_counts)
    expected = gru.predict_positions(
        network,
        windows,
        gru.compute_entry_states(network, windows, text_indices, tolerance),
    )
    np.testing.assert_allclose(
        gru.predict_texts(network, windows, text_indices, tolerance),
        expected,
        atol=1e-12,
    )


def test_training_covers_every_byte_of_each_example(monkeypatch):
    examples = [
        ("aa", random_text("aa", 0, 3000).encode()),
        ("zz", random_text("zz", 1, 30).encode()),
    ]
    original_loss_and_gradient = gru.loss_and_gradient
    seen_windows = set()

    def spy_loss_and_gradient(network, windows, *args):
        seen_windows.update(map(bytes, windows.T))
        return original_loss_and_gradient(network, windows, *args)

    monkeypatch.setattr(gru, "loss_and_gradient", spy_loss_and_gradient)
    fit_language_model(examples, units=2, steps=1)
    for _, text in examples:
        starts = range(0, len(text), TRAINING_WINDOW_BYTES)
        assert seen_windows >= {
            (2 * text)[start : start + TRAINING_WINDOW_BYTES] for start in starts
        }


def test_identify_uses_full_text_and_handles_edge_cases(spark, model):
    mixed_text = random_text("aa", 100, 300) + " " + random_text("zz", 101, 100_000)
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, mixed_text, mixed_text]),
        "score",
        "lang_pred",
    )
    rows = select_sorted(model.identify(docs), "doc_id", "lang_pred", "score")
    assert model.languages == ("aa", "zz")
    assert [row[1:] == ("und", 0) for row in rows[:6]] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]
    assert all(0.5 <= row[2] <= 1 for row in rows if row[1] != "und")
    assert rows[-1][1:] == rows[-2][1:] == ("zz", pytest.approx(1, abs=0.02))


def test_segment_detects_language_boundary(spark, model):
    prefix = random_text("aa", 200, 100).encode()[:510].decode(errors="ignore")
    segmented = model.segment(
        make_documents(spark, [None, f"{prefix} {random_text('zz', 201, 100)}", ""])
    )
    (_, null_text_spans), (_, spans), (_, empty_text_spans) = select_sorted(
        segmented, "doc_id", "lang_spans"
    )
    assert null_text_spans == empty_text_spans == []
    assert spans == [
        {"start": 0, "lang": "aa"},
        {"start": pytest.approx(510, abs=20), "lang": "zz"},
    ]


def test_predicts_undetermined_without_training_examples(spark):
    model = train_language_model(make_documents(spark, [], lang=[]))
    assert select_sorted(
        model.identify(make_documents(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0)]
    assert model.identify(make_documents(spark, [])).isEmpty()


def test_training_sample_is_bounded_and_class_balanced(spark):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "'text' AS text", "IF(id < 200, 'rare', 'hot') AS lang"
    )
    counts = dict(
        sample_labelled_documents(docs, docs, "lang", 100, balanced=True)
        .groupBy("label")
        .count()
        .collect()
    )
    assert sum(counts.values()) <= 100 and min(counts["rare"], counts["hot"]) > 30


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = select_sorted(
        language_predictions(spark, sample_dir).filter("held_out").join(docs, "doc_id"),
        "lang",
        "lang_pred",
    )
    assert (
        len(rows) > 200
        and np.mean([lang == predicted for lang, predicted in rows]) > 0.98
    )
