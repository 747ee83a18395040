"""Tests for the reuse of intermediate results in the encoder's forward and backward passes."""

import numpy as np

from topicmill.kernels import attention


def test_backward_pass_does_not_recompute_attention(encoder, monkeypatch):
    tokens = np.array([4, 7, 7, 2, 4, 0, 2, 4, 5, 2])
    lengths = np.array([4, 3, 3])
    features, backward = attention.encode(encoder.weights, tokens, lengths)
    direction = np.random.default_rng(0).normal(size=encoder.weights["embedding"].shape)
    grad_output = np.random.default_rng(1).normal(size=features.shape)

    def compute_loss(step_size: float) -> float:
        perturbed_weights = encoder.weights | {
            "embedding": encoder.weights["embedding"] + step_size * direction
        }
        return np.vdot(
            attention.encode(perturbed_weights, tokens, lengths)[0], grad_output
        )

    expected = (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6
    monkeypatch.setattr(attention, "_inverse_deviation", None)
    gradients, embedding_rows = backward(grad_output)
    np.testing.assert_allclose(
        np.vdot(gradients["embedding"], direction[embedding_rows]), expected, rtol=1e-5
    )


def test_value_projection_is_computed_once_per_distinct_token(encoder):
    def count_projected_rows(num_texts: int) -> int:
        def linear_spy(inputs, weight, bias):
            if (
                weight.shape == value_weight.shape
                and np.allclose(weight / norm_scale, value_weight)
                or weight is value_weight
            ):
                row_counts.append(len(inputs))
            return inputs @ weight.T + bias

        row_counts = []
        value_weight = encoder.weights["value.weight"]
        norm_scale = encoder.weights["norm0.weight"]
        attention.encode(
            encoder.weights,
            np.tile([4, 7, 5, 2], num_texts),
            np.full(num_texts, 4),
            linear_spy,
        )
        return sum(row_counts)

    assert count_projected_rows(1_000) == count_projected_rows(1) > 0


def test_multi_block_batch_matches_per_text_features_and_gradients(
    encoder, monkeypatch
):
    monkeypatch.setattr(attention, "_BLOCK_TOKENS", 8)
    monkeypatch.setattr(attention, "_BLOCK_TEXTS", 7)
    rng = np.random.default_rng(0)
    texts = [
        np.append(4, rng.integers(8, size=size)) for size in rng.integers(6, size=40)
    ]
    features, backward = attention.encode(
        encoder.weights, np.concatenate(texts), np.array([*map(len, texts)])
    )
    grad_outputs = rng.normal(size=features.shape)
    grad_diffs = {name: 0 * weight for name, weight in encoder.weights.items()}

    def accumulate_gradients(
        gradients: attention.Tensors, embedding_rows: np.ndarray
    ) -> None:
        for name, tensor in grad_diffs.items():
            tensor[embedding_rows if name == "embedding" else ...] += gradients[name]

    accumulate_gradients(*backward(-grad_outputs))
    for text, expected, grad_output in zip(texts, features, grad_outputs):
        single_features, single_backward = attention.encode(
            encoder.weights, text, np.array([len(text)])
        )
        np.testing.assert_array_equal(single_features[0], expected)
        accumulate_gradients(*single_backward(grad_output[None]))
    for tensor in grad_diffs.values():
        np.testing.assert_allclose(tensor, 0, atol=1e-9)
