"""A one-layer transformer encoder, evaluated only at the first position of each text.

Every text begins with the same token, so all texts share one query. Keys and values are
linear in the inputs, so the query is folded into the key projection, and the value projection
is applied to the embedding rows. No projection is computed per token occurrence.

Each layer returns its output and a backward function that backpropagates a gradient through it.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from topicmill.kernels.arrays import (
    affine,
    sizes_to_offsets,
    order_by_key,
    weighted_segment_sums,
)

HEADS = 2
NORM_EPSILON = 1e-12

# Block sizes, in tokens and in texts, chosen to fit in the CPU cache.
_BLOCK_TOKENS, _BLOCK_TEXTS = 4096, 512

Tensors = dict[str, np.ndarray]


def _mean_center(vectors: np.ndarray) -> np.ndarray:
    return vectors - np.einsum("nh->n", vectors)[:, None] / vectors.shape[1]


def _mean_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("...h,...h->...", left, right) / left.shape[-1]


def _inverse_deviation(centered: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(_mean_product(centered, centered) + NORM_EPSILON)


def _layer_norm(weights: Tensors, layer: str, inputs: np.ndarray):
    normalized = _mean_center(inputs)
    inv_std = _inverse_deviation(normalized)[:, None]
    normalized *= inv_std

    def backward(output_grad, grads):
        grads[f"{layer}.weight"] += np.einsum("nh,nh->h", output_grad, normalized)[None]
        grads[f"{layer}.bias"] += output_grad.sum(axis=0)
        normalized_grad = output_grad * weights[f"{layer}.weight"]
        return (
            _mean_center(
                normalized_grad
                - normalized * _mean_product(normalized_grad, normalized)[:, None]
            )
            * inv_std
        )

    return normalized * weights[f"{layer}.weight"] + weights[f"{layer}.bias"], backward


def _dense(
    weights: Tensors, layer: str, inputs: np.ndarray, affine_fn: Callable = affine
):
    def backward(output_grad, grads):
        grads[f"{layer}.weight"] += output_grad.T @ inputs
        grads[f"{layer}.bias"] += output_grad.sum(axis=0)
        return output_grad @ weights[f"{layer}.weight"]

    return (
        affine_fn(inputs, weights[f"{layer}.weight"], weights[f"{layer}.bias"]),
        backward,
    )


def _blocks(lengths: np.ndarray) -> Iterator[tuple[slice, slice, int]]:
    """Yield (text slice, token slice, length) per block of equal-length texts, avoiding padding. Expects ascending lengths."""
    (unique_lengths, group_starts), offsets = np.unique(
        lengths, return_index=True
    ), sizes_to_offsets(lengths)
    for length, group_start, group_end in zip(
        unique_lengths.tolist(),
        group_starts.tolist(),
        [*group_starts[1:].tolist(), len(lengths)],
    ):
        texts_per_block = 1 + _BLOCK_TOKENS // length
        for start in range(group_start, group_end, texts_per_block):
            stop = min(start + texts_per_block, group_end)
            yield slice(start, stop), slice(offsets[start], offsets[stop]), length


def _split_heads(vectors: np.ndarray) -> np.ndarray:
    """Return a view split by attention head, with shape (heads, rows, head size)."""
    return vectors.reshape(len(vectors), HEADS, -1).swapaxes(0, 1)


def _merge_head_components(vectors: np.ndarray) -> np.ndarray:
    """Reduce (rows, heads, width) to (rows, width) by concatenating each head's own slice of components."""
    return np.einsum(
        "nhhc->nhc", vectors.reshape(len(vectors), HEADS, HEADS, -1)
    ).reshape(len(vectors), -1)


def _attend(
    weights: Tensors,
    score_weight: np.ndarray,
    embedding_indices: np.ndarray,
    token_indices: np.ndarray,
    position_ids: np.ndarray,
    lengths: np.ndarray,
    affine_fn: Callable,
):
    """Compute each text's attention output, with heads concatenated. Texts must be sorted by ascending length.

    An input is a token embedding plus a position embedding, and after centering, layer norm only scales it. Its value,
    scores and variance therefore follow from products computed once per embedding row, however often that row occurs.
    Only the rows in ``embedding_indices`` are read, and ``token_indices`` indexes into that subset.
    """
    token_emb = _mean_center(weights["embedding"][embedding_indices])
    position_emb = _mean_center(weights["position.weight"])
    gamma = weights["norm0.weight"]
    beta = weights["norm0.bias"]
    width = token_emb.shape[1]
    projection = np.vstack([weights["value.weight"], score_weight])
    offsets = sizes_to_offsets(lengths)[:-1]
    blocks = [*_blocks(lengths)]

    def project(embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            affine_fn(embeddings, projection[:width] * gamma, 0),
            affine_fn(embeddings, score_weight * gamma, 0).T,
        )

    def reduce_per_text(terms: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        return ufunc.reduceat(terms, offsets, axis=1).repeat(lengths, axis=1)

    (token_values, token_scores), (position_values, position_scores) = project(
        token_emb
    ), project(position_emb)
    variances = affine_fn(
        token_emb, position_emb * (2 / width), _mean_product(position_emb, position_emb)
    )
    variances += _mean_product(token_emb, token_emb)[:, None]
    flat_indices = token_indices * len(position_emb) + position_ids
    inv_std = 1 / np.sqrt(np.maximum(variances.take(flat_indices), 0) + NORM_EPSILON)
    scores = token_scores.take(token_indices, axis=1)
    scores += position_scores.take(position_ids, axis=1)
    scores *= inv_std
    attention = np.exp(scores - reduce_per_text(scores, np.maximum))
    attention /= reduce_per_text(attention)
    scaled_attention = attention * inv_std

    pooled = np.empty((len(lengths), HEADS, width))
    for text_slice, token_slice, length in blocks:
        block_attention = (
            scaled_attention[:, token_slice]
            .reshape(HEADS, -1, length)
            .swapaxes(0, 1)
            .copy()
        )
        np.matmul(
            block_attention,
            token_values.take(token_indices[token_slice].reshape(-1, length), axis=0),
            out=pooled[text_slice],
        )
        pooled[text_slice] += affine_fn(
            block_attention.reshape(-1, length), position_values[:length].T, 0
        ).reshape(-1, HEADS, width)

    def backward(output_grad, grads):
        """Accumulate gradients per token and per position, then backpropagate only the sums through the projections."""
        weighted_grad = np.empty_like(scaled_attention)
        position_grad = np.zeros((len(position_emb), width + HEADS))
        head_grad = _split_heads(output_grad)
        head_position_values = _split_heads(position_values).swapaxes(1, 2)
        position_value_grad = _split_heads(position_grad[:, :width])
        # Gathering a block's values again in the CPU cache is faster than loading saved values from memory.
        for text_slice, token_slice, length in blocks:
            values = token_values.take(
                token_indices[token_slice].reshape(-1, length), axis=0
            ).reshape(-1, length, HEADS, width // HEADS)
            block_weighted_grad = weighted_grad[:, token_slice].reshape(
                HEADS, -1, length
            )
            block_head_grad = head_grad[:, text_slice]
            np.matmul(
                values.transpose(2, 0, 1, 3),
                block_head_grad[..., None],
                out=block_weighted_grad[..., None],
            )
            block_weighted_grad += block_head_grad @ head_position_values[:, :, :length]
            position_value_grad[:, :length] += (
                scaled_attention[:, token_slice]
                .reshape(HEADS, -1, length)
                .swapaxes(1, 2)
                @ block_head_grad
            )
        weighted_grad *= scaled_attention
        score_grad = weighted_grad - attention * reduce_per_text(weighted_grad)
        # Layer norm is scale-invariant, so remove the gradient component parallel to the input.
        weighted_grad += score_grad * scores
        norm_correction = (
            np.bincount(
                flat_indices, weighted_grad.sum(axis=0) * inv_std**2, variances.size
            ).reshape(variances.shape)
            / -width
        )
        score_grad *= inv_std

        order, counts = order_by_key(token_indices, len(embedding_indices))
        text_indices = np.arange(len(lengths)).repeat(lengths)
        value_grad = _merge_head_components(
            weighted_segment_sums(
                output_grad,
                text_indices[order],
                counts,
                scaled_attention.take(order, axis=1),
            )
        )
        token_grad = np.column_stack(
            [
                value_grad,
                *(
                    np.bincount(token_indices, head_score_grad)
                    for head_score_grad in score_grad
                ),
            ]
        )
        position_grad[:, width:] = np.transpose(
            [
                np.bincount(position_ids, head_score_grad, len(position_emb))
                for head_score_grad in score_grad
            ]
        )
        for name, embeddings, grad, other_embeddings, correction in (
            ("embedding", token_emb, token_grad, position_emb, norm_correction),
            (
                "position.weight",
                position_emb,
                position_grad,
                token_emb,
                norm_correction.T,
            ),
        ):
            grads[name] += _mean_center(
                grad @ (projection * gamma)
                + correction @ other_embeddings
                + correction.sum(axis=1)[:, None] * embeddings
            )
        projection_grad = token_grad.T @ token_emb + position_grad.T @ position_emb
        bias_grad = output_grad.sum(axis=0)
        grads["value.weight"] += projection_grad[:width] * gamma + np.outer(
            bias_grad, beta
        )
        grads["value.bias"] += bias_grad
        grads["norm0.weight"] += (projection_grad * projection).sum(
            axis=0, keepdims=True
        )
        grads["norm0.bias"] += bias_grad @ weights["value.weight"]
        return projection_grad[width:] * gamma

    return (
        _merge_head_components(pooled)
        + (weights["value.weight"] @ beta + weights["value.bias"]),
        backward,
    )


def _feed_forward(
    weights: Tensors, first: np.ndarray, context: np.ndarray, affine_fn: Callable
):
    """Apply the post-attention layers. The gradient of the residual input ``first`` equals that of the output bias."""
    projected, output_backward = _dense(weights, "output", context, affine_fn)
    hidden, norm1_backward = _layer_norm(weights, "norm1", first + projected)
    intermediate, up_backward = _dense(weights, "up", hidden, affine_fn)
    ffn_output, down_backward = _dense(
        weights, "down", np.maximum(intermediate, 0, out=intermediate), affine_fn
    )
    features, norm2_backward = _layer_norm(weights, "norm2", hidden + ffn_output)

    def backward(grad, grads):
        grad = norm2_backward(grad, grads)
        return output_backward(
            norm1_backward(
                grad
                + up_backward(down_backward(grad, grads) * (intermediate > 0), grads),
                grads,
            ),
            grads,
        )

    return features, backward


def encode(
    weights: Tensors,
    token_indices: np.ndarray,
    lengths: np.ndarray,
    affine_fn: Callable = affine,
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[Tensors, np.ndarray]]]:
    """Return the texts' features and a backward function that maps feature gradients to ``weights`` gradients.

    ``token_indices`` holds the concatenated embedding indices of one or more texts, including start and end tokens,
    and ``lengths`` holds the text lengths. The embedding gradient is sparse: it covers only the rows that
    occur and is returned with their indices. ``affine_fn`` applies the dense layers.
    """
    width = weights["embedding"].shape[1]
    scaled_head_mask = np.repeat(np.eye(HEADS), width // HEADS, axis=1) / np.sqrt(
        width // HEADS
    )

    length_order = np.argsort(lengths, kind="stable")
    offsets = sizes_to_offsets(lengths)[length_order]
    lengths = lengths[length_order]
    position_ids = np.arange(len(token_indices)) - sizes_to_offsets(lengths)[
        :-1
    ].repeat(lengths)
    token_indices, embedding_indices = pd.factorize(
        token_indices[offsets.repeat(lengths) + position_ids]
    )
    first, norm0_backward = _layer_norm(
        weights,
        "norm0",
        weights["embedding"][embedding_indices[:1]] + weights["position.weight"][:1],
    )
    query, query_backward = _dense(weights, "query", first)
    head_queries = query * scaled_head_mask
    context, attention_backward = _attend(
        weights,
        head_queries @ weights["key.weight"],
        embedding_indices,
        token_indices,
        position_ids,
        lengths,
        affine_fn,
    )
    features = np.empty_like(context)
    backward_fns = []
    for start in range(0, len(lengths), _BLOCK_TEXTS):
        text_indices = length_order[start : start + _BLOCK_TEXTS]
        features[text_indices], block_backward = _feed_forward(
            weights, first, context[start : start + _BLOCK_TEXTS], affine_fn
        )
        backward_fns.append((text_indices, block_backward))

    def backward(output_grad: np.ndarray) -> tuple[Tensors, np.ndarray]:
        # The key bias has zero gradient: it shifts all scores of a text equally, and softmax is shift-invariant.
        grads = defaultdict(float, {"key.bias": np.zeros(width)})
        context_grad = np.concatenate(
            [
                block_backward(output_grad.take(text_indices, axis=0), grads)
                for text_indices, block_backward in backward_fns
            ]
        )
        score_weight_grad = attention_backward(context_grad, grads)
        grads["key.weight"] += head_queries.T @ score_weight_grad
        query_grad = (
            score_weight_grad @ weights["key.weight"].T * scaled_head_mask
        ).sum(axis=0, keepdims=True)
        (first_grad,) = norm0_backward(
            grads["output.bias"] + query_backward(query_grad, grads), grads
        )
        grads["embedding"][0] += first_grad
        grads["position.weight"][0] += first_grad
        return dict(grads), embedding_indices

    return features, backward
