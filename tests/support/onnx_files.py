"""Small encoders as ONNX graphs over all positions, made up for the tests of the model loader.

The protobuf messages are put together by their field numbers in the public ONNX schema,
so that the tests need no ``onnx`` package.
"""

from pathlib import Path

import numpy as np

from topicmill.kernels.attention import HEADS, NORM_EPSILON, Tensors

_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | float | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        elif isinstance(value, float):
            encoded += (
                _encode_varint(field_number << 3 | 5) + np.float32(value).tobytes()
            )
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_attribute(name: str, value: int | float | list[int]) -> bytes:
    if isinstance(value, list):
        return _encode_message((1, name), *((8, item) for item in value), (20, 7))
    if isinstance(value, float):
        return _encode_message((1, name), (2, value), (20, 1))
    return _encode_message((1, name), (3, value), (20, 2))


def _encode_value_info(name: str, elem_type: int, *dimensions: str) -> bytes:
    shape = _encode_message(
        *((1, _encode_message((2, dimension))) for dimension in dimensions)
    )
    return _encode_message(
        (1, name),
        (2, _encode_message((1, _encode_message((1, elem_type), (2, shape))))),
    )


def encoder_to_onnx(
    weights: Tensors,
    seq_length: int,
    type_embedding: np.ndarray | None = None,
    folder: Path | None = None,
) -> bytes:
    """Serialize an ONNX model that maps ``input_ids`` and ``attention_mask`` to the last hidden state.

    Input IDs are row indices into the embedding matrix. If ``type_embedding`` is given, the model also takes
    ``token_type_ids``. If ``folder`` is given, the matrices are written under it as ONNX external data.
    """
    graph_fields: list[tuple[int, bytes]] = []

    def add_initializer(values) -> str:
        array = np.asarray(values)
        elem_type, array = (
            (_FLOAT, array.astype("<f4"))
            if array.dtype.kind == "f"
            else (_INT64, array.astype("<i8"))
        )
        name = f"value{len(graph_fields)}"
        data_fields = [(9, array.tobytes())]
        if folder and array.ndim == 2:
            (folder / "weights").mkdir(parents=True, exist_ok=True)
            (folder / "weights" / name).write_bytes(array.tobytes())
            data_fields = [
                (13, _encode_message((1, "location"), (2, f"weights/{name}"))),
                (14, 1),
            ]
        graph_fields.append(
            (
                5,
                _encode_message(
                    *((1, size) for size in array.shape),
                    (2, elem_type),
                    (8, name),
                    *data_fields,
                ),
            )
        )
        return name

    def add_node(op_type: str, *inputs, **attributes) -> str:
        input_fields = [
            (1, operand if isinstance(operand, str) else add_initializer(operand))
            for operand in inputs
        ]
        name = f"value{len(graph_fields)}"
        attribute_fields = (
            (5, _encode_attribute(*attribute)) for attribute in attributes.items()
        )
        graph_fields.append(
            (
                1,
                _encode_message(
                    *input_fields, (2, name), (4, op_type), *attribute_fields
                ),
            )
        )
        return name

    def add_dense(layer: str, x: str) -> str:
        return add_node(
            "Add",
            add_node("MatMul", x, weights[f"{layer}.weight"].T),
            weights[f"{layer}.bias"],
        )

    def add_layer_norm(layer: str, x, y) -> str:
        scale = weights[f"{layer}.weight"][0]
        bias = weights[f"{layer}.bias"]
        return add_node(
            "LayerNormalization",
            add_node("Add", x, y),
            scale,
            bias,
            epsilon=NORM_EPSILON,
        )

    def split_heads(x: str, perm: list[int]) -> str:
        return add_node(
            "Transpose", add_node("Reshape", x, [0, 0, HEADS, -1]), perm=perm
        )

    input_names = ["input_ids", "attention_mask"]
    embeddings = add_node("Gather", weights["embedding"], "input_ids")
    if type_embedding is not None:
        input_names.insert(1, "token_type_ids")
        embeddings = add_node(
            "Add", embeddings, add_node("Gather", type_embedding, "token_type_ids")
        )
    x = add_layer_norm("norm0", embeddings, weights["position.weight"][:seq_length])
    scores = add_node(
        "MatMul",
        split_heads(add_dense("query", x), [0, 2, 1, 3]),
        split_heads(add_dense("key", x), [0, 2, 3, 1]),
    )
    scores = add_node("Div", scores, np.sqrt(weights["embedding"].shape[1] / HEADS))
    mask_bias = add_node(
        "Unsqueeze", add_node("Gather", [-1e9, 0.0], "attention_mask"), [1, 2]
    )
    context = add_node(
        "MatMul",
        add_node("Softmax", add_node("Add", scores, mask_bias)),
        split_heads(add_dense("value", x), [0, 2, 1, 3]),
    )
    context = add_node(
        "Reshape", add_node("Transpose", context, perm=[0, 2, 1, 3]), [0, 0, -1]
    )
    hidden = add_layer_norm("norm1", x, add_dense("output", context))
    last_hidden_state = add_layer_norm(
        "norm2", hidden, add_dense("down", add_node("Relu", add_dense("up", hidden)))
    )

    inputs = [
        (11, _encode_value_info(name, _INT64, "texts", "length"))
        for name in input_names
    ]
    graph = _encode_message(
        *graph_fields,
        (2, "encoder"),
        *inputs,
        (12, _encode_value_info(last_hidden_state, _FLOAT, "texts", "length", "width")),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
