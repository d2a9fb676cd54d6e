"""Truncate an ONNX model at an intermediate layer using only the protobuf runtime."""

from collections import deque

from google.protobuf import descriptor_pb2, message_factory
from google.protobuf.descriptor_pool import DescriptorPool

# ONNX fields needed for subgraph extraction, as (name, number, repeated, message type).
# Fields without a message type are strings. Protobuf preserves all undeclared fields unchanged.
_MESSAGES = {
    "Value": [("name", 1, False, None)],
    "Tensor": [("name", 8, False, None)],
    "Node": [
        ("input", 1, True, None),
        ("output", 2, True, None),
        ("op_type", 4, False, None),
    ],
    "Graph": [
        ("node", 1, True, "Node"),
        ("initializer", 5, True, "Tensor"),
        ("input", 11, True, "Value"),
        ("output", 12, True, "Value"),
    ],
    "Model": [("graph", 7, False, "Graph")],
}

# Operators that can implement the weighted layer of a classifier head.
_WEIGHTED_OPS = ("Gemm", "MatMul", "Conv")


def extract_subgraph(model_bytes: bytes, output_name: str | None = None) -> bytes:
    """Return the model pruned to the subgraph that computes `output_name` as its only output.

    The output defaults to the input of the last weighted layer, the classifier head.
    """
    model = _model_class().FromString(model_bytes)
    graph = model.graph
    producers = {name: node for node in graph.node for name in node.output}
    if output_name is None:
        nodes = (
            producers.get(name)
            for name in _upstream_tensors(graph.output[0].name, producers)
        )
        classifier = next(
            (node for node in nodes if node and node.op_type in _WEIGHTED_OPS), None
        )
        if classifier is None:
            raise ValueError(
                "The model has no classifier to cut off; name the output layer"
            )
        output_name = classifier.input[0]
    if output_name not in producers:
        raise ValueError(f"No layer of the model gives a tensor named {output_name}")

    required = set(_upstream_tensors(output_name, producers))
    subgraph_fields = {
        "node": [node for node in graph.node if required.intersection(node.output)],
        "initializer": [
            weights for weights in graph.initializer if weights.name in required
        ],
        "input": [value for value in graph.input if value.name in required],
        "output": [],
    }
    for field, values in subgraph_fields.items():
        graph.ClearField(field)
        getattr(graph, field).extend(values)
    graph.output.add(name=output_name)
    return model.SerializeToString()


def _upstream_tensors(tensor_name: str, producers: dict) -> list[str]:
    """Return the names of a tensor and all its upstream tensors in breadth-first order."""
    visited, queue = {}, deque([tensor_name])
    while queue:
        name = queue.popleft()
        if name not in visited:
            visited[name] = None
            queue.extend(producers[name].input if name in producers else ())
    return list(visited)


def _model_class() -> type:
    field_proto = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(name="onnx_cut.proto")
    for message_name, fields in _MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        for name, number, repeated, type_name in fields:
            message.field.add(
                name=name,
                number=number,
                label=(
                    field_proto.LABEL_REPEATED
                    if repeated
                    else field_proto.LABEL_OPTIONAL
                ),
                type=field_proto.TYPE_MESSAGE if type_name else field_proto.TYPE_STRING,
                type_name=type_name,
            )
    return message_factory.GetMessages([file_proto], DescriptorPool())["Model"]
